WITH counts AS (
  SELECT 'kg_control' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM kg_control
  UNION ALL BY NAME
  SELECT 'kg_reference' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM kg_reference
  UNION ALL BY NAME
  SELECT 'kg_node' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM kg_node
)
SELECT table_name, column_name,
       CASE WHEN column_name IN ('id', 'attributes') THEN 'bigint'
            WHEN column_name IN ('inkey', 'outkey', 'inoutkey') THEN 'array<bigint>'
            WHEN column_name = 'num_refs' THEN 'int' ELSE 'string' END AS data_type,
       n_rows, n_filled, n_rows - n_filled AS n_null
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled)
