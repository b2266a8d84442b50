WITH counts AS (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM $merge_edges)
SELECT column_name,
       CASE WHEN column_name IN ('rel_id', 'src', 'dst') THEN 'bigint'
            WHEN column_name = 'ref_count' THEN 'int' ELSE 'string' END AS data_type,
       n_rows, n_filled, n_rows - n_filled AS n_null
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_filled)
