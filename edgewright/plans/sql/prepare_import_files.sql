WITH written AS (
  SELECT 'relations' AS file_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS fields FROM $merge_edges
  UNION ALL
  SELECT 'nodes', [UNPACK(COLUMNS(*)::VARCHAR)] FROM $clean_nodes
  UNION ALL
  SELECT 'relations_header',
         ['msrc_id', ':START_ID', 'type:TYPE', 'effect', 'mechanism', 'ref_count:int', ':END_ID',
          'biomarkertype', 'celllinename', 'celltype', 'changetype', 'organ', 'organism',
          'quantitativetype', 'tissue', 'nct_id', 'phase']
  UNION ALL
  SELECT 'nodes_header', [':ID', 'name', ':LABEL']
)
SELECT file_name,
       array_to_string(
         [CASE WHEN regexp_matches(f, '[|"\r\n]') THEN '"' || replace(f, '"', '""') || '"' ELSE f END
          FOR f IN fields], '|') AS record
FROM written
