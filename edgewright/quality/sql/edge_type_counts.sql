WITH types AS (
  SELECT 'directed' AS stage, rel_type FROM $clean_directed
  UNION ALL SELECT 'undirected', rel_type FROM $clean_undirected
  UNION ALL SELECT 'attribute', rel_type FROM $clean_attributes
  UNION ALL SELECT 'merged', rel_type FROM $merge_edges
)
SELECT stage, rel_type, count(*) AS n_edges,
       (row_number() OVER (PARTITION BY stage ORDER BY count(*) DESC, rel_type))::INT AS place
FROM types
WHERE rel_type IS NOT NULL
GROUP BY stage, rel_type
