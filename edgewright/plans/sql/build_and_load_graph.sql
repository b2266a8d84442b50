WITH nodes AS (FROM $build_node_table), exported AS (
  SELECT 'edge' AS kind, rel_type AS name,
         src IN (SELECT id FROM nodes) AND dst IN (SELECT id FROM nodes) AS loads
  FROM $build_edge_table
  UNION ALL
  SELECT 'node', label, true FROM nodes
)
SELECT kind, name, count(*) AS n_exported, count(*) FILTER (NOT loads) AS n_skipped,
       count(*) FILTER (loads) AS n_loaded
FROM exported
GROUP BY kind, name
