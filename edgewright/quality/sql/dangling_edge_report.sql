WITH known AS (SELECT id FROM $extract_nodes), checked AS (
  SELECT *, src IN (FROM known) AS has_start, dst IN (FROM known) AS has_end FROM $build_edge_table
)
SELECT rel_id, src, rel_type, dst,
       CASE WHEN has_start THEN 'no_end' WHEN has_end THEN 'no_start' ELSE 'neither' END AS reason
FROM checked
WHERE NOT (has_start AND has_end)
