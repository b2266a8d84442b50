WITH edges AS (FROM $build_edge_table),
     complete AS (FROM $extract_nodes),
     repaired AS (FROM $repair_swallowed_nodes)
SELECT 'edges_before_dedup' AS measure, count(*) AS n FROM $source_edges
UNION ALL SELECT 'edges_exported', count(*) FROM edges
UNION ALL SELECT 'edges_zero_count', count(*) FROM edges WHERE ref_count = 0
UNION ALL SELECT 'nodes_complete', count(*) FROM complete
UNION ALL SELECT 'nodes_damaged', count(*) FROM complete
          WHERE contains(name, chr(10)) AND contains(name, '|')
UNION ALL SELECT 'nodes_recovered', count(*) FROM repaired WHERE recovered
UNION ALL SELECT 'nodes_exported', count(*) FROM repaired
UNION ALL SELECT 'dangling_before_repair', count(*) FROM edges
          WHERE src NOT IN (SELECT id FROM complete) OR dst NOT IN (SELECT id FROM complete)
UNION ALL SELECT 'dangling_after_repair', count(*) FROM edges
          WHERE src NOT IN (SELECT id FROM repaired) OR dst NOT IN (SELECT id FROM repaired)
