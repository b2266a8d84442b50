WITH edges AS (FROM $build_edge_table), ends AS (
  SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges WHERE dst <> src
)
SELECT id, count(*) AS n_edges,
       CASE WHEN id IN (SELECT id FROM $repair_swallowed_nodes) THEN 'swallowed'
            WHEN id IN (SELECT id FROM kg_node) THEN 'incomplete'
            ELSE 'absent' END AS cause
FROM ends ANTI JOIN $extract_nodes USING (id)
GROUP BY id
