SELECT rel_type, count(*) FILTER (ref_count = 0) AS n_zero, count(*) AS n_edges
FROM $build_edge_table
GROUP BY rel_type
HAVING n_zero > 0
