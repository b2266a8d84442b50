SELECT organ, count(*) AS n_edges, row_number() OVER (ORDER BY count(*) DESC, organ) AS place
FROM $build_edge_table
GROUP BY organ
