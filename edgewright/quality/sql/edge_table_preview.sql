SELECT (row_number() OVER (ORDER BY e))::INT AS place, *
FROM $build_edge_table e
QUALIFY place <= 5
