SELECT (row_number() OVER (ORDER BY id, name, label))::INT AS place, *
FROM $build_node_table
QUALIFY place <= 5
