SELECT id, name, label
FROM $build_node_table
GROUP BY id, name, label
QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, name, label) = 1
