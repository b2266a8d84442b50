SELECT * FROM $build_node_table
