SELECT * FROM $build_edge_table
