SELECT *, length(name)::INT AS name_length FROM $build_node_table
