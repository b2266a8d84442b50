SELECT * FROM $extract_nodes
