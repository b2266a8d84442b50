SELECT * FROM $merge_edges
