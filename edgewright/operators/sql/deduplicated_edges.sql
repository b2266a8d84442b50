SELECT DISTINCT * FROM $filled_edges
