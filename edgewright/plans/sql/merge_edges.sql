SELECT * REPLACE (upper(rel_type) AS rel_type) FROM $deduplicated_edges
