SELECT * REPLACE (upper(rel_type) AS rel_type) FROM (SELECT DISTINCT * FROM $source_edges)
