WITH known AS (SELECT id FROM $extract_nodes)
SELECT * FROM $build_edge_table WHERE src IN (FROM known) AND dst IN (FROM known)
