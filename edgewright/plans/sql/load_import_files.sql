WITH known AS (SELECT id FROM $clean_nodes)
SELECT * FROM $merge_edges WHERE src IN (FROM known) AND dst IN (FROM known)
