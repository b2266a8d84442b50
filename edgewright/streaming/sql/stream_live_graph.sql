WITH nodes AS (SELECT id FROM $stream_node_upserts)
SELECT *, src IN (FROM nodes) AND dst IN (FROM nodes) AS live FROM $refresh_edge_table
