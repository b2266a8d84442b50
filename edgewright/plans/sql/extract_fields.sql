-- The fields of every record of the four extracts, as text.
SELECT 'directed' AS dataset, [UNPACK(COLUMNS(*)::VARCHAR)] AS fields FROM $extract_directed
UNION ALL
SELECT 'undirected', [UNPACK(COLUMNS(*)::VARCHAR)]
FROM (SELECT * REPLACE (replace(inoutkey::VARCHAR, 'NULL', 'None') AS inoutkey)
      FROM $extract_undirected)
UNION ALL
SELECT 'attribute', [UNPACK(COLUMNS(*)::VARCHAR)] FROM $extract_attributes
UNION ALL
SELECT 'node', [UNPACK(COLUMNS(*)::VARCHAR)] FROM $extract_nodes
