SELECT * FROM $clean_directed
UNION ALL BY NAME SELECT * FROM $clean_undirected
UNION ALL BY NAME SELECT * FROM $clean_attributes
