SELECT id, name, nodetype AS label
FROM kg_node
WHERE id IS NOT NULL AND name IS NOT NULL AND nodetype IS NOT NULL
