SELECT id, name, replace(replace(name, ';;', ':'), ';', ':') AS safe FROM kg_node
