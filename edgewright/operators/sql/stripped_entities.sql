SELECT id, trim(name, $whitespace) AS name, trim(nodetype, $whitespace) AS nodetype FROM kg_node
