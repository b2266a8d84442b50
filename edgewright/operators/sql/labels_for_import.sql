SELECT id, nodetype, upper(trim(nodetype, $whitespace)) AS label FROM kg_node
