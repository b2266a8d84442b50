SELECT * FROM kg_node WHERE contains(name, ';;')
