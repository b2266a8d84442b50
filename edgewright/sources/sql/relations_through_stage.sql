SELECT * FROM kg_control
