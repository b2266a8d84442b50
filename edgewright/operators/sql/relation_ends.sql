SELECT id, inkey[1] AS src, outkey[1] AS dst FROM kg_control
