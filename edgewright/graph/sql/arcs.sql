SELECT DISTINCT inkey[1] AS src, outkey[1] AS dst FROM kg_control WHERE inkey[1] <> outkey[1]
