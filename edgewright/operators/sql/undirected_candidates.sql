SELECT * FROM kg_control WHERE inkey[1] IS NULL AND outkey[1] IS NULL
