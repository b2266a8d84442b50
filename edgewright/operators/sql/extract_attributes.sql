SELECT id AS rel_id, inkey[1] AS src, attributes AS id2, relationship AS rel_type, outkey[1] AS dst
FROM $attribute_candidates
