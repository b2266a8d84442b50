SELECT id AS rel_id, a AS src, b AS dst, true AS directed,
       coalesce(a = inkey[1] AND b = outkey[1], false) AS is_first
FROM kg_control, unnest(inkey) AS starts(a), unnest(outkey) AS ends(b)
WHERE coalesce(inkey[1], outkey[1]) IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL
UNION
SELECT id, a, b, false, list_contains(inoutkey[1:2], a) AND list_contains(inoutkey[1:2], b)
FROM kg_control, unnest(inoutkey) AS starts(a), unnest(inoutkey) AS ends(b)
WHERE coalesce(inkey[1], outkey[1]) IS NULL AND a < b
