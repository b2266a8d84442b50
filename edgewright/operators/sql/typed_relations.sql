-- Each relation with its two ends, its cleaned types, and its type as the graph spells it.
SELECT *,
       inkey[1] IS NOT NULL AND outkey[1] IS NOT NULL AS directed,
       CASE WHEN coalesce(inkey[1], outkey[1]) IS NULL THEN inoutkey[1] ELSE inkey[1] END AS src,
       CASE WHEN coalesce(inkey[1], outkey[1]) IS NULL THEN inoutkey[2] ELSE outkey[1] END AS dst,
       CASE WHEN controltype <> '' AND trim(controltype, $whitespace) NOT IN ($missing)
            THEN trim(controltype, $whitespace) END AS own_type,
       CASE WHEN relationship <> '' AND trim(relationship, $whitespace) NOT IN ($missing)
            THEN replace(trim(relationship, $whitespace), '-', '_') END AS attribute_type,
       upper(coalesce(own_type, '_')) AS rel_type
FROM kg_control
