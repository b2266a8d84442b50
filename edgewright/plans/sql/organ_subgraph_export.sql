SELECT lower(trim(e.organ, $whitespace)) AS organ, id AS rel_id, src, dst, rel_type,
       count(*) AS n_evidence,
       string_agg(DISTINCT effect, ', ' ORDER BY effect) AS effect,
       string_agg(DISTINCT tissue, ', ' ORDER BY tissue) AS tissue,
       string_agg(DISTINCT organism, ', ' ORDER BY organism) AS organism
FROM $typed_relations JOIN kg_reference e USING (id)
WHERE directed AND trim(e.organ, $whitespace) NOT IN ('', $missing)
GROUP BY 1, 2, 3, 4, 5
