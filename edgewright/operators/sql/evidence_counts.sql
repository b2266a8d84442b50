SELECT id, count(*) AS n_evidence FROM kg_reference WHERE id IS NOT NULL GROUP BY id
