WITH cited AS (
  SELECT src, dst, n_evidence AS n FROM $typed_relations JOIN $evidence_counts USING (id)
  WHERE src <> dst
)
SELECT src AS id, (row_number() OVER (PARTITION BY src ORDER BY sum(n) DESC, dst))::INT AS place,
       dst AS partner_id, sum(n)::BIGINT AS n_evidence, count(*) AS n_relations
FROM (FROM cited UNION ALL SELECT dst, src, n FROM cited)
GROUP BY src, dst
QUALIFY place <= 5
