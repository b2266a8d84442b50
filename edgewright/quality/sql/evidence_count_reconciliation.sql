WITH found AS (
  SELECT id, count(*) AS n, count(DISTINCT e) AS different
  FROM kg_reference e
  WHERE id IS NOT NULL
  GROUP BY id
)
SELECT coalesce(c.id, found.id) AS rel_id, num_refs, coalesce(n, 0) AS n_evidence,
       coalesce(different, 0) AS n_distinct,
       CASE WHEN c.id IS NULL THEN 'orphan'
            WHEN num_refs IS NULL THEN 'unstated'
            WHEN num_refs < n_evidence THEN 'too_low'
            WHEN num_refs > n_evidence THEN 'too_high'
            ELSE 'match' END AS status
FROM kg_control c FULL JOIN found ON c.id = found.id
