WITH signs AS (SELECT id, lower(trim(effect, $whitespace)) AS sign FROM kg_reference)
SELECT inkey[1] AS src, outkey[1] AS dst,
       count(*) FILTER (sign = 'positive') AS n_positive,
       count(*) FILTER (sign = 'negative') AS n_negative,
       count(DISTINCT id) AS n_relations,
       CASE WHEN n_positive > n_negative THEN 'positive'
            WHEN n_positive < n_negative THEN 'negative' ELSE 'tie' END AS majority
FROM $directed_candidates JOIN signs USING (id)
WHERE sign IN ('positive', 'negative')
GROUP BY 1, 2
HAVING count(DISTINCT sign) = 2
