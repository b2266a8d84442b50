WITH targets AS (
  SELECT *, count(*) OVER (PARTITION BY src) AS n
  FROM $arcs
  WHERE src IN (SELECT id FROM $labels_for_import WHERE label = 'DRUG')
)
SELECT a.src AS drug_a, b.src AS drug_b, count(*) AS n_shared,
       n_shared / (a.n + b.n - n_shared) AS jaccard
FROM targets a JOIN targets b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.n, b.n
HAVING n_shared >= 3 AND jaccard >= 0.5
