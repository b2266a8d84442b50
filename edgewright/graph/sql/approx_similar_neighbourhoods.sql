WITH sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM $neighbours QUALIFY n >= 5)
SELECT a.id AS id_a, b.id AS id_b, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.neighbour = b.neighbour AND a.id < b.id
GROUP BY a.id, b.id, a.n, b.n
HAVING jaccard >= 0.5
