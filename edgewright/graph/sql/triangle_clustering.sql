WITH links AS (FROM $neighbours), triangles AS (
  SELECT a.id, count(*) AS n
  FROM links a
  JOIN links b ON a.id = b.id AND a.neighbour < b.neighbour
  JOIN links c ON c.id = a.neighbour AND c.neighbour = b.neighbour
  GROUP BY a.id
)
SELECT id, count(*) AS degree, coalesce(n, 0) AS n_triangles,
       CASE WHEN degree > 1 THEN 2 * n_triangles / (degree * (degree - 1)) ELSE 0 END AS clustering
FROM links LEFT JOIN triangles USING (id)
GROUP BY id, n
