-- Two names are one edit apart if their common start and end cover all but one of the longer.
WITH names AS (
  SELECT upper(trim(label, $whitespace)) AS label, lower(trim(name, $whitespace)) AS name,
         min(id) AS id
  FROM $extract_nodes
  GROUP BY 1, 2
), pairs AS (
  SELECT a.label, a.name AS name_a, b.name AS name_b, a.id AS id_a, b.id AS id_b,
         greatest(length(a.name), length(b.name)) AS n
  FROM names a JOIN names b ON a.label = b.label AND a.name < b.name
  WHERE least(length(a.name), length(b.name)) >= 8 AND abs(length(a.name) - length(b.name)) <= 1
    AND (left(a.name, 3) = left(b.name, 3) OR right(a.name, 3) = right(b.name, 3))
)
SELECT DISTINCT label, name_a, name_b, id_a, id_b
FROM pairs, unnest(range(n)) AS cuts(i)
WHERE left(name_a, i) = left(name_b, i) AND right(name_a, n - 1 - i) = right(name_b, n - 1 - i)
