WITH RECURSIVE steps AS (FROM $parent_arcs),
closure(id, ancestor_id, depth) USING KEY (id, ancestor_id) AS (
  SELECT src, dst, 1 FROM steps
  UNION ALL
  SELECT DISTINCT c.id, dst, c.depth + 1
  FROM closure c
  JOIN steps ON src = c.ancestor_id
  ANTI JOIN recurring.closure known ON known.id = c.id AND known.ancestor_id = dst
)
SELECT * FROM closure
