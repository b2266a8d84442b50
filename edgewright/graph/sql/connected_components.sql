WITH RECURSIVE links AS (FROM $neighbours), labels(id, component) USING KEY (id) AS (
  SELECT id, id FROM (SELECT id FROM links UNION SELECT id FROM kg_node WHERE id IS NOT NULL)
  UNION ALL
  SELECT neighbour, min(l.component)
  FROM labels l
  JOIN links USING (id)
  JOIN recurring.labels known ON known.id = neighbour AND l.component < known.component
  GROUP BY neighbour
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labels
