WITH RECURSIVE links AS (FROM $neighbours), nearest(id, hops, disease_id) USING KEY (id) AS (
  SELECT DISTINCT id, 0, id FROM $labels_for_import WHERE label = 'DISEASE' AND id IS NOT NULL
  UNION ALL
  SELECT neighbour, min(n.hops) + 1, min(n.disease_id)
  FROM nearest n JOIN links USING (id) ANTI JOIN recurring.nearest known ON known.id = neighbour
  GROUP BY neighbour
)
SELECT * FROM nearest
