WITH RECURSIVE named AS (
  SELECT DISTINCT id, lower(name) AS name, upper(nodetype) AS label
  FROM $stripped_entities
  WHERE id IS NOT NULL AND name NOT IN ('', $missing)
), reached(id, other) AS (
  SELECT id, id FROM kg_node WHERE id IS NOT NULL
  UNION
  SELECT reached.id, b.id
  FROM reached JOIN named a ON a.id = other JOIN named b ON a.name = b.name AND a.label = b.label
), grouped AS (
  SELECT id, min(other) AS merged_id, count(*) AS group_size FROM reached GROUP BY id
), mentions AS (
  SELECT DISTINCT id AS rel_id, unnest(list_concat(inkey, outkey, inoutkey)) AS node FROM kg_control
)
SELECT id, merged_id, group_size, count(rel_id) FILTER (id <> merged_id) AS n_rewired
FROM grouped LEFT JOIN mentions ON node = id
GROUP BY ALL
