WITH states AS (
  SELECT DISTINCT *, CASE WHEN op <> 'delete' THEN [name, nodetype] END AS state FROM node_changes
), effective AS (
  FROM states
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY changed_at, change_id)
), periods AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS valid_to
  FROM effective
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY changed_at, change_id))::INT AS version,
       name, nodetype, changed_at AS valid_from, valid_to
FROM periods
WHERE op <> 'delete'
