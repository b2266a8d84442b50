WITH mentions AS (
  SELECT DISTINCT id AS rel_id, unnest(list_concat(inkey, outkey, inoutkey)) AS node FROM kg_control
)
SELECT due.id, n.id IS NOT NULL AS found, name, nodetype,
       (SELECT count(*) FROM mentions WHERE node = due.id) AS n_relations
FROM (SELECT DISTINCT id FROM node_changes WHERE op = 'delete') due
LEFT JOIN kg_node n ON n.id = due.id
