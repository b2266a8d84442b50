-- A full build, in which the updated entities take the place of the source table.
WITH latest AS (
  FROM node_changes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
), updated AS (
  SELECT * FROM kg_node ANTI JOIN latest USING (id)
  UNION ALL SELECT id, name, nodetype FROM latest WHERE op <> 'delete'
)
SELECT * FROM (WITH kg_node AS (FROM updated) SELECT * FROM $build_node_table)
