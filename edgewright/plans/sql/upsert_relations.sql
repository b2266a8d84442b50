WITH latest AS (
  FROM control_changes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM kg_control ANTI JOIN latest USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, logged_at, op) FROM latest WHERE op <> 'delete'
