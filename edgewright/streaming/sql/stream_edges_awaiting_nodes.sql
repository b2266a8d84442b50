WITH known AS (
  SELECT id, min(logged_at) AS since
  FROM (SELECT id, logged_at FROM node_changes WHERE op <> 'delete'
        UNION ALL SELECT id, '-infinity'::TIMESTAMPTZ FROM kg_node)
  GROUP BY id
), inserts AS (
  SELECT DISTINCT change_id, id AS rel_id, logged_at,
         CASE WHEN coalesce(inkey[1], outkey[1]) IS NULL THEN inoutkey[1] ELSE inkey[1] END AS src,
         CASE WHEN coalesce(inkey[1], outkey[1]) IS NULL THEN inoutkey[2] ELSE outkey[1] END AS dst
  FROM control_changes
  WHERE op = 'insert'
)
SELECT change_id, rel_id, src, dst,
       CASE WHEN a.id IS NOT NULL AND b.id IS NOT NULL
            THEN greatest(logged_at, a.since, b.since) END AS ready_at,
       CASE WHEN ready_at IS NULL THEN 'pending'
            WHEN ready_at = logged_at THEN 'ready' ELSE 'waited' END AS status
FROM inserts LEFT JOIN known a ON a.id = src LEFT JOIN known b ON b.id = dst
WHERE src IS NOT NULL AND dst IS NOT NULL
