WITH edges AS (
  SELECT false AS is_new, * FROM $build_edge_table
  UNION ALL SELECT true, * FROM $refresh_edge_table
), balances AS (
  SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
  FROM edges
  GROUP BY ALL
), differing AS (
  SELECT rel_id, sum(n_old)::BIGINT AS n_old, sum(n_new)::BIGINT AS n_new
  FROM balances b
  GROUP BY rel_id
  HAVING bool_or(b.n_old <> b.n_new)
), texts AS (
  SELECT is_new, rel_id, COLUMNS(* EXCLUDE (is_new, rel_id))::VARCHAR FROM edges
), one_sided AS (
  SELECT DISTINCT rel_id, name
  FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (is_new, rel_id)))
  GROUP BY rel_id, name, value
  HAVING count(DISTINCT is_new) = 1
)
SELECT rel_id,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS change,
       n_old, n_new,
       coalesce(list(name ORDER BY name) FILTER (name IS NOT NULL AND n_old > 0 AND n_new > 0), [])
         AS changed_columns
FROM differing LEFT JOIN one_sided USING (rel_id)
GROUP BY rel_id, n_old, n_new
