WITH members AS (
  SELECT id AS node, ancestor_id AS parent FROM $hierarchy_closure WHERE id <> ancestor_id
), ends AS (
  SELECT id, unnest([inkey[1], outkey[1]]) AS node
  FROM $directed_candidates
  WHERE attributes IS DISTINCT FROM id
), touching AS (
  SELECT DISTINCT parent, id
  FROM (FROM members UNION SELECT parent, parent FROM members) JOIN ends USING (node)
)
SELECT parent AS id, n_members, count(touching.id) AS n_relations,
       coalesce(sum(n_evidence), 0)::BIGINT AS n_evidence
FROM (SELECT parent, count(*) AS n_members FROM members GROUP BY parent)
LEFT JOIN touching USING (parent)
LEFT JOIN $evidence_counts USING (id)
GROUP BY parent, n_members
