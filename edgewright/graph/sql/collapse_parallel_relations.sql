SELECT CASE WHEN directed THEN r.src ELSE least(r.src, r.dst) END AS src,
       CASE WHEN directed THEN r.dst ELSE greatest(r.src, r.dst) END AS dst,
       rel_type, directed, count(*) AS n_relations, coalesce(sum(num_refs), 0)::BIGINT AS ref_total,
       list(id ORDER BY id) AS rel_ids
FROM $typed_relations r
WHERE r.src IS NOT NULL AND r.dst IS NOT NULL AND attributes IS DISTINCT FROM id
GROUP BY 1, 2, 3, 4
