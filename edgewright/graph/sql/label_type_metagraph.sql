WITH labels AS (SELECT id, min(label) AS label FROM $build_node_table GROUP BY id)
SELECT a.label AS src_label, rel_type, b.label AS dst_label, count(*) AS n_edges,
       sum(ref_count)::BIGINT AS ref_total, count(DISTINCT src) AS n_src, count(DISTINCT dst) AS n_dst
FROM $build_edge_table JOIN labels a ON a.id = src JOIN labels b ON b.id = dst
GROUP BY ALL
