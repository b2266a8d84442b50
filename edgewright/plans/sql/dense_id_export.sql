WITH numbers AS (
  SELECT id, row_number() OVER (ORDER BY id) - 1 AS number FROM $extract_nodes GROUP BY id
)
SELECT rel_id, a.number AS src_index, rel_type, b.number AS dst_index, ref_count
FROM $build_edge_table JOIN numbers a ON a.id = src JOIN numbers b ON b.id = dst
