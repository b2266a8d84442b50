SELECT rel_id, src, rel_type, ref_count, dst FROM $build_edge_table WHERE ref_count = 0
