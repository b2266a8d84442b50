SELECT rel_id, src, coalesce(COLUMNS(['rel_type', 'effect', 'mechanism']), '_'),
       coalesce(ref_count, 0) AS ref_count, dst,
       coalesce(COLUMNS(* EXCLUDE (rel_id, src, rel_type, effect, mechanism, ref_count, dst)), '_')
FROM $combined_edges
