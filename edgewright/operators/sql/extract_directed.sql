SELECT id AS rel_id, inkey[1] AS src, controltype AS rel_type, effect, mechanism,
       num_refs AS ref_count, outkey[1] AS dst, id AS id2, biomarkertype, celllinename, celltype,
       changetype, organ, organism, quantitativetype, tissue, nct_id, phase
FROM $directed_candidates JOIN $rolled_up_evidence USING (id)
