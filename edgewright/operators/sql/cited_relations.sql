SELECT * FROM kg_control JOIN $evidence_counts USING (id)
