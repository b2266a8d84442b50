SELECT kg_reference.*, controltype, num_refs FROM kg_reference JOIN kg_control USING (id)
