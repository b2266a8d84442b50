SELECT rel_id, rel_type, replace(rel_type, '-', '_') AS safe FROM $extract_attributes
