SELECT * FROM $extract_attributes WHERE rel_type IS NOT NULL
