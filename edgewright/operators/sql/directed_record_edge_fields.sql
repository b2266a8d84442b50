SELECT * EXCLUDE (id2) FROM $directed_file_fields
