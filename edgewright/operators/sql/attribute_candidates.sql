SELECT * FROM $directed_candidates WHERE attributes = id
