SELECT record_id, id AS rel_id, src, dst, ref_count
FROM $judged_records
WHERE dataset = 'directed' AND reason IS NULL
