SELECT id AS rel_id, src, replace(texts[4], '-', '_') AS rel_type, dst
FROM $judged_records
WHERE dataset = 'attribute' AND reason IS NULL
