SELECT record_id, ends[1] AS src, ends[2] AS dst, numbers[2] AS src_id, numbers[3] AS dst_id
FROM $raw_fields
WHERE dataset = 'attribute' AND fields IS NOT NULL
