SELECT record_id, fields[3] AS inoutkey, src, dst
FROM $raw_fields
WHERE dataset = 'undirected' AND fields IS NOT NULL
