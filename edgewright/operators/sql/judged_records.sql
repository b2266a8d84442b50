SELECT *,
       CASE WHEN fields IS NULL THEN 'malformed'
            WHEN id IS NULL THEN 'bad_id'
            WHEN len(ends) < 2 THEN 'short_key'
            WHEN dataset <> 'node' AND (src IS NULL OR dst IS NULL) THEN 'bad_endpoint'
            WHEN count_text <> '' AND ref_count IS NULL THEN 'bad_count'
            WHEN dataset = 'attribute' AND texts[4] IS NULL THEN 'no_type'
       END AS reason
FROM $raw_fields
