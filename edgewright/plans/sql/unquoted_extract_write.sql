SELECT dataset,
       array_to_string([coalesce(f, 'None') FOR f IN fields], '|') AS record,
       len([f FOR f IN fields IF regexp_matches(f, '^"|[|\r\n]')]) > 0 AS unsafe
FROM $extract_fields
WHERE dataset <> 'directed'
