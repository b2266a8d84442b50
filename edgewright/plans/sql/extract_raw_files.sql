SELECT dataset,
       array_to_string(
         [CASE WHEN regexp_matches(f, '[|"\r\n]') THEN '"' || replace(f, '"', '""') || '"'
               ELSE coalesce(f, '') END FOR f IN fields], '|') AS record
FROM $extract_fields
