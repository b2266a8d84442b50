SELECT id, replace(replace(trim(fields[2], $whitespace), ';;', ':'), ';', ':') AS name,
       upper(trim(fields[3], $whitespace)) AS label
FROM $judged_records
WHERE dataset = 'node' AND reason IS NULL
