WITH lines AS (
  SELECT unnest(string_split(record, chr(10))) AS line
  FROM $unquoted_extract_write
  WHERE dataset = 'attribute'
), split AS (
  SELECT [nullif(f, 'None') FOR f IN string_split(line, '|')] AS fields FROM lines
)
SELECT fields[1] AS rel_id, fields[2] AS src, fields[3] AS id2, fields[4] AS rel_type,
       fields[5] AS dst
FROM split
WHERE len(fields) = 5
