WITH split AS (
  SELECT string_split(line, '|') AS fields,
         regexp_extract(trim(fields[1], $whitespace), '^([+-]?[0-9]+)(\.0*)?\z', 1) AS digits,
         try_cast(digits AS BIGINT) AS id
  FROM node_dump_lines
)
SELECT id, nullif(fields[2], 'None') AS name, nullif(fields[3], 'None') AS label
FROM split
WHERE len(fields) = 3 AND id IS NOT NULL
