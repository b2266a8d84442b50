-- Every raw record with its fields as read, as integers and as cleaned text; null if malformed.
WITH records AS (
  SELECT 'directed' AS dataset, 18 AS width, * FROM raw_directed
  UNION ALL SELECT 'undirected', 18, * FROM raw_undirected
  UNION ALL SELECT 'attribute', 5, * FROM raw_attribute
  UNION ALL SELECT 'node', 3, * FROM raw_node
), tokenized AS (
  SELECT *, regexp_extract_all(record || '|', '("(?:[^"]|"")*"|[^"|\r\n][^|\r\n]*|)\|', 1) AS tokens
  FROM records
)
SELECT dataset, record_id, record,
       CASE WHEN len(tokens) = width AND array_to_string(tokens, '|') = record
            THEN [CASE WHEN t LIKE '"%' THEN replace(t[2:-2], '""', '"') ELSE t END FOR t IN tokens]
       END AS fields,
       CASE dataset
         WHEN 'directed' THEN [fields[2], fields[7]]
         WHEN 'undirected' THEN string_split(translate(fields[3], '[]', ''), ',')
         WHEN 'attribute' THEN [fields[2], fields[5]]
       END AS ends,
       CASE dataset WHEN 'directed' THEN fields[6] WHEN 'undirected' THEN fields[8] END AS count_text,
       [try_cast(regexp_extract(trim(t, $whitespace), '^([+-]?[0-9]+)(\.0*)?\z', 1) AS BIGINT)
        FOR t IN [fields[1], ends[1], ends[2], count_text]] AS numbers,
       numbers[1] AS id, numbers[2] AS src, numbers[3] AS dst,
       try_cast(numbers[4] AS INT) AS ref_count,
       [CASE WHEN t <> '' AND trim(t, $whitespace) NOT IN ($missing) THEN trim(t, $whitespace) END
        FOR t IN fields] AS texts
FROM tokenized
