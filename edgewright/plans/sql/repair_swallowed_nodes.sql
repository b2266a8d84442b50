WITH carriers AS (
  SELECT * FROM $extract_nodes WHERE contains(name, chr(10)) AND contains(name, '|')
), lines AS (
  SELECT string_split(unnest(string_split(id || '|' || name, chr(10))), '|') AS fields FROM carriers
), nodes AS (
  SELECT *, false AS recovered FROM $extract_nodes ANTI JOIN carriers USING (name)
  UNION ALL
  SELECT try_cast(
           regexp_extract(trim(fields[1], $whitespace), '^([+-]?[0-9]+)(\.0*)?\z', 1) AS BIGINT),
         fields[2], fields[3], true
  FROM lines
  WHERE len(fields) = 3
)
SELECT id, replace(replace(trim(name, $whitespace), ';;', ':'), ';', ':') AS name,
       upper(trim(label, $whitespace)) AS label, recovered
FROM nodes
WHERE id IS NOT NULL
