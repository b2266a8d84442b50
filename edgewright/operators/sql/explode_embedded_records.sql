WITH carriers AS (
  SELECT id, regexp_split_to_array(id || '|' || name, '\r?\n') AS lines
  FROM kg_node
  WHERE id IS NOT NULL AND contains(name, chr(10)) AND contains(name, '|')
), split AS (
  SELECT id, generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), '|') AS fields
  FROM carriers
)
SELECT id AS carrier_id, line_no::INT AS line_no, len(fields)::INT AS n_fields,
       fields[1] AS id_text, fields[2] AS name, fields[3] AS label
FROM split
