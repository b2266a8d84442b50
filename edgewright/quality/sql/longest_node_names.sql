SELECT (row_number() OVER (ORDER BY length(name) DESC, id, name, upper(nodetype)))::INT AS place,
       id, name, upper(nodetype) AS label, length(name)::INT AS name_length
FROM $stripped_entities
WHERE id IS NOT NULL AND name IS NOT NULL AND nodetype IS NOT NULL
QUALIFY place <= 100
