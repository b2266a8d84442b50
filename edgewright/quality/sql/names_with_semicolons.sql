SELECT id, name, contains(name, ';;') AS has_double,
       replace(replace(name, ';;', ':'), ';', ':') AS export_name
FROM $stripped_entities
WHERE id IS NOT NULL AND nodetype IS NOT NULL AND contains(name, ';')
