SELECT id, array_to_string(nullif(list_sort(list_distinct(list(COLUMNS($properties)))), []), ', ')
FROM kg_reference
WHERE id IS NOT NULL
GROUP BY id
