SELECT id, replace(replace(trim(name, $whitespace), ';;', ':'), ';', ':') AS name,
       upper(trim(label, $whitespace)) AS label
FROM $extract_nodes
