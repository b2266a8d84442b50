SELECT id,
       CASE WHEN COLUMNS($properties) <> ''
             AND trim(COLUMNS($properties), $whitespace) NOT IN ($missing)
            THEN trim(COLUMNS($properties), $whitespace) END
FROM kg_reference
