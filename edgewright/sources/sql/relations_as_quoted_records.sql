SELECT array_to_string(
         [CASE WHEN regexp_matches(f, '[|"\r\n]') THEN '"' || replace(f, '"', '""') || '"'
               ELSE coalesce(f, '') END
          FOR f IN [id::VARCHAR, replace(inkey::VARCHAR, 'NULL', 'None'),
                    replace(outkey::VARCHAR, 'NULL', 'None'),
                    replace(inoutkey::VARCHAR, 'NULL', 'None'),
                    controltype, relationship, attributes::VARCHAR, num_refs::VARCHAR]], '|') AS record
FROM kg_control
