SELECT id AS rel_id,
       CASE WHEN (inkey[1] IS NULL) <> (outkey[1] IS NULL) THEN 'one_endpoint'
            WHEN n_evidence IS NULL THEN 'no_evidence'
            WHEN directed THEN 'directed'
            WHEN src IS NULL OR dst IS NULL THEN 'short_key'
            ELSE 'undirected' END AS fate,
       CASE WHEN attributes IS DISTINCT FROM id THEN 'not_attribute'
            WHEN NOT directed THEN 'no_endpoint'
            WHEN attribute_type IS NULL THEN 'no_type'
            ELSE 'attribute' END AS attribute_fate
FROM $typed_relations LEFT JOIN $evidence_counts USING (id)
