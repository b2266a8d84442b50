SELECT id AS rel_id, count(DISTINCT event_id) AS n_evidence, max(found_at) AS last_found_at,
       array_to_string(nullif(list_sort(list_distinct(list(COLUMNS($properties)))), []), ', ')
FROM evidence_feed
WHERE id IS NOT NULL
GROUP BY id
