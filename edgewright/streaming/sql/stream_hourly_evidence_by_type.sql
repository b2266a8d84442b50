SELECT to_timestamp(floor(epoch(found_at) / 3600) * 3600) AS hour_start,
       coalesce(r.rel_type, '_') AS rel_type,
       count(DISTINCT event_id) AS n_events, count(DISTINCT e.id) AS n_relations
FROM evidence_feed e LEFT JOIN $typed_relations r USING (id)
WHERE found_at IS NOT NULL
GROUP BY 1, 2
