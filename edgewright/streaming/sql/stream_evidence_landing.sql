SELECT DISTINCT event_id, id AS rel_id, found_at, logged_at,
       CASE WHEN id IS NULL THEN 'no_relation'
            WHEN found_at IS NULL THEN 'no_time'
            WHEN logged_at > found_at + INTERVAL 24 HOUR THEN 'late'
            ELSE 'accepted' END AS route
FROM evidence_feed
