WITH firsts AS (
  SELECT id, event_id, found_at, lower(trim(effect, $whitespace)) AS sign
  FROM evidence_feed
  WHERE id IS NOT NULL AND found_at IS NOT NULL AND sign IN ('positive', 'negative')
  QUALIFY row_number() OVER (PARTITION BY id, sign ORDER BY found_at, event_id) = 1
)
SELECT id AS rel_id, a.sign AS first_effect, a.found_at AS first_at,
       b.event_id AS conflict_event_id, b.found_at AS conflict_at
FROM firsts a JOIN firsts b USING (id)
WHERE (a.found_at, a.event_id) < (b.found_at, b.event_id)
