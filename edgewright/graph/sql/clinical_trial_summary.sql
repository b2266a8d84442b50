WITH trials AS (
  SELECT id, upper(trim(nct_id, $whitespace)) AS trial,
         list_max(regexp_extract_all(phase, '[1-4]'))::INT AS number
  FROM kg_reference
  WHERE trim(nct_id, $whitespace) NOT IN ('', '_', $missing)
)
SELECT inkey[1] AS src, outkey[1] AS dst, count(DISTINCT trial) AS n_trials,
       max(number) AS max_phase, count(DISTINCT trial) FILTER (number >= 3) AS n_late_trials
FROM $directed_candidates JOIN trials USING (id)
GROUP BY 1, 2
