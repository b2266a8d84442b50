WITH counts AS (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM $rolled_up_evidence)
SELECT column_name, n_rows, n_rows - n_filled AS n_missing
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_filled)
