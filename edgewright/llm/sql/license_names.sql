-- The places at which license_scan finds the name of a license.
WITH texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents
), places AS (
  SELECT doc_id, place, string_agg(word || ' ', '') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
  FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), names(phrase, label) AS (
  VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'),
         ('cc by ', 'cc-by'), ('mit license ', 'mit')
), found AS (
  SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
         string_agg(DISTINCT label, ',' ORDER BY label) AS labels
  FROM places JOIN names ON starts_with(ahead, phrase) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
