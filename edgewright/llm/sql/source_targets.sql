-- The sizes and targets of source_mix. Sources reach their caps in order of cap per weight, and
-- the words per unit of weight are the most that any number of capped sources leaves to the rest.
WITH sizes AS (
  SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
  FROM documents
), sources AS (
  SELECT source, sum(size)::BIGINT AS source_size,
         [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
  FROM sizes GROUP BY source
), levels AS (
  SELECT (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER capped, 0))::DOUBLE
         / (sum(weight) OVER () - coalesce(sum(weight) OVER capped, 0)) AS level
  FROM sources
  WINDOW capped AS (
    ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  )
)
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
