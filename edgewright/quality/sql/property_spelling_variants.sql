WITH spellings AS (
  SELECT property, spelling, count(*) AS n
  FROM (UNPIVOT kg_reference ON COLUMNS($properties) INTO NAME property VALUE spelling)
  WHERE trim(spelling, $whitespace) NOT IN ('', $missing)
  GROUP BY ALL
)
SELECT property, lower(trim(spelling, $whitespace)) AS term, count(*) AS n_spellings,
       sum(n)::BIGINT AS n_cells, first(spelling ORDER BY n DESC, spelling) AS commonest
FROM spellings
GROUP BY 1, 2
HAVING count(*) >= 2
