WITH RECURSIVE numbered AS MATERIALIZED (
  SELECT row_number() OVER () AS basket, * FROM kg_reference
), items AS (
  SELECT basket, name || '=' || lower(trim(value, $whitespace)) AS item
  FROM (UNPIVOT numbered ON effect, mechanism, celllinename, celltype, organ, organism, tissue)
  WHERE trim(value, $whitespace) NOT IN ('', $missing)
), subsets AS (
  SELECT basket, [item] AS itemset FROM items
  UNION ALL
  SELECT basket, list_append(itemset, item)
  FROM subsets JOIN items USING (basket)
  WHERE item > itemset[-1]
), supports AS (
  SELECT itemset, count(*) AS n, (SELECT count(*) FROM kg_reference) AS total
  FROM subsets
  GROUP BY itemset
), rules AS (
  SELECT [item FOR item IN itemset IF item <> consequent] AS antecedent, consequent, n AS n_support
  FROM supports, unnest(itemset) AS choices(consequent)
  WHERE n >= 5 AND n * 1000 >= total
)
SELECT rules.*, n_support / a.n AS confidence, confidence / (c.n / c.total) AS lift
FROM rules JOIN supports a ON a.itemset = antecedent JOIN supports c ON c.itemset = [consequent]
WHERE n_support * 10 >= a.n * 3
