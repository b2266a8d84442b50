SELECT id, count(*) AS n_rows, count(DISTINCT name) AS n_names,
       list(DISTINCT label ORDER BY label) AS labels,
       CASE WHEN len(labels) > 1 THEN 'label' WHEN n_names > 1 THEN 'name' ELSE 'copy' END AS conflict
FROM $build_node_table
GROUP BY id
HAVING n_rows > 1
