SELECT label, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, label) AS place
FROM $build_node_table
GROUP BY label
