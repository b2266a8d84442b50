WITH ends AS (SELECT src, dst, directed FROM $typed_relations WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT id,
       (SELECT count(*) FROM ends WHERE directed AND src = n.id) AS out_degree,
       (SELECT count(*) FROM ends WHERE directed AND dst = n.id) AS in_degree,
       (SELECT count(*) FROM ends WHERE NOT directed AND n.id IN (src, dst)) AS undirected_degree,
       (SELECT count(*) FROM $neighbours x WHERE x.id = n.id) AS n_neighbours
FROM (SELECT DISTINCT id FROM kg_node WHERE id IS NOT NULL) n
