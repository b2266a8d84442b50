WITH arcs AS (FROM $arcs), labels AS (FROM $labels_for_import)
SELECT a.src AS drug_id,
       (row_number() OVER (PARTITION BY a.src ORDER BY count(*) DESC, b.dst))::INT AS place,
       b.dst AS disease_id, count(*) AS n_proteins
FROM arcs a
JOIN arcs b ON a.dst = b.src AND a.src <> b.dst
ANTI JOIN arcs forth ON forth.src = a.src AND forth.dst = b.dst
ANTI JOIN arcs back ON back.src = b.dst AND back.dst = a.src
WHERE a.src IN (SELECT id FROM labels WHERE label = 'DRUG')
  AND a.dst IN (SELECT id FROM labels WHERE label = 'PROTEIN')
  AND b.dst IN (SELECT id FROM labels WHERE label = 'DISEASE')
GROUP BY a.src, b.dst
QUALIFY place <= 10
