SELECT *
FROM (SELECT rel_id, count(*) AS n_records FROM $combined_edges GROUP BY rel_id)
JOIN (SELECT rel_id, count(*) AS n_merged, count(DISTINCT e) AS n_distinct
      FROM $merge_edges e GROUP BY rel_id) USING (rel_id)
WHERE n_records > 1
