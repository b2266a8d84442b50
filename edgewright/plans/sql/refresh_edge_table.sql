-- A full build, in which the updated relations and evidence take the place of the source tables.
WITH updated_relations AS (FROM $upsert_relations),
     all_evidence AS (
       FROM kg_reference
       UNION ALL SELECT * EXCLUDE (event_id, found_at, logged_at) FROM evidence_feed
     )
SELECT * FROM (
  WITH kg_control AS (FROM updated_relations), kg_reference AS (FROM all_evidence)
  SELECT * FROM $build_edge_table
)
