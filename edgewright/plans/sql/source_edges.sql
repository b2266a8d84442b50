-- Every edge that the source relations give, filled but neither deduplicated nor upper-cased.
WITH relations AS (
  SELECT * FROM $typed_relations WHERE src IS NOT NULL AND dst IS NOT NULL
), cleaned AS (
  SELECT id,
         CASE WHEN COLUMNS($properties) <> ''
               AND trim(COLUMNS($properties), $whitespace) NOT IN ($missing)
              THEN trim(COLUMNS($properties), $whitespace) END
  FROM $rolled_up_evidence
), edges AS (
  SELECT src, dst, own_type AS rel_type, num_refs, cleaned.*
  FROM relations JOIN cleaned USING (id) WHERE directed
  UNION ALL BY NAME
  SELECT src, dst, own_type AS rel_type, num_refs, cleaned.* EXCLUDE (nct_id, phase)
  FROM relations JOIN cleaned USING (id) WHERE NOT directed
  UNION ALL BY NAME
  SELECT src, dst, attribute_type AS rel_type, id
  FROM relations WHERE directed AND attributes = id AND attribute_type IS NOT NULL
)
SELECT id AS rel_id, src, coalesce(COLUMNS(['rel_type', 'effect', 'mechanism']), '_'),
       coalesce(num_refs, 0) AS ref_count, dst,
       coalesce(COLUMNS(* EXCLUDE (id, src, rel_type, effect, mechanism, num_refs, dst)), '_')
FROM edges
