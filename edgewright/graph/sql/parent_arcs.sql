SELECT DISTINCT src, dst
FROM $typed_relations
WHERE directed AND src <> dst AND attributes = id
  AND upper(attribute_type) IN ('IS_A', 'PART_OF', 'MEMBER_OF')
