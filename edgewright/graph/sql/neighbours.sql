WITH ends AS (SELECT src, dst FROM $typed_relations WHERE src <> dst)
SELECT src AS id, dst AS neighbour FROM ends UNION SELECT dst, src FROM ends
