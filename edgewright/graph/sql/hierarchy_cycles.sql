SELECT src AS child_id, dst AS parent_id, depth + 1 AS cycle_length
FROM $parent_arcs JOIN $hierarchy_closure ON id = dst AND ancestor_id = src
