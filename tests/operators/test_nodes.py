"""Tests for building and repairing nodes. The corrupted names are synthetic."""

from edgewright.operators.extracts import build_node_extract
from edgewright.operators.nodes import node_table, repair_nodes
from tests.support import to_multiset, make_entities_df, get_physical_plan


def test_node_table_drops_entities_with_null_fields(spark):
    rows = [
        (1, " a;;b ", " drug"),
        (1, "NA", ""),
        (None, "x", "y"),
        (2, None, "y"),
        (3, "x", None),
    ]
    assert to_multiset(node_table(make_entities_df(spark, *rows))) == to_multiset(
        [(1, "a:b", "DRUG"), (1, "NA", "")]
    )


def test_not_null_filters_are_pushed_down(awkward):
    plan = get_physical_plan(node_table(awkward.entities))
    assert (
        "PushedFilters: [IsNotNull(id), IsNotNull(name), IsNotNull(nodetype)]" in plan
    )


def test_repair_splits_embedded_records_into_nodes(spark):
    corrupted_row = (2, "beta|Protein\r\n3|gam;ma|Disease\nx|y|z\n4|delta", "Drug")
    nodes, rejected = repair_nodes(
        build_node_extract(make_entities_df(spark, corrupted_row, (1, "a\nb", "Drug")))
    )
    assert to_multiset(nodes) == to_multiset(
        [
            (1, "a\nb", "DRUG", False),
            (2, "beta", "PROTEIN", True),
            (3, "gam:ma", "DISEASE", True),
        ]
    )
    assert to_multiset(rejected) == to_multiset(
        [(2, 3, "x|y|z", "bad_id"), (2, 4, "4|delta", "malformed")]
    )
