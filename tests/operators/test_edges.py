import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewright.operators.edges import (
    drop_dangling,
    build_projected_edges,
    build_edge_table,
)
from edgewright.schemas import PROPERTIES
from tests.awkward_tables import RELATION_IDS, EdgeCaseRowGenerator
from tests.support import (
    to_multiset,
    make_entities_df,
    make_evidence_df,
    get_physical_plan,
    relation,
    make_relations_df,
)

COMPARED_COLUMNS = ("src", "rel_type", "dst", "ref_count", "organ", "phase")


def make_attribute_relation(relationship: str | None, **columns) -> dict:
    return relation(1, 10, 20, attributes=1, relationship=relationship, **columns)


# Each case is (relation, evidence rows, expected edges projected to COMPARED_COLUMNS).
CASES = {
    "later keys are ignored": (
        relation(1, inkey=[10, 11], outkey=[20], controltype=" Mol-Transport "),
        [{}],
        [(10, "MOL-TRANSPORT", 20, 1, "_", "_")],
    ),
    "no evidence": (relation(1, 10, 20), [], []),
    "only a start": (
        relation(1, inkey=[10], outkey=[None, 20], inoutkey=[1, 2]),
        [{}],
        [],
    ),
    "undirected, in stored order and without trials": (
        relation(1, inkey=[], inoutkey=[30, 10, 99]),
        [{"phase": "Phase 2", "organ": "skin"}],
        [(30, "BINDING", 10, 1, "skin", "_")],
    ),
    "short key list": (relation(1, inoutkey=[30]), [{}], []),
    "joined before it is cleaned": (
        relation(1, 10, 20, num_refs=40000),
        [{"organ": " a ", "phase": "N/A"}, {"organ": " b ", "phase": "Phase 2"}],
        [(10, "BINDING", 20, 40000, "a ,  b", "N/A, Phase 2")],
    ),
    "missing and blank values": (
        relation(1, 10, 20, num_refs=None, controltype=None),
        [{"organ": "  ", "phase": "N/A"}],
        [(10, "_", 20, 0, "", "_")],
    ),
    "attribute with evidence": (
        make_attribute_relation("is-a"),
        [{}],
        [(10, "BINDING", 20, 1, "_", "_"), (10, "IS_A", 20, 0, "_", "_")],
    ),
    "attribute without a type": (make_attribute_relation(" None "), [], []),
    "identical edges collapse": (
        make_attribute_relation("is-a", controltype="is_a", num_refs=0),
        [{"effect": "NA"}],
        [(10, "IS_A", 20, 0, "_", "_")],
    ),
    "edges that differ in case both stay": (
        make_attribute_relation("is-a", controltype="IS_A", num_refs=0),
        [{}],
        [(10, "IS_A", 20, 0, "_", "_")] * 2,
    ),
    "edges that differ in one property both stay": (
        make_attribute_relation("is-a", controltype="is_a", num_refs=0),
        [{"tissue": "bone"}],
        [(10, "IS_A", 20, 0, "_", "_")] * 2,
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_builds_expected_edges_for_single_relation(spark, case):
    relation_row, evidence_rows, expected = CASES[case]
    evidence = make_evidence_df(
        spark, {"id": None}, {"id": 2}, *[{"id": 1, **row} for row in evidence_rows]
    )
    assert to_multiset(
        build_edge_table(make_relations_df(spark, relation_row), evidence).select(
            *COMPARED_COLUMNS
        )
    ) == to_multiset(expected)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(seed=st.integers(0, 2**32))
def test_projection_matches_edge_table_with_duplicated_and_repartitioned_evidence(
    spark, seed
):
    generator = EdgeCaseRowGenerator(seed)
    relations = make_relations_df(spark, *map(generator.relation, RELATION_IDS))
    evidence = make_evidence_df(spark, *[generator.evidence() for _ in range(200)])
    projected = build_projected_edges(
        relations, evidence.union(evidence).repartition(3), ["organ"]
    )
    assert to_multiset(projected) == to_multiset(
        build_edge_table(relations, evidence).select(*projected.columns)
    )


def test_edge_build_shuffles_each_input_once_and_stays_in_jvm(awkward, as_at_scale):
    plan = get_physical_plan(build_edge_table(awkward.relations, awkward.evidence))
    assert plan.count("Exchange") == 2
    assert plan.count("partial_collect_set") == len(PROPERTIES)
    assert not any(
        operator in plan for operator in ("Python", "Expand", "Cartesian", "Broadcast")
    )


def test_dangling_edges_are_rejected_with_missing_endpoint_reason(spark):
    relations = make_relations_df(
        spark, *[relation(n, n % 2, n // 2) for n in range(4)]
    )
    edges = build_edge_table(
        relations, make_evidence_df(spark, *[{"id": n} for n in range(4)])
    )
    accepted, rejected = drop_dangling(
        edges, make_entities_df(spark, (1, "a", "Drug"), (1, "b", "Drug"))
    )
    assert to_multiset(accepted.select("rel_id")) == to_multiset([(3,)])
    assert dict(rejected.select("rel_id", "reason").collect()) == {
        0: "neither",
        1: "no_end",
        2: "no_start",
    }
