"""Test graph and model queries with no plain SQL equivalent, running each by name on this graph:

1 (Drug) -> 2 (Protein) <-> 3 (Protein) -> 4 (Disease)      5 -- 6      7 is-a 8 is-a 7
"""

import pytest

from edgewright.catalog import QUERIES
from edgewright.runtime.files import list_names
from edgewright.runtime.scratch import scratch_root
from tests.support import (
    to_multiset,
    make_entities_df,
    make_evidence_df,
    relation,
    make_relations_df,
)

LABELS = {1: "Drug", 2: "Protein", 3: "Protein", 4: " disease", 5: "Protein", 9: "Drug"}
NODES = range(1, 9)


def write_source(spark, data_dir, relations, evidence=(), entities=()) -> str:
    make_relations_df(spark, *relations).write.parquet(f"{data_dir}/kg_control.parquet")
    make_evidence_df(spark, *evidence).write.parquet(f"{data_dir}/kg_reference.parquet")
    make_entities_df(spark, *entities).write.parquet(f"{data_dir}/kg_node.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    relations = [relation(id, id // 10, id % 10) for id in (12, 23, 32, 34)]
    relations.append(relation(56, inoutkey=[6, 5]))
    for id in (78, 87):
        relations.append(
            relation(id, id // 10, id % 10, attributes=id, relationship="is-a")
        )
    effects = {12: "positive", 23: "positive", 34: "negative"}
    evidence = [{"id": id, "effect": effect} for id, effect in effects.items()]
    entities = [(id, "name", label) for id, label in LABELS.items()]
    data_dir = write_source(
        spark, tmp_path_factory.mktemp("small"), relations, evidence, entities
    )
    return lambda name, *columns: to_multiset(
        QUERIES[name](spark, data_dir).select(*columns)
    )


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("core_numbers", "core", dict.fromkeys(NODES, 1)),
        ("feedback_loop_components", "component", {2: 2, 3: 2}),
        ("graph_communities", "community", dict(zip(NODES, [1, 1, 1, 1, 5, 5, 7, 7]))),
        (
            "approx_betweenness",
            "betweenness",
            dict(zip(NODES, [0, 2 / 21, 2 / 21, 0, 0, 0, 0, 0])),
        ),
        (
            "approx_three_hop_reach",
            "reach_3",
            dict(zip(NODES, [3, 3, 3, 3, 1, 1, 1, 1])),
        ),
        ("disease_network_propagation", "disease_id", dict.fromkeys(NODES, 4)),
        ("cluster_node_roles", "n_ends", dict(zip(NODES, [1, 3, 3, 1, 1, 1, 2, 2]))),
        ("predict_node_labels", "held_out", {node: node == 5 for node in NODES}),
        ("predict_missing_links", "partner_id", {1: 3, 2: 4, 3: 1, 4: 2}),
    ],
)
def test_query_returns_expected_value_per_node(run, name, column, expected):
    assert dict(run(name, "id", column).keys()) == pytest.approx(expected)


def test_best_supported_paths_start_at_drugs(run):
    expected = [(1, None), (2, 1), (3, 2), (4, 3), (9, None)]
    assert run("best_supported_paths", "id", "previous_id") == to_multiset(expected)


def test_effects_are_predicted_for_directed_relations_but_not_attributes(run):
    expected = [(12, "positive"), (23, "positive"), (32, None), (34, "negative")]
    assert run("predict_relation_effect", "rel_id", "known_effect") == to_multiset(
        expected
    )


def test_pagerank_without_sink_nodes_ranks_all_nodes_and_drops_intermediate_tables(
    spark, tmp_path
):
    data_dir = write_source(
        spark, tmp_path, [relation(1, 1, 2), relation(2, inoutkey=[2, 3])]
    )
    rank_1, rank_2, rank_3 = [1 / 3] * 3
    for _ in range(20):
        rank_1, rank_2, rank_3 = (
            0.05,
            0.05 + 0.85 * (rank_1 + rank_3),
            0.05 + 0.85 * rank_2,
        )
    scratch_before = set(list_names(spark, scratch_root(spark)))
    ranks_df = QUERIES["node_pagerank"](spark, data_dir)
    assert dict(ranks_df.collect()) == pytest.approx(
        {1: rank_1, 2: rank_2, 3: rank_3}, rel=1e-12
    )
    assert len(set(list_names(spark, scratch_root(spark))) - scratch_before) == 1
