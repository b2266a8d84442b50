import numpy as np
import pandas as pd
import pytest

from edgewright.graph.links import relations_to_links
from edgewright.learning.effects import predict_effects
from edgewright.learning.labels import predict_labels
from edgewright.learning.missing_links import backtest_link_predictions
from edgewright.learning.roles import node_roles
from edgewright.operators.edges import build_projected_edges
from edgewright.sources.tables import Source
from tests.graph.brute_force import neighbours
from tests.support import (
    to_multiset,
    make_entities_df,
    make_evidence_df,
    relation,
    make_relations_df,
    table,
)


def test_label_prediction_meets_holdout_accuracy_threshold(sample):
    nodes = predict_labels(sample.relations, sample.entities).toPandas()
    held_out = nodes[nodes.held_out]
    assert len(held_out) >= 200
    assert (held_out.label == held_out.predicted_label).mean() >= 0.78
    assert nodes.confidence.between(0, 1).all()


@pytest.mark.parametrize(
    ("nodetype", "guess"), [(" ", (None, None)), ("Drug", ("DRUG", 1.0))]
)
def test_label_prediction_handles_minimal_training_data(spark, nodetype, guess):
    entities = make_entities_df(spark, (1, "a", nodetype), (5, "b", "Protein"))
    actual = predict_labels(make_relations_df(spark, relation(1, 1, 5)), entities)
    assert to_multiset(actual.drop("label")) == to_multiset(
        [(1, False, *guess), (5, True, *guess)]
    )


def test_rarest_of_many_labels_is_predicted_from_relation_type(spark):
    members = [
        (label, 10 * label + n)
        for label in range(300)
        for n in range(4 if label else 2)
    ]
    rows = [relation(id, id, -1, controltype=f"type {label}") for label, id in members]
    entities = make_entities_df(
        spark, *[(id, "name", f"LABEL {label}") for label, id in members]
    )
    held_out = predict_labels(make_relations_df(spark, *rows), entities).where(
        "held_out"
    )
    assert to_multiset(held_out.select("id", "predicted_label")) == to_multiset(
        (10 * label, f"LABEL {label}") for label in range(300)
    )


def test_effect_prediction_meets_holdout_auc_threshold(sample):
    relations = predict_effects(sample.source).toPandas()
    held_out = relations[relations.held_out]
    positive_scores = held_out.p_positive[
        held_out.known_effect == "positive"
    ].to_numpy()
    negative_scores = held_out.p_positive[
        held_out.known_effect == "negative"
    ].to_numpy()
    assert len(held_out) >= 500
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.8
    assert relations.p_positive.between(0, 1).all()


def test_effect_probability_is_one_half_without_evidence(spark):
    source = Source(
        make_relations_df(spark, relation(1, 1, 2)),
        make_evidence_df(spark),
        make_entities_df(spark),
    )
    assert to_multiset(predict_effects(source)) == to_multiset([(1, None, False, 0.5)])


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_link_prediction_recovers_held_out_links(request, tables):
    links = relations_to_links(request.getfixturevalue(tables).relations)
    held_out = neighbours(link for link in to_multiset(links) if sum(link) % 10 == 0)
    train = neighbours(link for link in to_multiset(links) if sum(link) % 10 != 0)
    predictions = backtest_link_predictions(links).collect()
    for row in predictions:
        assert row.partner_id in train.keys() - train[row.id] - {row.id}
        assert row.is_hidden == (row.partner_id in held_out.get(row.id, ()))
    n_recoverable = sum(
        len(held_out[node] & train.keys()) for node in held_out.keys() & train.keys()
    )
    assert sum(row.is_hidden for row in predictions) >= 0.2 * n_recoverable


def make_typed_self_loops(spark, types):
    """Build relations with one node per entry in `types`, each with an undirected self-loop of that type."""
    rows = [
        relation(n, inoutkey=[n, n], controltype=str(rel_type))
        for n, rel_type in enumerate(types)
    ]
    return make_relations_df(spark, *rows)


@pytest.mark.parametrize("n_profiles", [1, 2, 7, 8, 9])
def test_assigns_role_to_every_node_with_few_distinct_profiles(spark, n_profiles):
    relations = make_typed_self_loops(spark, [*range(n_profiles)] * 2)
    roles = dict(node_roles(relations).drop("n_ends").collect())
    assert len(roles) == 2 * n_profiles
    assert set(roles.values()) == set(range(min(n_profiles, 8)))
    assert all(roles[node] == roles[node + n_profiles] for node in range(n_profiles))


def test_many_rare_relation_types_produce_distinct_roles(spark):
    roles = node_roles(make_typed_self_loops(spark, range(100)), n_roles=100)
    assert roles.select("role").distinct().count() == 100
