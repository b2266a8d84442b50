import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from edgewright.graph.drugs import repurposing_candidates
from edgewright.graph.similarity import similar_sets
from edgewright.graph.two_step import top_two_hop_targets
from tests.graph.brute_force import LINKS, neighbours
from tests.support import to_multiset, make_entities_df, make_pairs_df, table

pytestmark = pytest.mark.usefixtures("as_at_scale")


@pytest.mark.parametrize(
    ("threshold", "min_shared", "max_listed"),
    [
        (Fraction(1, 2), 3, 100),
        (Fraction(1, 2), 1, 6),
        (Fraction(3, 10), 1, 100),
        (Fraction(1), 1, 4),
    ],
)
def test_similar_sets_match_brute_force(spark, threshold, min_shared, max_listed):
    rng = random.Random(0)
    weights = [1 / (item + 1) for item in range(25)]
    sets = [
        set(rng.choices(range(25), weights, k=rng.randint(1, 18))) for _ in range(120)
    ]
    sets += sets[:8]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if len(x & y) >= max(min_shared, threshold * len(x | y))
    ]
    members = table(
        spark, "id bigint, item bigint", [(n, i) for n, s in enumerate(sets) for i in s]
    )
    actual = similar_sets(
        members, threshold, min_shared=min_shared, max_listed=max_listed
    )
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize(
    "hub_paths",
    [10**6, 2400, 500, 0],
    ids=["no hub", "one hub", "some hubs", "over 100 hubs"],
)
def test_top_two_hop_targets_match_brute_force(spark, hub_paths):
    extra_links = [(500 + n, 1 + n * step % 50) for n in range(40) for step in (1, 7)]
    adjacency = neighbours(LINKS + extra_links)
    weights = {node: 1 + node % 3 for node in adjacency}
    expected = []
    for source, middle_nodes in adjacency.items():
        scores = Counter()
        for middle in middle_nodes:
            scores.update(
                dict.fromkeys(adjacency[middle] - middle_nodes, weights[middle])
            )
        top_k = sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:4]
        expected += [(source, rank, *pair) for rank, pair in enumerate(top_k, 1)]
    arcs = [(src, dst, weights[src]) for src in adjacency for dst in adjacency[src]]
    second_hop = table(spark, "middle bigint, target bigint, weight bigint", arcs)
    first_hop = second_hop.drop("weight").toDF("source", "middle")
    actual = top_two_hop_targets(
        first_hop,
        second_hop,
        first_hop.toDF("source", "target"),
        k=4,
        hub_paths=hub_paths,
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_only_top_k_candidate_pairs_are_materialized(spark, saved):
    spokes = range(100, 300)
    community = range(400, 430)
    arcs = [*[(0, node, 1) for node in spokes], *[(1, node, 1) for node in community]]
    second_hop = table(spark, "middle bigint, target bigint, weight bigint", arcs)
    first_hop = second_hop.selectExpr("target AS source", "middle")
    self_pairs = first_hop.selectExpr("source", "source AS target")
    assert top_two_hop_targets(
        first_hop, second_hop, self_pairs, k=2, hub_paths=30_000
    ).count() == 2 * len(arcs)
    [pairs] = [df for df in saved if {"source", "target"} <= set(df.columns)]
    assert pairs.count() == 2 * len(arcs)


def test_repurposing_via_hub_protein_excludes_known_diseases(spark):
    drugs = range(1, 1501)
    protein = 0
    diseases = range(10_000, 13_000)
    arcs = [(drug, protein) for drug in drugs] + [
        (protein, disease) for disease in diseases
    ]
    arcs += [(1, disease) for disease in diseases[:2047]]
    labels = {"Drug": drugs, "Protein": [protein], "Disease": diseases}
    entities = make_entities_df(
        spark, *[(id, None, label) for label in labels for id in labels[label]]
    )
    expected = [
        (drug, rank, disease, 1)
        for drug in drugs
        for rank, disease in enumerate(
            diseases[2047:2049] if drug == 1 else diseases[:2], 1
        )
    ]
    assert to_multiset(
        repurposing_candidates(make_pairs_df(spark, arcs), entities, k=2)
    ) == to_multiset(expected)
