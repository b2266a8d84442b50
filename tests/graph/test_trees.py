import random
from itertools import pairwise
from unittest.mock import Mock

import pytest

from edgewright.graph import hierarchy
from edgewright.graph.betweenness import betweenness
from edgewright.graph.cohesion import core_numbers
from tests.graph import brute_force
from tests.support import to_multiset, make_pairs_df

TAIL_LENGTH = 10_000
TRIANGLE = [(-2, -1), (-2, 0), (-1, 0)]
TAILED_TRIANGLE = [*TRIANGLE, *pairwise(range(TAIL_LENGTH + 1))]


def test_core_numbers_handle_long_chain_in_few_iterations(spark, writes):
    actual = core_numbers(make_pairs_df(spark, TAILED_TRIANGLE)).select("id", "core")
    assert dict(actual.collect()) == {
        node: 2 if node <= 0 else 1 for node in range(-2, TAIL_LENGTH + 1)
    }
    assert len(writes) < 40


def test_betweenness_handles_long_chain_in_few_iterations(spark, writes):
    n_pairs = (TAIL_LENGTH + 2) * (TAIL_LENGTH + 1) / 2
    expected = {
        node: (node + 2) * (TAIL_LENGTH - node) / n_pairs
        for node in range(TAIL_LENGTH + 1)
    }
    actual = dict(betweenness(make_pairs_df(spark, TAILED_TRIANGLE)).collect())
    assert actual == pytest.approx({-2: 0, -1: 0, **expected}, rel=1e-9, abs=0)
    assert len(writes) < 70


def test_betweenness_in_a_forest_is_exact(spark):
    rng = random.Random(0)
    links = [(rng.randrange(max(n - 5, 0), n), n) for n in range(1, 200) if n % 40]
    links += [
        *pairwise(range(300, 306)),
        (400, 401),
        (500, 501),
        (500, 502),
        (500, 503),
    ]
    actual = dict(betweenness(make_pairs_df(spark, links), n_sources=1).collect())
    assert actual == pytest.approx(brute_force.betweenness(links), rel=1e-9, abs=0)


def test_cycle_detection_prunes_chain_before_transitive_closure(spark, monkeypatch):
    ancestors_spy = Mock(wraps=hierarchy.ancestors)
    monkeypatch.setattr(hierarchy, "ancestors", ancestors_spy)
    cycle = [(40, 41), (41, 42), (42, 40)]
    actual = hierarchy.cyclic_arcs(make_pairs_df(spark, [*pairwise(range(41)), *cycle]))
    assert to_multiset(actual) == to_multiset((*arc, 3) for arc in cycle)
    assert to_multiset(*ancestors_spy.call_args.args) == to_multiset(cycle)
