from fractions import Fraction
from math import comb

import pytest

from edgewright.catalog import QUERIES
from edgewright.functions.statistics import hypergeometric_tail
from edgewright.graph.links import relations_to_links
from tests.graph.brute_force import neighbours
from tests.support import to_multiset, table


def exact_hypergeometric_tail(
    hits: int, n_draws: int, n_successes: int, population: int
) -> float:
    n_tail_outcomes = sum(
        comb(n_successes, count) * comb(population - n_successes, n_draws - count)
        for count in range(hits, min(n_draws, n_successes) + 1)
    )
    return float(Fraction(n_tail_outcomes, comb(population, n_draws)))


@pytest.mark.parametrize(
    ("population", "cases"),
    [
        (30, [(2, 2, 2), (21, 21, 30), (12, 21, 21), (30, 30, 30)]),
        (
            100_000,
            [
                (2, 5, 9),
                (2, 700, 90_000),
                (40, 800, 900),
                (90, 90, 90),
                (500, 500, 500),
            ],
        ),
    ],
)
def test_hypergeometric_tail_matches_exact_arithmetic(spark, population, cases):
    df = table(spark, "hits bigint, drawn bigint, marked bigint", cases)
    actual = df.select(
        hypergeometric_tail("hits", "drawn", "marked", population)
    ).collect()
    expected = [exact_hypergeometric_tail(*case, population) for case in cases]
    assert [tail for (tail,) in actual] == pytest.approx(expected, rel=1e-8, abs=0)


def test_enrichment_matches_brute_force(spark, sample, as_at_scale):
    adjacency = neighbours(to_multiset(relations_to_links(sample.relations)))
    entities = sample.entities.collect()
    proteins, diseases, processes = (
        {
            id
            for id, _, nodetype in entities
            if (nodetype or "").strip().lower() == label
        }
        - {None}
        for label in ("protein", "disease", "cellprocess")
    )
    protein_sets = {
        node: adjacency.get(node, set()) & proteins for node in diseases | processes
    }
    expected = {}
    for disease in diseases:
        tested_processes = [
            process for process in processes - {disease} if protein_sets[process]
        ]
        rows = sorted(
            (
                exact_hypergeometric_tail(n_shared, *sizes, len(proteins)),
                process,
                *sizes,
                n_shared,
            )
            for process in tested_processes
            if (n_shared := len(protein_sets[disease] & protein_sets[process])) >= 2
            for sizes in [(len(protein_sets[disease]), len(protein_sets[process]))]
        )
        q_value = 1
        for rank, (p_value, process, *counts) in reversed(list(enumerate(rows, 1))):
            q_value = min(q_value, p_value * len(tested_processes) / rank)
            expected[disease, process] = pytest.approx(
                (*counts, p_value, q_value), rel=1e-9, abs=0
            )
    actual = QUERIES["disease_process_enrichment"](spark, sample.path).collect()
    assert len(actual) == len(expected) > 100
    assert {row[:2]: row[2:] for row in actual} == expected
