import math
from collections import Counter, defaultdict

import pytest

from edgewright.functions.relations import relation_type
from edgewright.quality.evidence import estimate_distinct_values_per_type
from edgewright.quality.relations import evidence_quantiles, sample_per_type
from edgewright.schemas import PROPERTIES
from tests.support import to_multiset


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def sizes_by_type(tables) -> dict[str, dict[int, int]]:
    evidence_counts = Counter(row.id for row in tables.evidence.select("id").collect())
    counts_by_type = defaultdict(dict)
    for rel_id, rel_type in tables.relations.select("id", relation_type()).collect():
        counts_by_type[rel_type][rel_id] = evidence_counts[rel_id]
    return counts_by_type


def test_approximate_distinct_counts_are_within_tolerance(tables):
    type_by_id = dict(tables.relations.select("id", relation_type()).collect())
    non_null_values = defaultdict(list)
    for rel_id, *values in to_multiset(tables.evidence).elements():
        for column, value in zip(PROPERTIES, values if rel_id in type_by_id else ()):
            non_null_values[type_by_id[rel_id], column] += (
                [] if value is None else [value]
            )
    estimates = estimate_distinct_values_per_type(
        tables.relations, tables.evidence
    ).collect()
    assert len(estimates) == len(non_null_values)
    for rel_type, column, n_non_null, estimate in estimates:
        assert n_non_null == len(non_null_values[rel_type, column])
        assert estimate == pytest.approx(
            len(set(non_null_values[rel_type, column])), rel=0.05
        )


def test_approximate_quantiles_are_within_rank_tolerance(tables):
    counts_by_type = sizes_by_type(tables)
    estimates = evidence_quantiles(tables.relations, tables.evidence).collect()
    assert len(estimates) == len(counts_by_type)
    for rel_type, n, *quantiles, max_count in estimates:
        sorted_counts = sorted(counts_by_type[rel_type].values())
        assert (n, max_count) == (len(sorted_counts), sorted_counts[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * n), 1)
            assert (
                estimate
                in sorted_counts[min_rank - 1 : math.ceil((probability + 0.005) * n)]
            )


def test_stratified_samples_are_full_size_unbiased_and_deterministic(tables):
    sampled_rows = to_multiset(
        sample_per_type(tables.relations, tables.evidence, k=100)
    )
    assert sampled_rows == to_multiset(
        sample_per_type(tables.relations.repartition(3), tables.evidence, k=100)
    )
    for rel_type, evidence_counts in sizes_by_type(tables).items():
        cited_ids = sorted(rel_id for rel_id, count in evidence_counts.items() if count)
        type_sample = [row for row in sampled_rows.elements() if row[1] == rel_type]
        assert len(set(type_sample)) == len(type_sample) == min(100, len(cited_ids))
        assert all(
            row[2:] == (evidence_counts[row[0]], len(cited_ids)) for row in type_sample
        )
        if len(cited_ids) > 100:
            assert (
                28
                <= sum(row[0] < cited_ids[len(cited_ids) // 2] for row in type_sample)
                <= 72
            )
