import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from edgewright.llm import mixing
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_no_python_udfs_or_cartesian,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, table

RECIPE = mixing.MixConfig(total_share=1.5, max_epochs=2, block_words=16)
SIZES = {"a": 100, "b": 3000, "c": 1400, None: 2500}
ROWS = [
    (doc_id, generate_text(50, doc_id), "en", source)
    for doc_id, source in enumerate(
        s for s, size in SIZES.items() for _ in range(size // 50)
    )
]


def make_weights_df(spark, *rows):
    return table(spark, "source string, weight double", rows)


@pytest.fixture(scope="module")
def mix(spark):
    docs = make_documents_df(spark, ROWS)
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, [3, 1, 2]), RECIPE)


def test_redistributes_excess_until_no_source_exceeds_epoch_cap(mix):
    targets = {"a": 200, "b": 2500, "c": 2800, None: 5000}
    report = mixing.count_sampled_words(mix)
    sampled_counts = Counter()
    for row in report.collect():
        assert (row.source_size, row.target) == (SIZES[row.source], targets[row.source])
        assert row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert sampled_counts == targets
    assert_no_python_udfs_or_cartesian(report)


def test_blocks_are_fully_packed_and_preserve_chunk_order(spark, mix):
    chunks = (
        mixing.extract_chunk_texts(mix, make_documents_df(spark, ROWS))
        .orderBy("slot", "offset")
        .collect()
    )
    block_sizes = Counter()
    reassembled_docs = defaultdict(str)
    epochs = defaultdict(list)
    for chunk in chunks:
        assert chunk.offset == block_sizes[chunk.slot, chunk.source]
        assert chunk.n_words == len(chunk.text.split())
        block_sizes[chunk.slot, chunk.source] += chunk.n_words
        reassembled_docs[chunk.doc_id, chunk.epoch] += chunk.text
        epochs[chunk.source].append(chunk.epoch)
    assert [slot for slot, _ in block_sizes] == list(range(len(block_sizes)))
    assert sum(count != RECIPE.block_words for count in block_sizes.values()) <= len(
        SIZES
    )
    assert all(
        ROWS[doc_id][1] == text for (doc_id, _), text in reassembled_docs.items()
    )
    assert all(order == sorted(order) for order in epochs.values())
    source_b_doc_ids = [
        doc_id for doc_id, _ in reassembled_docs if ROWS[doc_id][3] == "b"
    ]
    assert source_b_doc_ids != sorted(source_b_doc_ids)


def test_mix_is_deterministic_regardless_of_partitioning(spark, as_at_scale, mix):
    docs = make_documents_df(spark, ROWS[::-1]).repartition(7)
    weights = make_weights_df(spark, ("a", 3), ("b", 1), ("c", 2), (None, 1), (None, 2))
    assert to_multiset(
        mixing.plan_mix(docs, weights, RECIPE).pieces.collect()
    ) == to_multiset(mix.pieces.collect())


def test_schedule_interleaves_sources_in_target_proportions(spark):
    block_counts = {"a": 3000, "b": 1000, "c": 1990, "d": 10}
    slots = mixing.schedule_slots(
        table(spark, "source_key string, n bigint", block_counts.items())
    )
    schedule = np.array([source for _, source in sorted(slots.collect())])
    assert Counter(schedule) == block_counts
    for source, count in block_counts.items():
        assert abs(np.cumsum((schedule == source) - count / len(schedule))).max() < 4


@pytest.mark.parametrize("n_slots", [1, 2, 6, 30_030, 10**12])
def test_stride_is_coprime_with_slot_count(n_slots):
    assert math.gcd(mixing.golden_stride(n_slots), n_slots) == 1


def test_mix_handles_edge_cases_and_skips_sources_without_weight(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (1, "a b", "en", "other")])
    )
    mix_plan = mixing.plan_mix(
        docs, make_weights_df(spark, ("web", 1)), mixing.MixConfig(total_share=3)
    )
    sizes = [(-1, 0), (-2, 0), (-3, 0), (-4, 3), (-5, 60_000), (-6, 1)]
    sizes += [(-7, 70), (-7, 70), (None, 70)]
    expected = [(1, 2, 0), *[(doc_id, size, 2 * size) for doc_id, size in sizes]]
    assert to_multiset(
        mixing.count_sampled_words(mix_plan).select("doc_id", "size", "taken")
    ) == to_multiset(expected)
    n_output_words = (
        mixing.extract_chunk_texts(mix_plan, docs).groupBy().sum("n_words").first()[0]
    )
    assert n_output_words == sum(n_sampled for *_, n_sampled in expected)


def test_empty_input_returns_empty_mix(spark):
    docs = make_documents_df(spark, [])
    empty_mix = mixing.plan_mix(docs, mixing.cyclic_weights(docs, [1]))
    assert (
        mixing.count_sampled_words(empty_mix).collect()
        == mixing.extract_chunk_texts(empty_mix, docs).collect()
        == []
    )
