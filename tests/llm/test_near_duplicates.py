import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from edgewright.llm import chosen_path, overlaps, stars
from edgewright.llm.chosen_path import SearchConfig
from edgewright.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from edgewright.llm.shingles import sketch_texts
from edgewright.runtime.scratch import materialize
from tests.graph.brute_force import distances, neighbours
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import to_multiset, table


def reference_duplicate_clusters(
    rows: list[tuple], threshold=Fraction(4, 5), shingle_size=5
) -> list[tuple]:
    """Cluster `(doc_id, text)` rows by brute-force pairwise Jaccard similarity."""
    shingle_sets = []
    for _, text, *_ in rows:
        tokens = re.findall(r"[^ \t-\r]+", (text or "").lower())
        shingle_sets.append(
            set(zip(*[tokens[offset:] for offset in range(shingle_size)]))
            or {tuple(tokens)}
        )
    adjacency = neighbours(
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(x & y))
        and overlap >= threshold * (len(x) + len(y) - overlap)
    )
    clusters = []
    for index, (doc_id, *_) in enumerate(rows):
        member_ids = [rows[member][0] for member in distances(adjacency, [index])]
        cluster_id = None if None in member_ids else min(member_ids)
        clusters.append(
            (doc_id, cluster_id, len(member_ids), len(adjacency.get(index, ())))
        )
    return clusters


def make_edited_text(seed: object, length: int, n_edits: int, variant: int) -> str:
    words = generate_words(length, seed)
    rng = random.Random(variant)
    for replacement in generate_words(n_edits, (seed, variant)):
        words[rng.randrange(length)] = replacement
    return " ".join(words)


def test_clusters_and_link_counts_match_brute_force(spark):
    texts = [make_edited_text(n % 40, 30 + 5 * (n % 40), n % 5, n) for n in range(300)]
    tie_words = generate_words(14, "tie")
    chain_words = generate_words(200, "chain")
    texts += [" ".join(tie_words[:length]) for length in (14, 12, 10)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    texts += ["Two words", "two\nWORDS", "two", "a b " * 9, "a b " * 30]
    texts += [generate_text(60_000, "long") + " more"]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    actual = cluster_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert to_multiset(actual) == to_multiset(reference_duplicate_clusters(rows))


@pytest.mark.parametrize(
    "task_limit", [1000, 30], ids=["split in tasks", "split by Spark"]
)
def test_splitting_skewed_buckets_preserves_all_links(spark, as_at_scale, task_limit):
    texts = [make_edited_text("flood", 120, n % 4, n) for n in range(200)]
    texts += [
        f"{generate_text(45, 'passage')} {make_edited_text(n // 2, 25, n % 2, n)}"
        for n in range(160)
    ]
    rows = list(enumerate(texts))
    config = SearchConfig(bucket_limit=12, task_limit=task_limit)
    assert to_multiset(
        cluster_near_duplicates(make_documents_df(spark, rows), config)
    ) == to_multiset(reference_duplicate_clusters(rows))


@pytest.mark.parametrize("bridges_per_task", [1000, 10])
def test_merge_stars_is_independent_of_task_count(spark, monkeypatch, bridges_per_task):
    monkeypatch.setattr(stars, "BRIDGES_PER_TASK", bridges_per_task)
    chained_stars = [
        (leader + offset, leader) for leader in range(0, 60, 2) for offset in range(3)
    ]
    df = table(spark, "id bigint, leader bigint", [*chained_stars, (99, 99), (98, 99)])
    assert to_multiset(stars.merge_stars(df)) == to_multiset(
        [*[(n, 0) for n in range(61)], (98, 99), (99, 99)]
    )


def test_custom_threshold_and_shingle_size(spark):
    rows = [(n, make_edited_text(n % 10, 40, n % 7, n)) for n in range(80)]
    actual = cluster_near_duplicates(
        make_documents_df(spark, rows), SearchConfig(threshold=0.5), shingle_words=3
    )
    assert to_multiset(actual) == to_multiset(
        reference_duplicate_clusters(rows, Fraction(1, 2), 3)
    )


def test_multi_tile_group_has_exact_link_counts(spark, as_at_scale):
    texts = [make_edited_text("tiled", 120, 1 + n % 4, n) for n in range(150)]
    texts += [make_edited_text("stray", 120, 1, n) for n in range(5)]
    doc_counts = {text_id: 1 + text_id % 3 for text_id in range(len(texts))}
    members = table(
        spark,
        "group bigint, id bigint, n_docs bigint, n_shingles bigint, text string",
        [
            (0, text_id, doc_counts[text_id], 116, text)
            for text_id, text in enumerate(texts)
        ],
    )
    actual = overlaps.verify_groups(
        members, overlaps.ComparisonConfig(5, 0.8, tile_sets=20)
    ).collect()
    rows = [
        (text_id, text)
        for text_id, text in enumerate(texts)
        for _ in range(doc_counts[text_id])
    ]
    assert {
        (row.id, row.label, row.n_linked + doc_counts[row.id] - 1) for row in actual
    } == {
        (text_id, label, n_links)
        for text_id, label, _, n_links in reference_duplicate_clusters(rows)
    }


def test_highly_similar_texts_are_all_marked_as_core(spark):
    members = table(
        spark,
        "group bigint, id bigint, n_docs bigint, n_shingles bigint, n_tiles int, text string",
        [
            (0, text_id, 1, 146, 10, make_edited_text("core", 150, 1, text_id))
            for text_id in range(300)
        ],
    )
    assert (
        overlaps.mark_core(members, overlaps.ComparisonConfig(5, 0.8))
        .filter("NOT in_core")
        .isEmpty()
    )


@pytest.mark.parametrize("recall", [0.7, 0.99])
def test_pairs_exactly_at_threshold_reach_target_recall(spark, recall):
    n_pairs = 1000
    rows = [
        (n, " ".join(generate_words(104, n // 2)[: 104 - 20 * (n % 2)]))
        for n in range(2 * n_pairs)
    ]
    sketches = materialize(
        sketch_texts(table(spark, "key bigint, text string", rows), 5)
    )
    candidates = chosen_path.candidate_groups(
        sketches.withColumn("id", col("key")), SearchConfig(recall=recall)
    )
    assert all(id // 2 == group // 2 for id, group in to_multiset(candidates))
    assert candidates.count() / 2 >= recall * n_pairs - 10


def test_greater_search_depth_requires_more_runs():
    config = SearchConfig()
    initial_runs = config.runs_lacking([])
    assert config.runs_lacking([chosen_path.INITIAL_DEPTH] * initial_runs) == 0
    assert config.runs_lacking([10] * initial_runs) > 0


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    near_duplicates = [(n, make_edited_text("near", 200, 1, n)) for n in (5, 3, 9)]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, *near_duplicates])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated) <= to_multiset(docs)
    assert Counter(row[0] for row in deduplicated.collect()) == Counter(
        [-3, -4, -5, -6, -7, -7, None, 3]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
