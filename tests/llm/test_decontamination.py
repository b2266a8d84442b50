"""Tests for decontamination, using synthetic benchmark questions."""

import pytest

from edgewright.llm import decontamination
from edgewright.llm.decontamination import (
    REPARAMETERISED,
    VERBATIM,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from edgewright.llm.tables import BENCHMARK_SCHEMA
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import to_multiset, table

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} along the river and {3} walks {4} {5} through the forest. If {6} then "
    "turns round and walks {7} {8} back, how much further than {9} has she gone in total?"
)
ORIGINAL = QUESTION_TEMPLATE.format(
    "Mara", 12, "miles", "Jon", 7, "miles", "Mara", 12, "miles", "Jon"
)
CONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Zoé", "3.5", "km", "Ali", "nine", "km", "Zoé", "3.5", "km", "Ali"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Ann", 1, "km", "Ben", 2, "hours", "Cid", 3, "euros", "Dee"
)
LONG_ITEM = generate_words(60, "item")
ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, " ".join(LONG_ITEM)),
    (3, "which bird lays the largest eggs"),
    (4, "too short"),
    (5, "3 1 4 1 5 9 2 6 5 3 5 8 9 7"),
    (None, " ".join(generate_words(20, "nameless"))),
    (6, None),
    (7, ""),
]
CASES = {
    "copied": (ORIGINAL, 1, VERBATIM),
    "upper case": (ORIGINAL.upper().replace(" ", "!!\n"), 1, VERBATIM),
    "lower case": (ORIGINAL.lower(), 1, VERBATIM),
    "title case": (ORIGINAL.title(), 1, VERBATIM),
    "refilled": (CONSISTENT_VARIANT, 1, REPARAMETERISED),
    "refilled, with a word added": (
        CONSISTENT_VARIANT.replace("then", "then slowly"),
        1,
        REPARAMETERISED,
    ),
    "refilled inconsistently": (INCONSISTENT_VARIANT, None, None),
    "thirteen words": (" ".join(LONG_ITEM[20:33]), 2, VERBATIM),
    "twelve words": (" ".join(LONG_ITEM[20:32]), None, None),
    "short item": ("Q: which bird lays the largest eggs?", 3, VERBATIM),
    "everyday phrase": ("too short", None, None),
    "the same numbers": ("3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7", 5, VERBATIM),
    "other numbers": ("2 7 1 8 2 8 1 8 2 8 4 5 9 0", None, None),
    "item without id": (" ".join(generate_words(20, "nameless")), None, VERBATIM),
}


@pytest.fixture(scope="module")
def items(spark):
    return with_conflicting_columns(table(spark, BENCHMARK_SCHEMA, ITEMS))


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("hashes_per_pass", [10**6, 150])
def test_flags_verbatim_and_reparameterised_items(
    spark, items, monkeypatch, hashes_per_pass
):
    monkeypatch.setattr(decontamination, "HASHES_PER_PASS", hashes_per_pass)
    texts = [
        f"{generate_text(30, name)} {text} {generate_text(30, text)}"
        for name, (text, *_) in CASES.items()
    ]
    flags = flag_contamination(
        make_documents_df(spark, enumerate(texts)), items
    ).orderBy("doc_id")
    actual = dict(
        zip(
            CASES, map(tuple, flags.select("contaminated", "item_id", "kind").collect())
        )
    )
    assert actual == {
        name: (bool(kind), item_id, kind) for name, (_, item_id, kind) in CASES.items()
    }


def test_each_occurrence_has_separate_span_and_slot_bindings(spark, items):
    docs = make_documents_df(
        spark, [(1, f"{generate_text(60_000, 0)} {ORIGINAL} {CONSISTENT_VARIANT}")]
    )
    start, length = 60_000, len(ORIGINAL.split())
    assert to_multiset(find_leaks(docs, items)) == to_multiset(
        [
            (1, 1, VERBATIM, start, start + length - 1, 1.0, 1.0),
            (1, 1, REPARAMETERISED, start + length, start + 2 * length - 1, 1.0, 1.0),
        ]
    )


def test_breaks_coverage_ties_by_smallest_item_id(spark):
    duplicate_items = table(spark, BENCHMARK_SCHEMA, [(9, ORIGINAL), (8, ORIGINAL)])
    flag = flag_contamination(
        make_documents_df(spark, [(1, ORIGINAL)]), duplicate_items
    ).first()
    assert (flag.n_leaks, flag.item_id) == (2, 8)


def test_drops_only_contaminated_rows(spark, items):
    contaminated_rows = [
        (-7, ORIGINAL),
        (None, CONSISTENT_VARIANT),
        (8, ORIGINAL),
        (8, ORIGINAL),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, *contaminated_rows])
    )
    expected = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(expected)


def test_empty_corpus_or_benchmark_returns_no_leaks(spark, items):
    assert flag_contamination(make_documents_df(spark, []), items).collect() == []
    docs = make_documents_df(spark, [(1, ORIGINAL)])
    empty_items = table(spark, BENCHMARK_SCHEMA, [])
    assert to_multiset(flag_contamination(docs, empty_items)) == to_multiset(
        [(1, False, 0, None, None, None)]
    )
