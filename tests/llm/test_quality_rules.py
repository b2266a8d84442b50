import random
import re
from collections import Counter

from edgewright.llm.quality_rules import apply_quality_rules, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_no_python_udfs_or_cartesian,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def with_symbols(text: str) -> str:
    return text.replace("a ", "a| ").replace("e ", "e# ")


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é#",
        "\U0001f9ec",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "<|>",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 300)))) for n in range(300)
    ]
    rows += [(300, "a b c " * 40_000), *EDGE_CASE_DOCUMENTS]
    evaluated = evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert to_multiset(evaluated.select("doc_id", *METRIC_COLUMNS)) == to_multiset(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text, *_ in rows
    )
    assert evaluated.filter("base_failed AND kept").isEmpty()
    assert_no_python_udfs_or_cartesian(evaluated)


def test_base_thresholds_are_inclusive(spark):
    half_repeated = (
        f"{generate_text(15, 0)} {generate_text(30, 1)} {generate_text(15, 0)}"
    )
    rows = [(1, generate_text(50, 2)), (2, generate_text(49, 2)), (3, half_repeated)]
    evaluated = evaluate_quality(make_documents_df(spark, rows))
    assert dict(evaluated.select("doc_id", "base_failed").collect()) == {
        1: False,
        2: True,
        3: False,
    }


def test_thresholds_adapt_to_source_and_fall_back_to_language(spark, as_at_scale):
    rows = [(n, generate_text(80, n), "en", "news") for n in range(400)]
    rows += [
        (n, with_symbols(generate_text(80, n)), "en", None) for n in range(400, 460)
    ]
    rows += [(-1, with_symbols(generate_text(80, -1)), "en", "news")]
    rows += [
        (-2, generate_text(80, -2).upper(), "en", "tiny"),
        (-3, generate_text(80, -3), "en", "tiny"),
    ]
    rows += [(-4, generate_text(80, -4).upper(), "rare", "tiny")]
    rejected = evaluate_quality(make_documents_df(spark, rows)).filter("NOT kept")
    assert to_multiset(rejected.select("doc_id", "unusual")) == to_multiset(
        [(-1, ["symbols"]), (-2, ["capitals"]), (-4, ["capitals"])]
    )


def test_filter_preserves_columns_and_evaluates_duplicate_ids_independently(spark):
    valid_rows = [
        (1, generate_text(60, 1)),
        (1, generate_text(60, 1)),
        (None, generate_text(60, 2)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*valid_rows, (1, "short"), (None, None)])
    )
    assert to_multiset(apply_quality_rules(docs)) == to_multiset(
        with_conflicting_columns(make_documents_df(spark, valid_rows))
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
