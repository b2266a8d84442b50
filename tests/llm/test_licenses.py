import random
import re

import pytest

from edgewright.llm.license_templates import LICENSE_NAMES, NOTICES, Template
from edgewright.llm.licenses import scan_licenses, summarize_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}


def reference_tokenize(text: str) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())


def reference_license_report(text: str) -> tuple:
    tokens = reference_tokenize(text)
    matches = [
        (start, template.label)
        for template in LICENSE_NAMES
        for phrase in [reference_tokenize(template.text)]
        for start in range(len(tokens))
        if tokens[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted(set(dict(matches).values())))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(tokens), len(matches), first, last, labels, labels, float(bool(matches))


def collect_spans(spark, *texts):
    scanned = scan_licenses(
        make_documents_df(spark, enumerate(texts)), NOTICES
    ).orderBy("doc_id")
    return [[tuple(span)[1:] for span in row.spans] for row in scanned.collect()]


def test_finds_all_license_name_occurrences(spark, as_at_scale):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "MIT",
        "MİT",
        "Apache",
        "license",
        "licensé",
        "GNU general\npublic",
    ]
    separators = [" ", " ", "-", "_\x00", "", "\u00a0"]
    rows = [
        (
            n,
            "".join(
                rng.choice(fragments) + rng.choice(separators) for _ in range(n % 40)
            ),
        )
        for n in range(300)
    ]
    rows += [
        (300, "cc by " * 3000),
        (301, "MIT License"),
        (301, "MIT License"),
        (None, "CC BY"),
    ]
    rows += [(-7, f"{generate_text(60_000, 0)} Apache License"), *EDGE_CASE_DOCUMENTS]
    scanned = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows)), LICENSE_NAMES
    )
    assert to_multiset(
        summarize_licenses(scanned, range(len(LICENSE_NAMES)))
    ) == to_multiset(
        (doc_id, *reference_license_report(text or "")) for doc_id, text, *_ in rows
    )


def test_notice_matching_tolerates_insertions_deletions_and_substitutions(spark):
    # The notice is intentionally modified for this test.
    edited = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("person", "kind and honest person")
        .replace("merge, ", "")
    )
    edited = edited.replace("associated", "related")
    ((span,),) = collect_spans(
        spark, f"{generate_text(100, 0)}\n{edited}\n{generate_text(100, 1)}"
    )
    assert span[:3] == ("mit", 100, 99 + len(reference_tokenize(edited)))
    assert 0.9 < span[3] < 1


def test_adjacent_duplicate_notices_produce_separate_spans(spark):
    length = len(reference_tokenize(NOTICE_TEXT_BY_LABEL["unlicense"]))
    assert collect_spans(spark, NOTICE_TEXT_BY_LABEL["unlicense"] * 2) == [
        [("unlicense", 0, length - 1, 1.0), ("unlicense", length, 2 * length - 1, 1.0)]
    ]


def test_selects_best_match_among_similar_notices(spark):
    actual = collect_spans(
        spark, NOTICE_TEXT_BY_LABEL["gpl"], NOTICE_TEXT_BY_LABEL["lgpl"]
    )
    assert [[span[0] for span in spans] for spans in actual] == [["gpl"], ["lgpl"]]


def test_fragments_and_shuffled_words_do_not_match(spark):
    words = NOTICE_TEXT_BY_LABEL["mit"].split()
    shuffled = random.Random(0).sample(words, len(words))
    assert collect_spans(spark, " ".join(words[:12]), " ".join(shuffled)) == [[], []]


def test_breaks_ties_by_template_order(spark):
    duplicate_templates = [
        Template(label, generate_text(10, 0)) for label in ("first", "second")
    ]
    (span,) = (
        scan_licenses(
            make_documents_df(spark, [(1, generate_text(10, 0))]), duplicate_templates
        )
        .first()
        .spans
    )
    assert span.label == "first"


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(make_documents_df(spark, []), [Template("blank", "...")])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
