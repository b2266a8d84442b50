"""Tests for record cleaning. Records are synthetic, and most are deliberately corrupted."""

import pytest

from edgewright.operators.cleaning import CLEANERS
from edgewright.operators.edges import merge_edges
from edgewright.schemas import RAW_LAYOUTS
from edgewright.sources.delimited import parse_quoted
from tests.support import to_multiset, get_physical_plan, table

VALID_FIELDS = {
    "rel_id": "1",
    "id": "1",
    "src": "2",
    "dst": "3",
    "inoutkey": "[2, 3]",
    "rel_type": "Binding",
}

REJECTION_CASES = {
    "directed": [
        ({"effect": '"open'}, "malformed"),
        ({"effect": "one|too many"}, "malformed"),
        ({"rel_id": "x", "src": "x"}, "bad_id"),
        ({"dst": "", "ref_count": "x"}, "bad_endpoint"),
        ({"ref_count": "2147483648"}, "bad_count"),
        ({"ref_count": " "}, "bad_count"),
    ],
    "undirected": [
        ({"inoutkey": "[2]"}, "short_key"),
        ({"inoutkey": ""}, "short_key"),
        ({"inoutkey": "[2, None]"}, "bad_endpoint"),
    ],
    "attribute": [
        ({"rel_type": " NA "}, "no_type"),
        ({"src": "12.6", "rel_type": ""}, "bad_endpoint"),
    ],
    "node": [({"id": "4.1e+18"}, "bad_id"), ({"name": "bare\nbreak"}, "malformed")],
}


def make_raw_record(dataset: str, **fields: str) -> str:
    return "|".join(
        {**VALID_FIELDS, **fields}.get(name, "") for name in RAW_LAYOUTS[dataset]
    )


def clean(spark, dataset: str, *overrides: dict):
    records = table(
        spark,
        "record string",
        [(make_raw_record(dataset, **fields),) for fields in overrides],
    )
    return CLEANERS[dataset](parse_quoted(records, RAW_LAYOUTS[dataset]))


@pytest.mark.parametrize("dataset", REJECTION_CASES)
def test_rejection_reason_is_first_failed_check(spark, dataset):
    accepted, rejected = clean(
        spark, dataset, {}, *[fields for fields, _ in REJECTION_CASES[dataset]]
    )
    expected = [
        (make_raw_record(dataset, **fields), reason)
        for fields, reason in REJECTION_CASES[dataset]
    ]
    assert to_multiset(rejected.select("record", "reason")) == to_multiset(expected)
    assert accepted.count() == 1


def test_deduplication_normalizes_padding_and_null_markers_but_is_case_sensitive(spark):
    variants = [
        {},
        {"rel_type": " Binding ", "organ": "nan", "ref_count": "0"},
        {"rel_type": "binding"},
    ]
    results = [clean(spark, "directed", *variants), clean(spark, "undirected", {})]
    merged = merge_edges(result.accepted for result in results)
    assert to_multiset(merged.select("rel_type", "ref_count", "organ")) == to_multiset(
        [("BINDING", 0, "_")] * 2
    )


def test_null_markers_are_preserved_as_node_names(spark):
    nodes = clean(
        spark, "node", {"name": " NA ", "label": "drug"}, {"id": " 12.0"}
    ).accepted
    assert to_multiset(nodes) == to_multiset([(1, "NA", "DRUG"), (12, "", "")])


def test_each_record_is_parsed_only_once(awkward):
    parsed = parse_quoted(awkward.raw_records("directed"), RAW_LAYOUTS["directed"])
    assert (
        get_physical_plan(CLEANERS["directed"](parsed).accepted).count(
            "regexp_extract_all"
        )
        == 1
    )
