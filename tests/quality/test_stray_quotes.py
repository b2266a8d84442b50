"""Tests for stray quote detection, using synthetic lines with deliberately unbalanced quotes."""

import random
from itertools import groupby

from edgewright.quality.stray_quotes import find_stray_quote_spans
from edgewright.schemas import DUMP_LINE_SCHEMA
from tests.support import to_multiset, table

RAW_LINES = [
    '1|"open|Drug',
    '1|shut"|Drug',
    '1|"whole"|Drug',
    '"|a|"b"',
    "1|plain|Drug",
    "",
    '"',
]


def reference_quote_spans(lines):
    sorted_lines = sorted(lines, key=lambda row: (row[1], row[0]))
    for file_name, file_lines in groupby(sorted_lines, key=lambda row: row[1]):
        span = []
        for line_id, _, line in file_lines:
            is_unbalanced = line.count('"') % 2 == 1
            if span and is_unbalanced:
                yield file_name, span[0], line_id, len(span) + 1, True
                span = []
            elif span or (is_unbalanced and line.partition("|")[2].startswith('"')):
                span.append(line_id)
        if span:
            yield file_name, span[0], span[-1], len(span), False


def test_spans_across_blocks_match_sequential_scan(spark, awkward, as_at_scale):
    rng = random.Random(0)
    texts = rng.choices(RAW_LINES, weights=[5, 1, 1, 1, 8, 1, 1], k=600)
    lines = [
        (10**6 + 3 * n, rng.choice("xyyyyyz"), text) for n, text in enumerate(texts)
    ]
    lines += [(10**7 + n, "only openers", RAW_LINES[0]) for n in range(301)]
    lines += [
        (10**8, "one span", RAW_LINES[0]),
        *[(10**8 + n, "one span", "") for n in range(1, 400)],
    ]
    lines += to_multiset(awkward.node_dump_lines)
    assert to_multiset(
        find_stray_quote_spans(table(spark, DUMP_LINE_SCHEMA, lines))
    ) == to_multiset(reference_quote_spans(lines))
