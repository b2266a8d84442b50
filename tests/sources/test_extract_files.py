"""Tests for extract parsing, using synthetic raw-byte files, most of them deliberately corrupt."""

import random
import re

import pytest

from edgewright.runtime.ordering import BLOCK
from edgewright.sources.extract_files import Extract, read_extract_lines, scan_extracts
from tests.sources.test_delimited import FIELDS, walk_record
from tests.support import to_multiset


def reference_parse_records(text: str, n_fields: int) -> list[tuple]:
    """Parse file contents sequentially into `(first_line, n_lines, record, fields)` tuples."""
    lines, rows, start = re.findall(r"[^\n]*\n|[^\n]+", text), [], 0

    def join_lines(n_lines: int) -> str:
        return re.sub(r"\r?\n\Z", "", "".join(lines[start : start + n_lines]))

    while start < len(lines):
        n_lines = 1
        while start + n_lines < len(lines) and not walk_record(join_lines(n_lines)):
            if not walk_record(join_lines(n_lines) + 'x"'):
                break
            n_lines += 1
            while (
                start + n_lines < len(lines) and '"' not in lines[start + n_lines - 1]
            ):
                n_lines += 1
        fields = walk_record(join_lines(n_lines))
        if not fields or len(fields) != n_fields:
            n_lines, fields = 1, None
        rows.append((start + 1, n_lines, join_lines(n_lines), fields))
        start += n_lines
    return rows


def scan(spark, path):
    return scan_extracts(spark, {"node": Extract(str(path), FIELDS)}).drop(
        "dataset", "file"
    )


def test_reads_lf_and_crlf_and_preserves_them_inside_quotes(spark, tmp_path):
    content = b'1|"a\r\nb"|\r\n2|"c\n\nd"|"e|f"\n3|short\r\n\n4|x\ry|z\n5||'
    (tmp_path / "nodes").write_bytes(content)
    assert to_multiset(scan(spark, tmp_path / "nodes")) == to_multiset(
        [
            (1, 2, '1|"a\r\nb"|', ["1", "a\r\nb", ""]),
            (3, 3, '2|"c\n\nd"|"e|f"', ["2", "c\n\nd", "e|f"]),
            (6, 1, "3|short", None),
            (7, 1, "", None),
            (8, 1, "4|x\ry|z", None),
            (9, 1, "5||", ["5", "", ""]),
        ]
    )


def test_splits_file_across_tasks_and_recovers_after_stray_quote(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "nodes").write_bytes(
        b'1|"a"b|Drug\n2|"open|Drug\n' + b"3|c|Drug\n" * 1000
    )
    lines_df = read_extract_lines(spark.read, {"node": Extract(str(tmp_path), FIELDS)})
    assert (
        lines_df.select(BLOCK).distinct().count() == lines_df.rdd.getNumPartitions() > 3
    )
    valid_rows = [
        (line_number, 1, "3|c|Drug", ["3", "c", "Drug"])
        for line_number in range(3, 1003)
    ]
    rejected_rows = [(1, 1, '1|"a"b|Drug', None), (2, 1, '2|"open|Drug', None)]
    assert to_multiset(scan(spark, tmp_path)) == to_multiset(rejected_rows + valid_rows)


@pytest.mark.usefixtures("as_at_scale")
def test_scan_of_corrupt_files_matches_sequential_parser(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "3000")
    rng, texts = random.Random(0), ['a|"|x\n' * 1001]
    edge_cases = [
        'a|"|x',
        'a|"|x',
        'a|"',
        '"|x',
        '"',
        'a|b|"',
        '"|"',
        '""|"""',
        "a|b|c",
        "",
    ]
    texts.append(
        "".join(
            rng.choice(edge_cases) + rng.choice(["\n", "\r\n"]) for _ in range(3000)
        )
    )
    texts.append(
        "".join(rng.choices(['"', '"', "|", "|", "a", "\n", "\r"], k=20_000)) + "\n"
    )
    for index, text in enumerate(texts):
        (tmp_path / f"part {index}").write_bytes(text.encode())
    expected = [
        row for text in texts for row in reference_parse_records(text, len(FIELDS))
    ]
    assert sum(n_lines > 1 for _, n_lines, *_ in expected) > 700
    assert to_multiset(scan(spark, tmp_path)) == to_multiset(expected)
