"""Tests for delimited text I/O, using synthetic records, many of them deliberately malformed."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from edgewright.functions.records import format_quoted_record
from edgewright.runtime.jobs import JobError
from edgewright.sources import delimited
from edgewright.sources.extract_files import (
    Extract,
    select_dataset_fields,
    scan_extracts,
)
from tests.support import to_multiset, table

FIELDS = ("id", "name", "label")
PIECES = [
    '"',
    '""',
    "|",
    "\r",
    "\n",
    "\r\n",
    "\\",
    " ",
    "\t",
    "#",
    "\x00",
    "\ufeff",
    "a",
    "é",
    "'",
]


def random_text(rng: random.Random, max_tokens: int) -> str:
    return "".join(rng.choices(PIECES, k=rng.randint(0, max_tokens)))


def format_with_csv_writer(row) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|").writerow(row)
    return buffer.getvalue().removesuffix("\r\n")


def walk_record(record: str) -> list[str] | None:
    """Parse a quoted record character by character and return its fields, or None if malformed."""
    fields, state = [""], "start"
    for character in record:
        if state == "quoted" and character == '"':
            state = "after_quote"
        elif state == "quoted" or (state == "after_quote" and character == '"'):
            fields[-1], state = fields[-1] + character, "quoted"
        elif character == "|":
            fields, state = [*fields, ""], "start"
        elif state == "after_quote" or character in "\r\n":
            return None
        elif state == "start" and character == '"':
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


def read_part_files(directory: Path) -> str:
    return "".join(
        part.read_bytes().decode() for part in sorted(directory.glob("part-*"))
    )


def test_random_text_round_trips_with_minimal_quoting(spark, tmp_path):
    rng = random.Random(1)
    rows = [(n - 2**63, random_text(rng, 5), random_text(rng, 5)) for n in range(5000)]
    nodes_df = table(spark, "id bigint, name string, label string", rows).coalesce(1)
    delimited.write_quoted(nodes_df, str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out") == "".join(
        format_with_csv_writer(row) + "\n" for row in rows
    )
    assert to_multiset(
        delimited.read_quoted(spark, str(tmp_path / "out"), nodes_df.schema)
    ) == to_multiset(rows)
    assert to_multiset(
        nodes_df.select(format_quoted_record(nodes_df.schema))
    ) == to_multiset((format_with_csv_writer(r),) for r in rows)


def test_parses_dataframe_and_file_records_strictly(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        "|".join(random_text(rng, 3) for _ in range(rng.randint(1, 3)))
        for _ in range(20000)
    ]
    texts = [text for text in texts if not text.startswith("\ufeff")]
    valid_rows = [
        fields for fields in map(walk_record, texts) if fields and len(fields) == 3
    ]
    records_df = table(spark, "record string", [(text,) for text in texts])
    n_unwritten = delimited.land_quoted_records(
        records_df, str(tmp_path), len(FIELDS)
    ).count()
    scanned_df = scan_extracts(spark, {"node": Extract(str(tmp_path), FIELDS)})
    file_records_df = select_dataset_fields(scanned_df, "node", FIELDS)
    for parsed_df, n_missing in (
        (delimited.parse_quoted(records_df, FIELDS), 0),
        (file_records_df, n_unwritten),
    ):
        assert to_multiset(
            parsed_df.filter(~col("malformed")).select(*FIELDS)
        ) == to_multiset(valid_rows)
        assert parsed_df.filter("malformed").count() + n_missing == len(texts) - len(
            valid_rows
        )


def test_parses_very_long_quoted_field(spark):
    name = 'a"\n|' * 200_000
    records_df = table(
        spark, "record string", [(format_with_csv_writer([1, name, "x"]),)]
    )
    assert delimited.parse_quoted(records_df, FIELDS).first().name == name


def test_serializes_arrays_and_nulls_in_both_dialects(spark, tmp_path):
    df = table(
        spark,
        "keys array<bigint>, name string",
        [([1, None], '"x'), ([], None), (None, "")],
    )
    delimited.write_quoted(df.coalesce(1), str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out") == '[1, None]|"""x"\n[]|\n|\n'
    expected_plain = [('[1, None]|"x', True), ("[]|None", False), ("None|", False)]
    assert to_multiset(delimited.to_plain_records(df)) == to_multiset(expected_plain)


def test_plain_dialect_treats_stray_quotes_as_literals(spark, tmp_path):
    (tmp_path / "dump.txt").write_bytes(b'2|"beta|Protein\n3|None|\n4|del\rta"|Drug\n')
    parsed_df = delimited.parse_plain(
        delimited.read_lines(spark, str(tmp_path / "dump.txt")), FIELDS
    )
    expected = [("2", '"beta', "Protein"), ("3", None, ""), ("4", 'del\rta"', "Drug")]
    assert to_multiset(parsed_df.select(*FIELDS)) == to_multiset(expected)


def test_large_partition_is_written_as_multiple_files(spark, tmp_path):
    df = spark.range(35, numPartitions=1)
    delimited.write_quoted(df, str(tmp_path / "out"), records_per_file=10)
    assert len(list((tmp_path / "out").glob("part-*"))) == 4


def test_write_error_includes_output_path(spark, tmp_path):
    (tmp_path / "file").write_text("")
    with pytest.raises(JobError, match="Could not write .*file/out"):
        delimited.write_quoted(spark.range(1), str(tmp_path / "file" / "out"))
