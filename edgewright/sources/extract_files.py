"""Strict reader for untrusted quoted files that can split any file across tasks.

Lines end with LF or CRLF. Starting at the first unread line, a record is the range of lines that is
valid: correctly quoted, with the expected number of fields. If there is no such range, only that
line is rejected, so an unmatched quote never consumes the lines that follow.

This rule is sequential, but only lines containing a quote can start or end a multiline record. Each
of those lines is parsed twice: as the start of a record and as the continuation of a quoted field.
Running aggregates over this small subset then identify the multiline record boundaries.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from edgewright.functions import records
from edgewright.functions.sql_text import identifier
from edgewright.operators.tables import union_with_source_label
from edgewright.runtime import ordering
from edgewright.runtime.jobs import attempt
from edgewright.runtime.ordering import BLOCK
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_lookup
from edgewright.sources.delimited import LINE_END

_LINE_KEY = ["file_key", "line_number"]


class Extract(NamedTuple):
    """The file or directory path of an extract and its field names."""

    path: str
    fields: Sequence[str]


def scan_extracts(spark: SparkSession, extracts: Mapping[str, Extract]) -> DataFrame:
    """Return one row per record or rejected line. Every input line belongs to exactly one row.

    The columns are `dataset`, `file`, `first_line` (1-based), `n_lines`, the raw text as `record`,
    and the unquoted `fields`, which is null for a rejected line.
    """
    return assemble_records(read_extract_lines(spark.read, extracts))


def select_dataset_fields(
    scanned_df: DataFrame, dataset: str, fields: Sequence[str]
) -> DataFrame:
    """Select one scanned dataset for cleaning, with a column per field and a `malformed` flag."""
    field_exprs = [
        f"fields[{index}] AS {identifier(name)}" for index, name in enumerate(fields)
    ]
    dataset_df = scanned_df.filter(col("dataset") == dataset)
    return dataset_df.selectExpr(
        "file", "first_line", "record", *field_exprs, "fields IS NULL AS malformed"
    )


def read_extract_lines(
    reader: DataFrameReader | DataStreamReader, extracts: Mapping[str, Extract]
) -> DataFrame:
    """Read the extracts' lines for `assemble_records`, in batch or streaming mode."""

    def read_extract(extract: Extract) -> DataFrame:
        with attempt(f"read {extract.path}"):
            lines_df = reader.text(extract.path, lineSep=LINE_END)
        return lines_df.selectExpr(
            f"{len(extract.fields)} AS n_fields",
            "_metadata.file_path AS file",
            f"_metadata.file_block_start AS {BLOCK}",
            "value AS line",
        )

    return union_with_source_label(
        {name: read_extract(extract) for name, extract in extracts.items()}, "dataset"
    )


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Build the `scan_extracts` result from `read_extract_lines` rows still in read order."""
    indexed_df = lines_df.withColumns(
        {"file_key": xxhash64("dataset", "file"), "turn": monotonically_increasing_id()}
    )
    numbered_df = _number_lines(materialize(_parse(indexed_df)))
    multiline_keys_df = _find_multiline_records(numbered_df).select(
        "file_key",
        "first_line",
        explode(sequence("first_line", "last_line")).alias("line_number"),
    )
    line = concat("record", when(col("ends_in_cr"), "\r").otherwise("")).alias("line")
    record_text = array_join(
        sort_array(collect_list(struct("line_number", line)))["line"], "\n"
    )
    multiline_df = (
        numbered_df.join(multiline_keys_df, _LINE_KEY)
        .groupBy("dataset", "file", "first_line", "n_fields")
        .agg(count("*").alias("n_lines"), record_text.alias("line"))
    )
    single_line_df = numbered_df.join(multiline_keys_df, _LINE_KEY, "anti").withColumns(
        {"first_line": col("line_number"), "n_lines": lit(1).cast("bigint")}
    )
    columns = "dataset", "file", "first_line", "n_lines", "record", "fields"
    return single_line_df.select(*columns).unionByName(
        materialize(_parse(multiline_df).select(*columns))
    )


def _parse(df: DataFrame) -> DataFrame:
    """Replace the `line` column with the parsed `record` and `fields`."""
    record = expr("IF(ends_in_cr, left(line, length(line) - 1), line)")
    return (
        df.withColumn("ends_in_cr", col("line").endswith("\r"))
        .withColumn("record", record)
        .withColumn("fields", records.split_quoted("record"))
        .withColumn("fields", expr("IF(size(fields) = n_fields, fields, NULL)"))
        .drop("line")
    )


def _number_lines(lines_df: DataFrame) -> DataFrame:
    splits_df = lines_df.groupBy("file_key", BLOCK).agg(
        count("*").alias("size"), F.max("turn").alias("last")
    )
    running_line_count = F.sum("size").over(
        Window.partitionBy("file_key").orderBy(BLOCK)
    )
    offsets_df = splits_df.select(
        "file_key", BLOCK, (running_line_count - col("last")).alias("shift")
    )
    joined_df = join_lookup(lines_df, materialize(offsets_df), ["file_key", BLOCK])
    return joined_df.withColumn("line_number", col("turn") + col("shift"))


def _with_running_per_file(
    df: DataFrame, order_col: str, **aggregates: ordering.RunningAggregate
) -> DataFrame:
    return ordering.with_running_aggregates(df, "file_key", [order_col], **aggregates)


def _find_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return the `first_line` and `last_line` of each multiline record."""
    quoted_df = lines_df.filter(col("record").contains(records.QUOTE))
    parse_states_df = quoted_df.withColumn(
        "inside", concat(lit(records.QUOTE), "record")
    ).select(
        *_LINE_KEY,
        BLOCK,
        records.ends_inside_quotes("record").alias("opens"),
        (col("n_fields") - 1 - records.count_separators("record")).alias("lacking"),
        records.ends_inside_quotes("inside").alias("goes_on"),
        records.is_well_quoted("inside").alias("closes"),
        records.count_separators("inside").alias("added"),
    )
    preceding_separators = ordering.sum_before(col("added"))
    totals_df = _with_running_per_file(
        materialize(parse_states_df), "line_number", total=preceding_separators
    )
    totals_df = totals_df.withColumn("total", col("total") + col("added"))
    range_end = when(~col("goes_on"), struct("line_number", BLOCK, "closes", "total"))
    ranges_df = _with_running_per_file(
        totals_df, "line_number", stop=ordering.min_after(range_end)
    ).filter("opens AND stop.closes AND stop.total - total = lacking")
    ranges_by_end = ranges_df.groupBy(
        "file_key", f"stop.{BLOCK}", col("stop.line_number").alias("last_line")
    )
    return _resolve_overlaps(
        materialize(
            ranges_by_end.agg(
                F.min("line_number").alias("first_line"),
                F.min(when(col("goes_on"), col("line_number"))).alias("later_start"),
            )
        )
    )


def _resolve_overlaps(ranges_df: DataFrame) -> DataFrame:
    """Resolve overlaps where one valid line range ends on the first line of the next.

    If the earlier range is kept, the next falls back to its `later_start`. If it has none, it is
    dropped and no longer blocks the following range. In a chain of these, every other one is kept.
    """
    end_lines_df = ranges_df.selectExpr("file_key", "last_line AS first_line")
    if ranges_df.join(end_lines_df, end_lines_df.columns, "semi").isEmpty():
        return ranges_df
    numbered_df = _with_running_per_file(
        ranges_df,
        "last_line",
        number=ordering.count_before(lit(True)),
        previous_end=ordering.max_before(col("last_line")),
    )
    overlaps_previous = col("first_line").eqNullSafe(col("previous_end"))
    chain_start_index = when(
        ~overlaps_previous | col("later_start").isNotNull(), col("number")
    )
    chains_df = _with_running_per_file(
        numbered_df, "last_line", last_certain=ordering.max_before(chain_start_index)
    )
    is_blocked = overlaps_previous & ((col("number") - col("last_certain")) % 2 == 1)
    resolved_start = when(is_blocked, col("later_start")).otherwise(col("first_line"))
    return materialize(
        chains_df.withColumn("first_line", resolved_start).dropna(subset="first_line")
    )
