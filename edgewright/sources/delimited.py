"""Read and write pipe-delimited files in the two dialects of `edgewright.functions.records`.

The parsers return every field as a string, a `malformed` flag, and the raw text as `record`, for
downstream processing by `edgewright.operators.cleaning`. Quoted files from external sources are
read by `edgewright.sources.extract_files`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, size
from pyspark.sql.types import StructType

from edgewright.functions import records
from edgewright.functions.sql_text import identifier
from edgewright.operators.tables import with_column_evaluated_once
from edgewright.runtime.jobs import attempt

LINE_END = "\n"

# Multiline CSV files are not splittable, so each file is read by a single task. Capping the
# records per file keeps reads parallel regardless of how the writer's input was partitioned.
RECORDS_PER_FILE = 500_000

_QUOTED_DIALECT = {
    "sep": records.SEPARATOR,
    "quote": records.QUOTE,
    "escape": records.QUOTE,
    "charToEscapeQuoteEscaping": records.QUOTE,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}
_BYTE_ORDER_MARK = "\ufeff"


def write_quoted(
    rows: DataFrame,
    path: str,
    header: Sequence[str] | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write rows as part files in the quoted dialect, overwriting any existing output.

    If `header` is given, every part file starts with those column names.
    """
    string_df = rows.selectExpr(*records.fields_as_string_sql(rows.schema)).toDF(
        *(header or rows.columns)
    )
    writer = string_df.write.mode("overwrite").options(
        **_QUOTED_DIALECT, maxRecordsPerFile=records_per_file
    )
    with attempt(f"write {path}"):
        writer.csv(path, header=header is not None, emptyValue="", lineSep=LINE_END)


def read_quoted(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = False
) -> DataFrame:
    """Read trusted quoted files by column position, failing fast on a schema mismatch.

    Empty string fields are read as empty strings rather than nulls.
    """
    reader = spark.read.schema(schema).options(**_QUOTED_DIALECT, lineSep=LINE_END)
    with attempt(f"read {path}"):
        return reader.csv(path, header=header, multiLine=True, mode="FAILFAST").fillna(
            ""
        )


def read_quoted_records(
    spark: SparkSession, path: str, fields: Sequence[str]
) -> DataFrame:
    """Read `write_quoted` output as text, with one row per record, including multiline records."""
    schema = records.build_string_schema(fields)
    return read_quoted(spark, path, schema).select(
        records.format_quoted_record(schema).alias("record")
    )


def parse_quoted(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse the `record` column into `fields` by position, preserving the existing columns."""
    return _name_fields(
        with_column_evaluated_once(rows, "pieces", records.split_quoted("record")),
        fields,
    )


def parse_plain(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse like `parse_quoted`, but in the plain dialect, where quotes are literal characters."""
    parsed_df = _name_fields(
        with_column_evaluated_once(rows, "pieces", records.split_plain("record")),
        fields,
    )
    return parsed_df.withColumns(
        {name: nullif(name, lit(records.PLAIN_NULL)) for name in fields}
    )


def _name_fields(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    field_exprs = [
        f"get(pieces, {index}) AS {identifier(name)}"
        for index, name in enumerate(fields)
    ]
    malformed_expr = f"array_size(pieces) IS DISTINCT FROM {len(fields)} AS malformed"
    return rows.selectExpr("*", *field_exprs, malformed_expr).drop("pieces")


def write_lines(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the `record` column verbatim, terminating each value with a line feed."""
    writer = (
        rows.select("record")
        .write.mode(mode)
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
    )
    with attempt(f"write {path}"):
        writer.text(path, lineSep=LINE_END)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as a `record`. Large files are split across tasks."""
    with attempt(f"read {path}"):
        return spark.read.schema("record string").text(path, lineSep=LINE_END)


def to_plain_records(rows: DataFrame) -> DataFrame:
    """Serialize each row as a plain-dialect `record`, flagged `unsafe` if it cannot round-trip."""
    return rows.select(
        records.format_plain_record(rows.schema).alias("record"),
        records.is_unsafe_unquoted(rows.schema).alias("unsafe"),
    )


def land_quoted_records(
    rows: DataFrame, path: str, n_fields: int, mode: str = "overwrite"
) -> DataFrame:
    """Write quoted records back to extract files verbatim and return the rejected records.

    Malformed records with a line break or an unclosed quote are not written, as they would corrupt
    record boundaries. Records that start with a byte order mark are also rejected.
    """
    is_malformed = ~size(records.split_quoted("record")).eqNullSafe(n_fields)
    spans_lines = col("record").rlike(r"[\r\n]") | records.ends_inside_quotes("record")
    is_rejected = (spans_lines & is_malformed) | col("record").startswith(
        _BYTE_ORDER_MARK
    )
    write_lines(rows.filter(~is_rejected), path, mode)
    return rows.filter(is_rejected).select("record")


def land_plain_records(rows: DataFrame, path: str) -> DataFrame:
    """Write plain records back to text files and return the rejected records.

    Records that cannot round-trip as a single line are not written.
    """
    is_rejected = col("record").contains(LINE_END) | col("record").startswith(
        _BYTE_ORDER_MARK
    )
    write_lines(rows.filter(~is_rejected), path)
    return rows.filter(is_rejected).select("record")
