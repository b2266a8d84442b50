"""Detect line spans in unquoted node files that a quote-aware reader would parse as one name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    replace,
    when,
    zeroifnull,
)

from edgewright.functions.records import QUOTE
from edgewright.runtime.ordering import (
    count_before,
    range_partition,
    max_before,
    min_after,
    with_running_aggregates,
)
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_lookup


def find_stray_quote_spans(lines: DataFrame) -> DataFrame:
    """Return one row per stray-quote span, given `file_name`, `line_id` and `line` columns.

    Only unbalanced lines (those with an odd number of quotes) matter. Outside a span, such a line
    opens one if its name starts with a quote. The next unbalanced line or end of file closes it.

    No sequential scan is needed. An unbalanced line that cannot open a span always leaves the
    reader outside one, regardless of prior state; from there, every second unbalanced line opens
    a span.
    """
    line = col("line")
    n_quotes = octet_length(line) - octet_length(replace(line, lit(QUOTE)))
    flagged = lines.select(
        "file_name",
        "line_id",
        (n_quotes % 2 == 1).alias("odd"),
        line.rlike(r'\A[^|]*+\|"').alias("can_open"),
    )
    partitioned = range_partition(flagged, ["file_name", "line_id"])
    numbered = with_running_aggregates(
        partitioned,
        "file_name",
        ["line_id"],
        position=count_before(lit(True)),
        odd_position=count_before(col("odd")),
    )
    unbalanced = with_running_aggregates(
        materialize(numbered.filter("odd")),
        "file_name",
        ["line_id"],
        outside_from=max_before(when(~col("can_open"), col("odd_position") + 1)),
        next_line_id=min_after(col("line_id")),
        next_position=min_after(col("position")),
    )
    outside_span = (col("odd_position") - zeroifnull("outside_from")) % 2 == 0
    file_ends = partitioned.groupBy("file_name").agg(
        F.max("line_id").alias("end_line_id"), (count("*") - 1).alias("end_position")
    )
    spans = join_lookup(
        unbalanced.filter(col("can_open") & outside_span), file_ends, "file_name"
    )
    return spans.select(
        "file_name",
        col("line_id").alias("first_line_id"),
        coalesce("next_line_id", "end_line_id").alias("last_line_id"),
        (coalesce("next_position", "end_position") - col("position") + 1).alias(
            "n_lines"
        ),
        col("next_line_id").isNotNull().alias("closed"),
    )
