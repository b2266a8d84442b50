"""Profiling statistics for reviewing a table before and after a build."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, desc, get, length, lit, posexplode

from edgewright.runtime.ordering import (
    Order,
    number_rows,
    number_rows_per_group,
    top_rows,
)


def value_counts(
    df: DataFrame, column: str, count_name: str = "n_rows", within: str | None = None
) -> DataFrame:
    """Count each non-null value and rank it by descending frequency in `place`.

    With `within`, values are counted and ranked separately for each value of that column.
    """
    group_keys = [column] if within is None else [within, column]
    non_null_df = df.filter(col(column).isNotNull())
    counts = non_null_df.groupBy(*group_keys).agg(count("*").alias(count_name))
    order = [desc(count_name), column]
    if within is None:
        return number_rows(counts, order, "place")
    return number_rows_per_group(counts, within, order, "place")


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and its row, non-null and null counts."""
    names, types = zip(*df.dtypes)
    counts = df.agg(
        count("*").alias("n_rows"), array(*map(count, names)).alias("filled")
    )
    column_counts = counts.select(
        "n_rows", posexplode("filled").alias("position", "n_filled")
    )
    return column_counts.select(
        get(lit(list(names)), "position").alias("column_name"),
        get(lit(list(types)), "position").alias("data_type"),
        "n_rows",
        "n_filled",
        (col("n_rows") - col("n_filled")).alias("n_null"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its row count and null count."""
    return profile_table(df).select(
        "column_name", "n_rows", col("n_null").alias("n_missing")
    )


def longest_values(df: DataFrame, column: str, k: int, ties: Order) -> DataFrame:
    """Return the `k` rows with the longest strings in a column, adding `<column>_length`."""
    length_column = f"{column}_length"
    return top_rows(
        df.withColumn(length_column, length(column)), [desc(length_column), *ties], k
    )
