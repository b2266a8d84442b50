"""Generic DataFrame operators with no graph-specific logic."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from edgewright.functions.sql_text import identifier
from edgewright.functions.text import clean_text, strip


class ValidationResult(NamedTuple):
    """The full input, split into accepted rows and rejected rows with a `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(df: DataFrame, reason: Column) -> ValidationResult:
    """Reject the rows for which `reason` is not null."""
    flagged = df.withColumn("reason", reason)
    accepted = flagged.filter("reason IS NULL").drop("reason")
    return ValidationResult(accepted, flagged.filter("reason IS NOT NULL"))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Predicate pushdown inlines a projected expression into every filter that uses it, multiplying
    the cost of parsing. Spark does not inline generator output, so the value is wrapped in one.
    """
    return df.withColumn(name, explode(array(value)))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. Unlike `createDataFrame([])`, this starts no Python workers."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of `columns` (default: all). Supports predicate pushdown."""
    names = columns or df.columns
    return df.filter(" AND ".join(f"{identifier(name)} IS NOT NULL" for name in names))


def filter_equals(
    df: DataFrame, column: str, value: object, negate: bool = False
) -> DataFrame:
    """Keep rows where `column` equals `value` (null-safe); `negate` inverts the filter."""
    matches = col(identifier(column)).eqNullSafe(value)
    return df.filter(~matches if negate else matches)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def _transform_text_columns(
    df: DataFrame, transform: Callable[[str], Column], columns: Sequence[str] | None
) -> DataFrame:
    names = text_columns(df) if columns is None else columns
    return df.withColumns({name: transform(name) for name in names})


def strip_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip whitespace from `columns` (default: all string columns)."""
    return _transform_text_columns(df, strip, columns)


def normalize_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip `columns` (default: all string columns) and convert null tokens to null."""
    return _transform_text_columns(df, clean_text, columns)


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast columns by name. An invalid cast fails the job, even with ANSI mode disabled."""

    def cast_or_raise(name: str, data_type: DataType | str) -> Column:
        value = col(identifier(name))
        error_message = concat(
            value.cast("string"), lit(f" does not fit the type of {name}")
        )
        return when(
            value.isNotNull(),
            coalesce(value.try_cast(data_type), raise_error(error_message)),
        )

    return df.withColumns(
        {name: cast_or_raise(name, data_type) for name, data_type in types.items()}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source_label(
    dfs_by_source: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames, prepending `label_column` to identify each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_column), "*")
        for name, df in dfs_by_source.items()
    )
