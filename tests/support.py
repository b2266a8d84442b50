"""Helpers for building test DataFrames, comparing results and inspecting query plans."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgewright import schemas


def data_folder(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def table(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def relation(
    id: int, src: int | None = None, dst: int | None = None, **overrides
) -> dict:
    """Build a source relation record, which is directed if `src` and `dst` are given."""
    endpoints = {} if src is None else {"inkey": [src], "outkey": [dst]}
    return {"id": id, "controltype": "Binding", "num_refs": 1, **endpoints, **overrides}


def make_relations_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, schemas.RELATION_SCHEMA, rows)


def make_evidence_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, schemas.EVIDENCE_SCHEMA, rows)


def make_entities_df(spark: SparkSession, *rows: Sequence) -> DataFrame:
    return table(spark, schemas.ENTITY_SCHEMA, rows)


def make_pairs_df(spark: SparkSession, pairs: Iterable[Sequence]) -> DataFrame:
    return table(spark, "src bigint, dst bigint", pairs)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(map(_to_hashable, rows))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column order and rows (with duplicates, in any order) match."""
    assert (
        actual.column_names == expected.column_names
    ), f"expected {expected.column_names}"
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    message = f"{len(extra)} extra {extra[:2]}, {len(missing)} lacking {missing[:2]}"
    assert not extra and not missing, message


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffled_scans(df: DataFrame) -> list[str]:
    """Return the paths of Parquet scans that feed a shuffle before any join or aggregation."""

    def visit(node: JavaObject, feeds_shuffle: bool) -> list[str]:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return visit(node.executedPlan(), feeds_shuffle)
        if name.startswith("Scan parquet"):
            return [node.relation().location().rootPaths().toString()] * feeds_shuffle
        is_join_or_aggregate = name.endswith(("Join", "Aggregate"))
        feeds_shuffle = name == "Exchange" or (
            feeds_shuffle and not is_join_or_aggregate
        )
        children = map(node.children().apply, range(node.children().size()))
        return [path for child in children for path in visit(child, feeds_shuffle)]

    return visit(df._jdf.queryExecution().executedPlan(), False)


def get_operator_output_columns(df: DataFrame, operator_name: str) -> list[list[str]]:
    """Return the output columns of each plan operator with this name, such as Exchange or Sort."""

    def visit(node: JavaObject) -> list[list[str]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        outputs = (
            [list(node.schema().fieldNames())]
            if node.nodeName() == operator_name
            else []
        )
        children = map(node.children().apply, range(node.children().size()))
        return outputs + [columns for child in children for columns in visit(child)]

    return visit(df._jdf.queryExecution().executedPlan())
