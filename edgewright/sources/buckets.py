"""Bucketed Parquet tables, so that a join on the bucket key shuffles only the other side.

Spark stores bucketing metadata in its catalog. This module records the bucket count in a sidecar
file instead, and each read or write temporarily registers the directory as a uniquely named
external table. Dropping that table leaves the data files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from edgewright.functions.sql_text import identifier, string_literal
from edgewright.runtime import files
from edgewright.runtime.sizing import shuffle_partitions

BUCKET_COUNT_FILE = "_BUCKETS"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"edgewright_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, key: Sequence[str]) -> None:
    """Write Parquet bucketed and sorted by `key`, with one file per shuffle partition."""
    spark = df.sparkSession
    n_buckets = shuffle_partitions(spark)
    writer = (
        df.repartition(n_buckets, *key).write.bucketBy(n_buckets, *key).sortBy(*key)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=files.qualify_path(spark, path)
        )
    files.write_text(spark, f"{path}/{BUCKET_COUNT_FILE}", str(n_buckets))


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
) -> DataFrame:
    """Read a table written by `write_bucketed`, exposing its bucketing to the planner."""
    columns_ddl = ", ".join(
        f"{identifier(c.name)} {c.dataType.simpleString()}" for c in schema
    )
    key_sql = ", ".join(map(identifier, key))
    n_buckets = int(files.read_text(spark, f"{path}/{BUCKET_COUNT_FILE}"))
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet "
            f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {n_buckets} BUCKETS "
            f"LOCATION {string_literal(files.qualify_path(spark, path))}"
        )
        return spark.table(table_name)
