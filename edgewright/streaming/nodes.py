"""Maintain the final node table from entity changes that may arrive out of order."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from edgewright.operators.changes import is_delete, get_latest_changes
from edgewright.operators.nodes import normalize_nodes, node_table
from edgewright.sources.keyed_table import KeyedTable
from edgewright.streaming.runner import start_merge_stream


def get_nodes_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table maintained by `upsert_nodes`."""
    return KeyedTable(spark, f"{out_dir}/nodes", "id")


def upsert_nodes(
    changes: DataFrame, entities: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Initialize the table from `entities`, then replace or delete all rows for each changed id.

    The streaming state retains the latest change per id, including deletes, so a late-arriving
    older change cannot overwrite a newer one or restore a deleted node.
    """
    table = get_nodes_table(entities.sparkSession, out_dir)
    table.create(node_table(entities))
    return start_merge_stream(
        get_latest_changes(changes), partial(merge_nodes, table), out_dir, interval
    )


def merge_nodes(table: KeyedTable, latest: DataFrame, version: int) -> None:
    """Upsert or delete the stored nodes for each id according to its latest change."""
    nodes = normalize_nodes(latest.withColumn("label", col("nodetype")))
    table.merge(nodes, removal=is_delete_or_incomplete(), version=version)


def is_delete_or_incomplete() -> Column:
    """Return a predicate matching deletes and changes with a null `name` or `nodetype`."""
    return is_delete() | isnull("name") | isnull("nodetype")
