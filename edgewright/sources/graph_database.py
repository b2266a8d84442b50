"""Load a graph into a live Cypher database. Unlike a bulk import, the target need not be empty.

Spark splits the graph into batches, each a single statement with its rows as a parameter, and tasks
send them over a caller-provided connection. Every statement uses MERGE, so batches are idempotent
under task retries. For the same reason, identical edges are deduplicated on load.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    count,
    format_string,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
)

from edgewright.functions.text import PLACEHOLDER
from edgewright.operators.tables import union_with_source_label
from edgewright.runtime.ordering import number_rows_per_group

ROWS_PER_BATCH = 1_000

# Every node also gets the label Entity, under which its id is indexed.
INDEX_STATEMENT = (
    "CREATE CONSTRAINT IF NOT EXISTS FOR (n:Entity) REQUIRE n.id IS UNIQUE"
)
_NODE_STATEMENT = "UNWIND $rows AS row MERGE (n:Entity {id: row.id}) SET n:%s, n += row"
_EDGE_STATEMENT = (
    "UNWIND $rows AS row MATCH (a:Entity {id: row.src}) MATCH (b:Entity {id: row.dst}) "
    "MERGE (a)-[r:%s {digest: row.digest}]->(b) SET r += row"
)

_LOT = "_lot"
_LOT_DIGITS = 16

# Opens a session and yields a function that commits one statement with its parameters.
ConnectionFactory = Callable[[], AbstractContextManager[Callable[[str, dict], object]]]


def build_cypher_batches(
    nodes_df: DataFrame, edges_df: DataFrame, batch_size: int = ROWS_PER_BATCH
) -> DataFrame:
    """Return one row per transaction: `kind`, `statement`, `batch`, `n_rows` and JSON `rows`.

    Nodes must have unique ids.
    """
    digest = sha2(to_json(struct(*edges_df.columns)), 256)
    # A digest prefix gives the same sort order and avoids shuffling the full digest.
    sortable_edges_df = edges_df.withColumn(
        _LOT, unhex(substring(digest, 1, _LOT_DIGITS))
    )
    batches_by_kind = {
        "node": _build_batches(nodes_df, _NODE_STATEMENT, "label", ["id"], batch_size),
        "edge": _build_batches(
            sortable_edges_df,
            _EDGE_STATEMENT,
            "rel_type",
            ["src", _LOT],
            batch_size,
            digest.alias("digest"),
        ),
    }
    return union_with_source_label(batches_by_kind, "kind")


def send_batches(
    batches_df: DataFrame, connect: ConnectionFactory, n_connections: int = 4
) -> None:
    """Create the index, then send all node batches followed by all edge batches.

    Batches that share a node may deadlock, so the session should retry transient errors.
    """

    def send_partition(partition: Iterator[Row]) -> None:
        with connect() as commit:
            for batch in partition:
                commit(batch.statement, {"rows": json.loads(batch.rows)})

    with connect() as commit:
        commit(INDEX_STATEMENT, {})
    for kind in ("node", "edge"):
        batches_df.filter(col("kind") == kind).repartition(
            n_connections
        ).foreachPartition(send_partition)


def _build_batches(
    df: DataFrame,
    template: str,
    label_col: str,
    order_cols: list[str],
    batch_size: int,
    *derived_cols: Column,
) -> DataFrame:
    """Batch rows, computing the large statements, JSON and `derived_cols` after the last shuffle."""
    row_json = to_json(struct(*df.drop(label_col, _LOT).columns, *derived_cols))
    numbered_df = number_rows_per_group(
        df.withColumn("_name", _quoted_name(label_col)), "_name", order_cols, "_n"
    )
    partitioned_df = numbered_df.withColumn(
        "_batch", ceil(col("_n") / batch_size)
    ).repartition("_name", "_batch")
    json_elements = array_join(sort_array(collect_list(row_json)), ",")
    batches_df = partitioned_df.groupBy("_name", "_batch").agg(
        count("*").alias("n_rows"),
        concat(lit("["), json_elements, lit("]")).alias("rows"),
    )
    statement = format_string(template, "_name").alias("statement")
    return batches_df.select(statement, col("_batch").alias("batch"), "n_rows", "rows")


def _quoted_name(column: str) -> Column:
    """Quote a label or type as a Cypher identifier, which cannot be empty or parameterized.

    Backticks, backslashes and NUL could break the quoting, so the placeholder replaces them.
    """
    return format_string("`%s`", regexp_replace(column, r"[`\\\x00]|\A\z", PLACEHOLDER))
