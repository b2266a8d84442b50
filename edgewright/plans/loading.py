"""Load the import files, simulating a bulk importer that skips dangling edges."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from edgewright.operators.edges import mark_dangling
from edgewright.operators.tables import validate_rows, union_with_source_label
from edgewright.runtime.jobs import run_concurrently
from edgewright.runtime.scratch import materialize, save_table, stored_for_now
from edgewright.sources.import_files import EDGE_FILE, NODE_FILE


class LoadedGraph(NamedTuple):
    """The tables saved by a load. `skipped_edges` records which endpoint of each was missing."""

    nodes: DataFrame
    edges: DataFrame
    skipped_edges: DataFrame


def load(
    spark: SparkSession, import_dir: str, graph_dir: str, inline_header: bool = False
) -> LoadedGraph:
    """Load import files into tables typed by their headers, saving dangling edges separately."""
    edges = EDGE_FILE.read(spark, import_dir, inline_header)
    nodes = save_table(
        NODE_FILE.read(spark, import_dir, inline_header), f"{graph_dir}/nodes"
    )
    with stored_for_now(mark_dangling(edges, nodes)) as flagged_edges:
        valid_edges, skipped_edges = validate_rows(flagged_edges, col("reason"))
        edge_tables = run_concurrently(
            spark,
            partial(save_table, valid_edges, f"{graph_dir}/edges"),
            partial(save_table, skipped_edges, f"{graph_dir}/skipped_edges"),
        )
    return LoadedGraph(nodes, *edge_tables)


def load_report(spark: SparkSession, import_dir: str) -> DataFrame:
    """Count the exported, skipped and loaded rows for each edge type and node label."""
    nodes = materialize(NODE_FILE.read(spark, import_dir).select("id", "label"))
    edges = mark_dangling(EDGE_FILE.read(spark, import_dir), nodes)
    exported = {
        "edge": edges.select(col("rel_type").alias("name"), "reason"),
        "node": nodes.select(col("label").alias("name")),
    }
    return (
        union_with_source_label(exported, "kind")
        .groupBy("kind", "name")
        .agg(count("*").alias("n_exported"), count("reason").alias("n_skipped"))
        .withColumn("n_loaded", col("n_exported") - col("n_skipped"))
    )
