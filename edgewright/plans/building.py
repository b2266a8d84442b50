"""End-to-end pipelines that build a graph from the source tables and write it to storage."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from edgewright.operators.edges import drop_dangling, build_edge_table
from edgewright.operators.extracts import build_node_extract
from edgewright.operators.nodes import (
    has_embedded_records,
    node_table,
    deduplicate_nodes,
    repair_nodes,
)
from edgewright.operators.tables import ValidationResult, union_by_name
from edgewright.plans.extraction import extract
from edgewright.plans.loading import load_report
from edgewright.plans.preparation import prepare, quarantine, save_validated
from edgewright.quality.relations import (
    classify_relation_outcomes,
    find_short_key_relations,
)
from edgewright.runtime.jobs import run_concurrently
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_endpoints
from edgewright.sources.graph_database import build_cypher_batches
from edgewright.sources.import_files import EDGE_FILE, NODE_FILE
from edgewright.sources.tables import Source


def build_through_files(source: Source, out_dir: str) -> DataFrame:
    """Write extracts to `raw` and import files to `import`, then return the load report."""
    spark = source.relations.sparkSession
    raw_dir = f"{out_dir}/raw"
    import_dir = f"{out_dir}/import"
    extract(source, raw_dir)
    prepare(spark, raw_dir, import_dir)
    return load_report(spark, import_dir)


def build_edges(relations: DataFrame, evidence: DataFrame, out_dir: str) -> DataFrame:
    """Write the edge table to `edges`, and quarantine cited relations with too short a key list."""
    result = ValidationResult(
        build_edge_table(relations, evidence),
        find_short_key_relations(relations, evidence),
    )
    return save_validated(result, out_dir, "edges")


def build_with_repair(source: Source, out_dir: str) -> DataFrame:
    """Recover embedded nodes, write import files and return metrics to review before loading."""
    spark = source.relations.sparkSession
    nodes, rejected = repair_nodes(build_node_extract(source.entities))
    run_concurrently(
        spark,
        partial(
            EDGE_FILE.write,
            build_edge_table(source.relations, source.evidence),
            out_dir,
        ),
        partial(NODE_FILE.write, nodes, out_dir),
        partial(quarantine, rejected, out_dir, "nodes"),
    )
    return _compute_export_metrics(
        source, EDGE_FILE.read(spark, out_dir), NODE_FILE.read(spark, out_dir), nodes
    )


def build_load_batches(source: Source, out_dir: str) -> DataFrame:
    """Write Cypher `batches` for loading a running database, and quarantine dangling edges."""
    nodes = materialize(deduplicate_nodes(node_table(source.entities)))
    edges = materialize(build_edge_table(source.relations, source.evidence))
    loadable, dangling = drop_dangling(edges, nodes, store=True)
    return save_validated(
        ValidationResult(build_cypher_batches(nodes, loadable), dangling),
        out_dir,
        "batches",
    )


def _compute_export_metrics(
    source: Source,
    exported_edges: DataFrame,
    exported_nodes: DataFrame,
    repaired_nodes: DataFrame,
) -> DataFrame:
    source_nodes = build_node_extract(source.entities)
    flagged_ids = [
        source_nodes.select("id", lit(True).alias("before")),
        exported_nodes.select("id", lit(True).alias("after")),
    ]
    node_presence = (
        union_by_name(flagged_ids)
        .groupBy("id")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )

    def count_dangling(stage: str) -> Column:
        return count_if(col(f"src_{stage}").isNull() | col(f"dst_{stage}").isNull())

    n_evidence_edges = count_if(col("fate").isin("directed", "undirected"))
    n_attribute_edges = count_if(col("attribute_fate") == "attribute")
    outcomes = classify_relation_outcomes(source.relations, source.evidence)
    return union_by_name(
        [
            _aggregate_metrics(
                outcomes, edges_before_dedup=n_evidence_edges + n_attribute_edges
            ),
            _aggregate_metrics(
                join_endpoints(exported_edges, node_presence, "left"),
                edges_exported=count("*"),
                edges_zero_count=count_if(col("ref_count") == 0),
                dangling_before_repair=count_dangling("before"),
                dangling_after_repair=count_dangling("after"),
            ),
            _aggregate_metrics(
                source_nodes,
                nodes_complete=count("*"),
                nodes_damaged=count_if(has_embedded_records()),
            ),
            _aggregate_metrics(repaired_nodes, nodes_recovered=count_if("recovered")),
            _aggregate_metrics(exported_nodes, nodes_exported=count("id")),
        ]
    )


def _aggregate_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
    totals = df.agg(*[metric.alias(name) for name, metric in metrics.items()])
    return totals.unpivot([], list(metrics), "measure", "n")
