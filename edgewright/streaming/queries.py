"""Backfill the streaming jobs from a folder of tables.

Each function replays its feed as several file deliveries, restarts the job between deliveries, and
returns the job's output table. Output is stored in `out_dir`, or by default in a new checkpoint folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from edgewright.runtime.scratch import scratch_folder
from edgewright.schemas import EDGE_FAMILIES, RAW_LAYOUTS
from edgewright.sources.delimited import land_quoted_records
from edgewright.sources.tables import TableFolder
from edgewright.streaming import evidence, landing, nodes, raw_edges, waiting
from edgewright.streaming.live_graph import LiveGraph
from edgewright.streaming.runner import Feed, replay


def stream_raw_edge_ingest(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Incrementally ingest raw edge extract files into one cleaned, deduplicated table."""
    tables = TableFolder(spark, data_dir)
    raw_dir = scratch_folder(spark, "inbox")
    out_dir = out_dir or scratch_folder(spark, "edge-ingest")

    def land_records(dataset: str, rows: DataFrame, input_dir: str) -> None:
        malformed = land_quoted_records(
            rows, input_dir, len(RAW_LAYOUTS[dataset]), mode="append"
        )
        rejected = malformed.withColumn("reason", lit("malformed"))
        rejected.write.mode("append").parquet(f"{out_dir}/unwritten/{dataset}")

    feeds = [
        Feed(
            tables.raw_records(name),
            col("record_id"),
            f"{raw_dir}/{name}",
            partial(land_records, name),
        )
        for name in EDGE_FAMILIES
    ]
    replay(feeds, lambda: raw_edges.ingest_raw_edges(spark, raw_dir, out_dir))
    return raw_edges.read_ingested_edges(spark, out_dir)


def stream_evidence_landing(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Land the evidence feed exactly once and return each event with its route."""
    feed = _build_logged_at_feed(TableFolder(spark, data_dir).evidence_feed)
    out_dir = out_dir or scratch_folder(spark, "landing")
    replay([feed], lambda: [landing.land_evidence(feed.stream(), out_dir)])
    landed = landing.read_landed(spark, out_dir).withColumnRenamed("id", "rel_id")
    return landed.select("event_id", "rel_id", "found_at", "logged_at", "route")


def stream_evidence_rollup(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Incrementally update each relation's rolled-up properties from the evidence stream."""
    feed = _build_logged_at_feed(TableFolder(spark, data_dir).evidence_feed)
    out_dir = out_dir or scratch_folder(spark, "rollup")
    replay([feed], lambda: [evidence.roll_up_evidence(feed.stream(), out_dir)])
    return evidence.rollup_table(spark, out_dir).read()


def stream_effect_conflict_alerts(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Alert when streamed evidence reports both a positive and a negative effect for a relation."""
    feed = _build_logged_at_feed(TableFolder(spark, data_dir).evidence_feed)
    out_dir = out_dir or scratch_folder(spark, "alerts")
    replay([feed], lambda: [evidence.alert_on_conflicts(feed.stream(), out_dir)])
    return evidence.alert_table(spark, out_dir).read()


def stream_hourly_evidence_by_type(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Count incoming evidence by hour and relation type."""
    tables = TableFolder(spark, data_dir)
    out_dir = out_dir or scratch_folder(spark, "hourly")
    feed = _build_logged_at_feed(tables.evidence_feed)
    replay(
        [feed],
        lambda: [
            evidence.start_hourly_counts(feed.stream(), tables.relations, out_dir)
        ],
    )
    return evidence.get_hourly_counts_table(spark, out_dir).read()


def stream_node_upserts(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Maintain the final node table from changes that may arrive out of order."""
    tables = TableFolder(spark, data_dir)
    out_dir = out_dir or scratch_folder(spark, "node-upserts")
    feed = _build_logged_at_feed(tables.entity_changes)
    replay(
        [feed], lambda: [nodes.upsert_nodes(feed.stream(), tables.entities, out_dir)]
    )
    return nodes.get_nodes_table(spark, out_dir).read()


def stream_edges_awaiting_nodes(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Buffer each inserted relation until both of its endpoint nodes have arrived."""
    tables = TableFolder(spark, data_dir)
    out_dir = out_dir or scratch_folder(spark, "waiting")
    relation_feed = _build_logged_at_feed(tables.relation_changes)
    entity_feed = _build_logged_at_feed(tables.entity_changes)
    start_query = partial(
        waiting.release_when_ready, entities=tables.entities, out_dir=out_dir
    )
    replay(
        [relation_feed, entity_feed],
        lambda: [start_query(relation_feed.stream(), entity_feed.stream())],
    )
    return waiting.get_inserted_relations_table(spark, out_dir).read().drop("logged_at")


def stream_live_graph(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Maintain nodes and edges from all three feeds, and flag the edges that can be loaded."""
    tables = TableFolder(spark, data_dir)
    graph = LiveGraph(spark, out_dir or scratch_folder(spark, "live"))
    source = tables.source
    feed_tables = tables.relation_changes, tables.evidence_feed, tables.entity_changes
    feeds = [_build_logged_at_feed(rows) for rows in feed_tables]
    replay(feeds, lambda: [graph.follow(source, *[feed.stream() for feed in feeds])])
    return graph.edges()


def _build_logged_at_feed(rows: DataFrame) -> Feed:
    return Feed(
        rows, unix_seconds("logged_at"), scratch_folder(rows.sparkSession, "inbox")
    )
