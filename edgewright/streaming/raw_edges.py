"""Incrementally ingest raw edge extract files into one cleaned, deduplicated edge table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from edgewright.operators.edges import fill_defaults, upper_case_types
from edgewright.operators.tables import union_by_name, union_with_source_label
from edgewright.plans.preparation import clean_extract, get_raw_extracts
from edgewright.runtime.files import make_folder
from edgewright.runtime.jobs import attempt, run_concurrently
from edgewright.runtime.scratch import save_table
from edgewright.schemas import EDGE_COLUMNS, EDGE_FAMILIES, EDGE_SCHEMA
from edgewright.sources.extract_files import read_extract_lines, assemble_records
from edgewright.streaming.runner import (
    create_file_stream_reader,
    start,
    start_merge_stream,
)


def ingest_raw_edges(
    spark: SparkSession, raw_dir: str, out_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Stream the `directed`, `undirected` and `attribute` folders into `edges` and `quarantine`.

    Returns two streaming queries. The first parses each record once, as batch preparation does, and
    routes it to the cleaned or quarantine output. The second deduplicates the cleaned edges,
    including duplicates from replayed batches. Its state stores a SHA-256 digest of each edge, so
    the state size per edge is fixed regardless of row length.
    """
    cleaned_dir = f"{out_dir}/cleaned"

    def route_batch(lines: DataFrame, batch_number: int) -> None:
        records = assemble_records(lines)
        cleaned = {name: clean_extract(records, name) for name in EDGE_FAMILIES}
        edges = fill_defaults(
            union_by_name(result.accepted for result in cleaned.values())
        )
        rejected = union_with_source_label(
            {name: result.rejected for name, result in cleaned.items()}, "dataset"
        )
        run_concurrently(
            lines.sparkSession,
            partial(edges.write.mode("append").parquet, cleaned_dir),
            partial(save_table, rejected, f"{out_dir}/quarantine/batch={batch_number}"),
        )

    extracts = {name: get_raw_extracts(raw_dir)[name] for name in EDGE_FAMILIES}
    make_folder(spark, cleaned_dir)
    cleaning_query = start_merge_stream(
        read_extract_lines(create_file_stream_reader(spark), extracts),
        route_batch,
        out_dir,
        interval,
    )
    if interval is None:
        with attempt(f"clean the extracts in {raw_dir}"):
            cleaning_query.awaitTermination()
    cleaned_edges = (
        create_file_stream_reader(spark).schema(EDGE_SCHEMA).parquet(cleaned_dir)
    )
    digest = unhex(sha2(to_json(struct(*EDGE_COLUMNS)), 256))
    deduplicated_edges = (
        cleaned_edges.withColumn("digest", digest)
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    writer = upper_case_types(deduplicated_edges).writeStream.format("parquet")
    writer = writer.option("path", f"{out_dir}/edges")
    return [
        cleaning_query,
        start(spark, writer, f"{out_dir}/edge_checkpoint", interval),
    ]


def read_ingested_edges(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the edges from all committed batches."""
    return spark.read.schema(EDGE_SCHEMA).parquet(f"{out_dir}/edges")
