"""Exactly-once ingestion of the evidence feed, with late and invalid events quarantined."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from edgewright.schemas import EVIDENCE_EVENT_SCHEMA
from edgewright.streaming.runner import start_merge_stream

MAX_DELAY = timedelta(hours=24)
ACCEPTED = "accepted"

_SECONDS_PER_DAY = 24 * 60 * 60


def event_route() -> Column:
    """Return an event's route, based only on its fields and independent of processing time."""
    delay_micros = unix_micros("logged_at") - unix_micros("found_at")
    return (
        when(col("id").isNull(), "no_relation")
        .when(col("found_at").isNull(), "no_time")
        .when(delay_micros > MAX_DELAY // timedelta(microseconds=1), "late")
        .otherwise(ACCEPTED)
    )


def land_evidence(
    events_df: DataFrame, out_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each event once to `accepted` (partitioned by UTC `found_at` date) or `quarantine`."""
    is_accepted = col("route") == ACCEPTED
    epoch_day = floor(unix_seconds("found_at") / _SECONDS_PER_DAY).cast("int")

    def append_batch(batch_df: DataFrame, version: int) -> None:
        routed_df = batch_df.withColumns(
            {"route": event_route(), "batch": lit(version)}
        ).persist()
        try:
            accepted_df = routed_df.filter(is_accepted).withColumn(
                "day", date_from_unix_date(epoch_day)
            )
            _write_batch(accepted_df, f"{out_dir}/accepted", "day")
            _write_batch(
                routed_df.filter(~is_accepted), f"{out_dir}/quarantine", "route"
            )
        finally:
            routed_df.unpersist()

    return start_merge_stream(
        events_df.dropDuplicates(["event_id"]), append_batch, out_dir, trigger_interval
    )


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all accepted and quarantined events with their `route`."""
    schema = f"{EVIDENCE_EVENT_SCHEMA}, route string"
    accepted_df = (
        spark.read.schema(schema).parquet(f"{out_dir}/accepted").drop("day", "batch")
    )
    quarantined_df = (
        spark.read.schema(schema).parquet(f"{out_dir}/quarantine").drop("batch")
    )
    return accepted_df.unionByName(quarantined_df)


def _write_batch(df: DataFrame, table_path: str, partition_col: str) -> None:
    """Each batch has folders of its own, so a replayed batch replaces its first attempt."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col, "batch").parquet(table_path)
