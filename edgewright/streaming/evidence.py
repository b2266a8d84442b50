"""Streaming aggregations of the evidence feed: relation rollups, hourly counts, conflict alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from edgewright.functions.relations import (
    NEGATIVE,
    POSITIVE,
    effect_sign,
    relation_type,
)
from edgewright.functions.sql_text import map_columns
from edgewright.functions.text import PLACEHOLDER, distinct_string_agg
from edgewright.operators.tables import union_by_name
from edgewright.runtime.scratch import materialize
from edgewright.schemas import PROPERTIES
from edgewright.sources.keyed_table import KeyedTable
from edgewright.streaming.runner import start_merge_stream

_HOURLY_SCHEMA = (
    "hour_start timestamp, rel_type string, n_events bigint, n_relations bigint"
)
_SECONDS_PER_HOUR = 60 * 60
_SIGHTING_SALTS = 1024


def rollup_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the output table of `roll_up_evidence`."""
    return KeyedTable(spark, f"{out_dir}/rollup", "rel_id")


def roll_up_evidence(
    events_df: DataFrame, out_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each relation's event count, latest `found_at` and twelve concatenated properties.

    The state stores each property as a set, so values containing commas are not split.
    """
    rollup_df = (
        events_df.filter(col("id").isNotNull())
        .dropDuplicates(["event_id"])
        .groupBy(col("id").alias("rel_id"))
        .agg(
            count("*").alias("n_evidence"),
            F.max("found_at").alias("last_found_at"),
            *map(distinct_string_agg, PROPERTIES),
        )
    )
    return _start_upsert_stream(
        rollup_df,
        rollup_table(events_df.sparkSession, out_dir),
        out_dir,
        trigger_interval,
    )


def alert_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the output table of `alert_on_conflicts`."""
    return KeyedTable(spark, f"{out_dir}/alerts", "rel_id")


def alert_on_conflicts(
    events_df: DataFrame, out_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain one alert per relation that has both positive and negative evidence.

    The state stores the earliest event of each sign, so duplicates have no effect and
    late-arriving events correct the alert.
    """

    def earliest_event(sign: str) -> Column:
        return F.min(when(col("sign") == sign, struct("found_at", "event_id", "sign")))

    signed_df = events_df.withColumn("sign", effect_sign()).dropna(
        subset=["id", "found_at", "sign"]
    )
    earliest_df = signed_df.groupBy(col("id").alias("rel_id")).agg(
        earliest_event(POSITIVE).alias(POSITIVE),
        earliest_event(NEGATIVE).alias(NEGATIVE),
    )
    first_event = least(POSITIVE, NEGATIVE)
    conflict_event = greatest(POSITIVE, NEGATIVE)
    alerts_df = earliest_df.dropna().select(
        "rel_id",
        first_event["sign"].alias("first_effect"),
        first_event["found_at"].alias("first_at"),
        conflict_event["event_id"].alias("conflict_event_id"),
        conflict_event["found_at"].alias("conflict_at"),
    )
    return _start_upsert_stream(
        alerts_df,
        alert_table(events_df.sparkSession, out_dir),
        out_dir,
        trigger_interval,
    )


def get_hourly_counts_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the output table of `start_hourly_counts`."""
    return KeyedTable(spark, f"{out_dir}/hourly", "hour_start", "rel_type")


def start_hourly_counts(
    events_df: DataFrame,
    relations_df: DataFrame,
    out_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain event and distinct relation counts per UTC hour and relation type.

    Relation types are saved on the first run and bucketed by id for per-batch lookups.
    """
    counts_table = get_hourly_counts_table(events_df.sparkSession, out_dir)
    counts_table.create_empty(_HOURLY_SCHEMA)
    types_table = KeyedTable(
        events_df.sparkSession, f"{out_dir}/relation_types", "id", bucketed=True
    )
    types_table.create(relations_df.select("id", relation_type().alias("rel_type")))
    sum_exprs = map_columns(["n_events", "n_relations"], "sum({0})")

    def upsert_counts(batch_df: DataFrame, version: int) -> None:
        # Aggregate before the join so that a hot relation key is joined only once per hour.
        relation_counts_df = materialize(
            batch_df.groupBy("hour_start", "id").agg(*sum_exprs)
        )
        enriched_df = relation_counts_df.join(
            types_table.rows_of(relation_counts_df), "id", "left"
        )
        increments_df = enriched_df.fillna(PLACEHOLDER, ["rel_type"]).withColumn(
            "new", lit(True)
        )
        counts_df = union_by_name([increments_df, counts_table.read(before=version)])
        totals_df = counts_df.groupBy(*counts_table.key).agg(
            *sum_exprs, F.max("new").alias("touched")
        )
        counts_table.merge(totals_df.filter("touched"), version=version)

    return start_merge_stream(
        _flag_first_occurrences(events_df), upsert_counts, out_dir, trigger_interval
    )


def _flag_first_occurrences(events_df: DataFrame) -> DataFrame:
    """Emit `n_events` = 1 per distinct event and `n_relations` = 1 per distinct (hour, relation).

    Streaming does not support distinct counts, but these flags can be summed. Deduplication has no
    map-side combine, so a relation's events are first deduplicated in salted groups to limit skew.
    """
    epoch_seconds = unix_seconds("found_at")
    hour_start = timestamp_seconds(
        epoch_seconds - pmod(epoch_seconds, _SECONDS_PER_HOUR)
    )
    hourly_events_df = events_df.dropna(subset="found_at").withColumn(
        "hour_start", hour_start
    )
    distinct_relations_df = (
        hourly_events_df.dropna(subset="id")
        .select(
            "hour_start", "id", pmod(F.hash("event_id"), _SIGHTING_SALTS).alias("salt")
        )
        .dropDuplicates()
        .dropDuplicates(["hour_start", "id"])
        .selectExpr("hour_start", "id", "0 AS n_events", "1 AS n_relations")
    )
    distinct_events_df = hourly_events_df.select(
        "event_id", "hour_start", "id"
    ).dropDuplicates(["event_id"])
    return distinct_relations_df.unionByName(
        distinct_events_df.selectExpr(
            "hour_start", "id", "1 AS n_events", "0 AS n_relations"
        )
    )


def _start_upsert_stream(
    updates_df: DataFrame, table: KeyedTable, out_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    table.create_empty(updates_df.schema)
    return start_merge_stream(
        updates_df,
        lambda batch_df, version: table.merge(batch_df, version=version),
        out_dir,
        trigger_interval,
    )
