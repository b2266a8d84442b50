"""Relation summaries: one row per relation id with all the state needed to build its edges.

A summary contains the relation's `latest` change, a `cited` flag, and the set of values of each
property. Merging summaries is order-independent and idempotent. Deletes are retained as
tombstones, and evidence is retained whether or not its relation exists.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, lit, struct

from edgewright.functions.sql_text import map_columns
from edgewright.operators.changes import (
    CHANGE_ORDER,
    as_initial_changes,
    is_delete,
    get_latest_changes,
)
from edgewright.operators.edges import build_edges_from_summaries
from edgewright.schemas import PROPERTIES, RELATION_COLUMNS


def summarize_source(relations: DataFrame, evidence: DataFrame) -> DataFrame:
    """Build summaries from the source tables. Evidence is reduced to sets before the shuffle."""
    return _summarize(as_initial_changes(relations), evidence)


def summarize_feeds(changes: DataFrame, evidence: DataFrame) -> DataFrame:
    """Build summaries from a batch of relation changes and new evidence."""
    return _summarize(get_latest_changes(changes), evidence)


def _summarize(changes: DataFrame, evidence: DataFrame) -> DataFrame:
    latest = struct(*CHANGE_ORDER, "op", *RELATION_COLUMNS[1:]).alias("latest")
    property_sets = map_columns(PROPERTIES, "collect_set({0})")
    aggregated_evidence = (
        evidence.dropna(subset="id")
        .groupBy("id")
        .agg(lit(True).alias("cited"), *property_sets)
    )
    return changes.select("id", latest).join(aggregated_evidence, "id", "full")


def update_summaries(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge each summary in `updates` with the stored one, keeping the previous value as `old`."""
    previous = stored.select("id", struct(*stored.columns).alias("old"))
    return updates.join(previous, "id", "left").select(
        "id",
        greatest("latest", "old.latest").alias("latest"),
        coalesce("cited", "old.cited").alias("cited"),
        *map_columns(PROPERTIES, "coalesce(array_union({0}, old.{0}), {0}, old.{0})"),
        "old",
    )


def edges_from(summaries: DataFrame) -> DataFrame:
    """Build the final edges from relation summaries without a shuffle."""
    concatenated_properties = map_columns(
        PROPERTIES, "array_join(sort_array({0}), ', ')"
    )
    relations = summaries.select("id", "latest.*", "cited", *concatenated_properties)
    return build_edges_from_summaries(relations.filter(~is_delete()))
