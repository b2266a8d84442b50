"""Edge quality reports: type counts, zero reference counts, duplicates and missing endpoints."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    size,
    when,
)

from edgewright.operators.edges import fill_defaults, merge_edges, upper_case_types
from edgewright.operators.extracts import build_node_extract
from edgewright.operators.nodes import repair_nodes
from edgewright.operators.profiling import value_counts
from edgewright.operators.tables import union_by_name, union_with_source_label
from edgewright.schemas import EDGE_COLUMNS


def count_types_by_stage(families: Mapping[str, DataFrame]) -> DataFrame:
    """Count edges per type in each cleaned family and the `merged` table, ranked by frequency."""
    stages = {**families, "merged": merge_edges(families.values())}
    types = {name: df.select("rel_type") for name, df in stages.items()}
    counts = value_counts(
        union_with_source_label(types, "stage"), "rel_type", "n_edges", within="stage"
    )
    return counts.withColumn("place", col("place").cast("int"))


def find_zero_count_types(edges: DataFrame) -> DataFrame:
    """Find edge types with any zero `ref_count`, and count their affected and total edges."""
    counts = edges.groupBy("rel_type").agg(
        count_if(col("ref_count") == 0).alias("n_zero"), count("*").alias("n_edges")
    )
    return counts.filter(col("n_zero") > 0)


def count_duplicates(families: Iterable[DataFrame]) -> DataFrame:
    """Count the input, merged and distinct edges for each relation with multiple records.

    Deduplication keeps one copy of a final edge for each case variant of its original type.
    """
    records = fill_defaults(union_by_name(families)).withColumn(
        "stored_type", col("rel_type")
    )
    counts = (
        upper_case_types(records)
        .groupBy(*EDGE_COLUMNS)
        .agg(
            count("*").alias("n_records"),
            size(collect_set("stored_type")).alias("copies"),
        )
        .groupBy("rel_id")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum("copies").alias("n_merged"),
            count("*").alias("n_distinct"),
        )
    )
    return counts.filter(col("n_records") > 1)


def find_missing_nodes(edges: DataFrame, entities: DataFrame) -> DataFrame:
    """Return each endpoint `id` missing from the node export, with its edge count and `cause`.

    The cause is `swallowed` if repair recovers the node, `incomplete` if its only rows have a null
    name or type, and `absent` otherwise.
    """
    endpoints = edges.select(explode(array_distinct(array("src", "dst"))).alias("id"))
    nodes = build_node_extract(entities)
    ids_by_status = {
        "exported": nodes.select("id"),
        "swallowed": repair_nodes(nodes).accepted.filter("recovered").select("id"),
        "incomplete": entities.select("id"),
    }
    cause = coalesce(
        *[when(F.max(col("trace") == status), status) for status in ids_by_status]
    )
    causes = (
        union_with_source_label(ids_by_status, "trace")
        .groupBy("id")
        .agg(cause.alias("cause"))
    )
    edge_counts = endpoints.groupBy("id").agg(count("*").alias("n_edges"))
    return (
        edge_counts.join(causes, "id", "left")
        .fillna("absent")
        .filter(col("cause") != "exported")
    )
