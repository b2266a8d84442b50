"""Alternative graph exports: densely indexed for array-based tools, or partitioned by organ."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, lower, sha2

from edgewright.functions.relations import array_endpoint, is_directed, relation_type
from edgewright.functions.text import distinct_string_agg, fold, stated_value
from edgewright.operators.edges import build_projected_edges
from edgewright.operators.extracts import build_node_extract
from edgewright.runtime.jobs import attempt
from edgewright.runtime.ordering import number_rows
from edgewright.runtime.scratch import save_table
from edgewright.runtime.skew import join_endpoints
from edgewright.sources.tables import Source

_ORGAN_PROPERTIES = ("effect", "tissue", "organism")
_ORGAN_EDGE_SCHEMA = (
    "organ string, rel_id bigint, src bigint, dst bigint, rel_type string, n_evidence bigint, "
    "effect string, tissue string, organism string, organ_key string"
)


def export_dense_ids(source: Source, out_dir: str) -> DataFrame:
    """Write `node_index`, a zero-based index of sorted node ids, and the reindexed `edges`.

    Edges with an unknown endpoint are dropped. Returns the saved edges.
    """
    node_ids = build_node_extract(source.entities).select("id").distinct()
    index = save_table(
        number_rows(node_ids, ["id"], "index", start=0), f"{out_dir}/node_index"
    )
    edges = join_endpoints(
        build_projected_edges(source.relations, source.evidence), index
    )
    indexed_edges = edges.select(
        "rel_id", "src_index", "rel_type", "dst_index", "ref_count"
    )
    return save_table(indexed_edges, f"{out_dir}/edges")


def build_organ_edges(relations: DataFrame, evidence: DataFrame) -> DataFrame:
    """Build one edge per directed relation and organ, aggregating the evidence for that organ."""
    organ_evidence = evidence.withColumn("organ", stated_value("organ")).dropna(
        subset="organ"
    )
    aggregated = organ_evidence.groupBy("id", lower("organ").alias("organ")).agg(
        count("*").alias("n_evidence"),
        *map(distinct_string_agg, _ORGAN_PROPERTIES),
    )
    return aggregated.join(relations.filter(is_directed()), "id").select(
        "organ",
        col("id").alias("rel_id"),
        array_endpoint("inkey").alias("src"),
        array_endpoint("outkey").alias("dst"),
        relation_type().alias("rel_type"),
        "n_evidence",
        *_ORGAN_PROPERTIES,
    )


def export_organ_subgraphs(
    relations: DataFrame, evidence: DataFrame, out_dir: str
) -> None:
    """Write `organ_edges` partitioned by organ, overwriting any previous export.

    Rebalancing coalesces a rare organ into one file and splits a common one across many tasks.
    """
    edges = build_organ_edges(relations, evidence).withColumn(
        "organ_key", _organ_partition_key(col("organ"))
    )
    writer = edges.hint("rebalance", "organ_key").write.option(
        "partitionOverwriteMode", "static"
    )
    with attempt(f"write the organ subgraphs to {out_dir}"):
        writer.mode("overwrite").partitionBy("organ_key").parquet(
            f"{out_dir}/organ_edges"
        )


def read_organ_subgraphs(
    spark: SparkSession, out_dir: str, organ: str | None = None
) -> DataFrame:
    """Read the exported organ edges, pruning to a single partition if `organ` is given."""
    edges = spark.read.schema(_ORGAN_EDGE_SCHEMA).parquet(f"{out_dir}/organ_edges")
    if organ is not None:
        edges = edges.filter(col("organ_key") == _organ_partition_key(fold(lit(organ))))
    return edges.drop("organ_key")


def _organ_partition_key(organ: Column) -> Column:
    """Hash an organ name into a partition key, as the name may be too long or unsafe for a path."""
    return sha2(organ, 256)
