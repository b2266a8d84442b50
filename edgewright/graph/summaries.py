"""Single-pass graph summaries: degrees, top neighbours, parallel relations and schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    posexplode,
    sort_array,
    when,
    zeroifnull,
)

from edgewright.functions.relations import is_attribute, relation_type
from edgewright.graph.links import (
    symmetrize,
    is_self_loop,
    sort_endpoints,
    binary_relations,
)
from edgewright.operators.evidence import count_evidence
from edgewright.operators.nodes import node_labels
from edgewright.runtime.ordering import top_per_group
from edgewright.runtime.skew import join_endpoints


def degree_table(relations: DataFrame, entities: DataFrame) -> DataFrame:
    """Count each entity's outgoing, incoming and undirected relations, and distinct neighbours."""
    endpoints = binary_relations(relations).select(
        "src", "dst", "directed", posexplode(array("src", "dst")).alias("side", "id")
    )
    is_directed = col("directed")
    is_src = col("side") == 0
    neighbour = when(~is_self_loop(), when(is_src, col("dst")).otherwise(col("src")))
    degrees = endpoints.groupBy("id").agg(
        count_if(is_directed & is_src).alias("out_degree"),
        count_if(is_directed & ~is_src).alias("in_degree"),
        count_if(~is_directed & (is_src | ~is_self_loop())).alias("undirected_degree"),
        count_distinct(neighbour).alias("n_neighbours"),
    )
    return (
        entities.select("id").dropna().distinct().join(degrees, "id", "left").fillna(0)
    )


def top_partners(relations: DataFrame, evidence: DataFrame, k: int = 5) -> DataFrame:
    """Return each node's top `k` neighbours by evidence count, ignoring type and direction."""
    with_evidence = (
        binary_relations(relations)
        .filter(~is_self_loop())
        .join(count_evidence(evidence), "id")
    )
    pairs = (
        sort_endpoints(with_evidence)
        .groupBy("src", "dst")
        .agg(F.sum("n_evidence").alias("n_evidence"), count("*").alias("n_relations"))
    )
    partners = symmetrize(pairs).withColumnsRenamed({"src": "id", "dst": "partner_id"})
    top_k = top_per_group(partners, "id", [desc("n_evidence"), "partner_id"], k)
    return top_k.select("id", "place", "partner_id", "n_evidence", "n_relations")


def collapse_parallel(relations: DataFrame) -> DataFrame:
    """Collapse non-attribute relations with the same type and endpoints into one weighted edge.

    `rel_ids` lists every relation of the edge. Drop it if the array could be too large for one
    row: Spark then prunes the column, leaving only counts and sums that it can pre-aggregate.
    """
    return (
        binary_relations(relations.filter(~is_attribute()))
        .groupBy("src", "dst", relation_type().alias("rel_type"), "directed")
        .agg(
            count("*").alias("n_relations"),
            zeroifnull(F.sum("num_refs")).alias("ref_total"),
            sort_array(collect_list("id")).alias("rel_ids"),
        )
    )


def metagraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Aggregate edges by type and endpoint labels, excluding edges with an unknown endpoint."""
    return (
        join_endpoints(edges, node_labels(nodes))
        .groupBy("src_label", "rel_type", "dst_label")
        .agg(
            count("*").alias("n_edges"),
            F.sum("ref_count").alias("ref_total"),
            count_distinct("src").alias("n_src"),
            count_distinct("dst").alias("n_dst"),
        )
    )
