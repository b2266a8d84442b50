"""Analyses of the is-a, part-of and member-of hierarchy, which may contain cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    upper,
    when,
    zeroifnull,
)

from edgewright.functions.relations import attribute_type, is_attribute
from edgewright.graph.components import strong_components
from edgewright.graph.links import as_arcs, directed_relations, sort_endpoints
from edgewright.operators.evidence import count_evidence
from edgewright.runtime.scratch import IterationCheckpoint, materialize
from edgewright.runtime.skew import join_endpoints, join_expanding, join_lookup

HIERARCHY_TYPES = ("IS_A", "PART_OF", "MEMBER_OF")

_TOTALS = ("n_relations", "n_evidence")


def parent_arcs(relations: DataFrame) -> DataFrame:
    """Return the child-to-parent arcs."""
    is_hierarchical = is_attribute() & upper(attribute_type()).isin(*HIERARCHY_TYPES)
    return as_arcs(directed_relations(relations.filter(is_hierarchical)))


def ancestors(arcs: DataFrame) -> DataFrame:
    """Compute the transitive closure as `id`, `ancestor_id` and shortest path length `depth`.

    A node on a cycle is its own ancestor. Each iteration doubles the depth covered by joining
    shortest paths of exactly d hops to paths of up to d hops.
    """
    checkpoint = IterationCheckpoint()
    closure = checkpoint.save(
        arcs.toDF("id", "ancestor_id").withColumn("depth", lit(1))
    )
    frontier_depth = 1
    while True:
        frontier = (
            closure.filter(col("depth") == frontier_depth)
            .drop("depth")
            .toDF("id", "via")
        )
        if frontier.isEmpty():
            return closure
        extended_paths = join_expanding(
            frontier, closure.withColumnRenamed("id", "via"), "via"
        ).select("id", "ancestor_id", (col("depth") + frontier_depth).alias("depth"))
        paths = closure.unionByName(extended_paths).groupBy("id", "ancestor_id")
        closure = checkpoint.save(paths.agg(F.min("depth").alias("depth")))
        frontier_depth *= 2


def cyclic_arcs(arcs: DataFrame) -> DataFrame:
    """Return the arcs that lie on a cycle, each with its shortest `cycle_length`.

    A cycle cannot leave a strongly connected component, so arcs between components are skipped.
    """
    arcs = materialize(arcs)
    components = materialize(strong_components(arcs).select("id", "component"))
    intra_component_arcs = join_endpoints(arcs, components).filter(
        "src_component = dst_component"
    )
    arcs = materialize(intra_component_arcs.select("src", "dst"))
    return_paths = ancestors(arcs).toDF("dst", "src", "depth")
    cycle_arcs = arcs.join(return_paths, ["src", "dst"])
    return cycle_arcs.select("src", "dst", (col("depth") + 1).alias("cycle_length"))


def roll_up_totals(relations: DataFrame, evidence: DataFrame) -> DataFrame:
    """Count each parent's descendants, and the relations and evidence involving it or them.

    Totals are aggregated per node and rolled up the hierarchy. This double-counts relations with
    both endpoints under the same parent, so those are subtracted once.
    """
    closure = ancestors(parent_arcs(relations))
    descendants = closure.filter(col("id") != col("ancestor_id")).select(
        "id", "ancestor_id"
    )
    self_pairs = descendants.select(
        col("ancestor_id").alias("id"), "ancestor_id"
    ).distinct()
    memberships = materialize(descendants.union(self_pairs).toDF("id", "parent"))

    relations_with_counts = directed_relations(relations.filter(~is_attribute())).join(
        count_evidence(evidence), "id", "left"
    )
    pairs = materialize(
        sort_endpoints(relations_with_counts)
        .groupBy("src", "dst")
        .agg(count("*").alias("n_relations"), F.sum("n_evidence").alias("n_evidence"))
    )
    sums = [zeroifnull(F.sum(name)).alias(name) for name in _TOTALS]
    node_totals = (
        pairs.withColumn("id", explode(array("src", "dst"))).groupBy("id").agg(*sums)
    )
    member_totals = join_lookup(memberships, node_totals, "id", "left")
    double_count_corrections = _find_common_ancestors(pairs, memberships).select(
        "parent", *[(-col(name)).alias(name) for name in _TOTALS]
    )
    return (
        member_totals.unionByName(double_count_corrections, allowMissingColumns=True)
        .groupBy("parent")
        .agg((count("id") - 1).alias("n_members"), *sums)
        .withColumnRenamed("parent", "id")
    )


def _find_common_ancestors(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return a row per pair and common `parent`, joining from the endpoint with fewer ancestors."""
    ancestor_counts = memberships.groupBy("id").agg(count("*").alias("n_parents"))
    start_from_src = col("src_n_parents") <= col("dst_n_parents")
    oriented_pairs = join_endpoints(pairs, ancestor_counts).select(
        when(start_from_src, col("src")).otherwise(col("dst")).alias("id"),
        when(start_from_src, col("dst")).otherwise(col("src")).alias("other"),
        *_TOTALS,
    )
    candidates = join_lookup(materialize(oriented_pairs), memberships, "id")
    return join_lookup(
        candidates, memberships.toDF("other", "parent"), ["other", "parent"], "semi"
    )
