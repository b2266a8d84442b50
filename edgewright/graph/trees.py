"""Prune the pendant trees of a graph in a number of passes logarithmic in their size.

Removing only leaves takes one pass per link of the longest pendant path. Here each pass removes
entire pendant paths: a leaf and the chain of degree-2 nodes attached to it. This at least halves
the number of leaves, and the paths are traversed by pointer doubling.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull

from edgewright.graph.links import symmetrize
from edgewright.operators.tables import empty_table, union_by_name
from edgewright.runtime.scratch import IterationCheckpoint, materialize
from edgewright.runtime.skew import join_endpoints


class PrunedGraph(NamedTuple):
    """The `links` of the 2-core and the pruned nodes (`cut`).

    Each pruned `id` has its subtree `size`, including itself, and its `parent`. In an acyclic
    component, one node has a null parent or is omitted.
    """

    links: DataFrame
    cut: DataFrame


def prune_trees(links: DataFrame) -> PrunedGraph:
    """Split materialized links into the 2-core (links on or between cycles) and pendant trees."""
    pruned = empty_table(links.sparkSession, "id bigint, parent bigint, size bigint")
    while True:
        low_degree_nodes = materialize(_find_low_degree_nodes(links, pruned))
        if low_degree_nodes.filter("low = high").isEmpty():
            return PrunedGraph(links, pruned)
        paths = materialize(_find_pendant_paths(low_degree_nodes))
        links = materialize(
            join_endpoints(links, paths.select("id"), "anti").select("src", "dst")
        )
        pruned = pruned.union(paths)


def _find_low_degree_nodes(links: DataFrame, pruned: DataFrame) -> DataFrame:
    """Return nodes of degree 1 or 2 with their `low` and `high` neighbour ids and `weight`."""
    combined = union_by_name(
        [symmetrize(links), pruned.selectExpr("parent AS src", "size")]
    )
    nodes = combined.groupBy(col("src").alias("id")).agg(
        count("dst").alias("degree"),
        F.min("dst").alias("low"),
        F.max("dst").alias("high"),
        (1 + zeroifnull(F.sum("size"))).alias("weight"),
    )
    return nodes.filter("degree IN (1, 2)").drop("degree")


def _find_pendant_paths(nodes: DataFrame) -> DataFrame:
    """Return the low-degree nodes from which a walk in either direction ends at a leaf.

    A walk enters `id` from `behind`. `size` is the total weight of the nodes visited up to `last`,
    and `ahead` is the next node, or null at a leaf.
    """
    directions = (
        "stack(2, low, nullif(high, low), nullif(high, low), low) AS (behind, ahead)"
    )
    walks = nodes.selectExpr("id", directions, "id AS last", "weight AS size")
    walks = walks.withColumn("goes_on", col("ahead").isNotNull())
    state = IterationCheckpoint()
    # Check only walks that start at leaves: they are the longest, and walks on a cycle never end.
    while not walks.filter("behind IS NULL AND goes_on").isEmpty():
        walks = state.save(_double_walks(walks))
    # An isolated path has a leaf at both ends. Break the tie by the smaller leaf id.
    walk_to_leaf = F.min(struct("last", "behind", "size")).alias("walk")
    path_nodes = walks.filter("ahead IS NULL").groupBy("id").agg(walk_to_leaf)
    return path_nodes.selectExpr("id", "walk.behind AS parent", "walk.size")


def _double_walks(walks: DataFrame) -> DataFrame:
    """Extend each unfinished walk with the walk that starts at its next node."""
    successors = walks.select("behind", "id", struct("*")).toDF("last", "ahead", "next")
    joined = walks.filter("goes_on").join(successors, ["last", "ahead"], "left")
    extended = joined.selectExpr(
        "id",
        "behind",
        "IF(next IS NULL, ahead, next.ahead) AS ahead",
        "ifnull(next.last, last) AS last",
        "size + ifnull(next.size, 0) AS size",
        "ifnull(next.goes_on, false) AS goes_on",
    )
    return extended.unionByName(walks.filter("NOT goes_on"))
