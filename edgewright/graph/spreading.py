"""Minimum-value propagation along arcs, used for shortest paths and reachability.

Values propagate one hop per iteration, and most graphs converge within a few dozen iterations.
Slower convergence indicates long chains, so shortcut arcs are added by path doubling. A chain of a
million nodes then takes hundreds of iterations instead of a million.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from edgewright.graph.links import arc_degrees, is_self_loop, with_self_loops
from edgewright.graph.network import (
    DeltaNetwork,
    is_self_message,
    has_converged,
    own,
    iterate_until_converged,
)
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_lookup

STEPS_BEFORE_SHORTCUTS = 25
DOUBLINGS_PER_ROUND = 6


def propagate_minimum(
    arcs: DataFrame, initial_values: DataFrame, offer: Column
) -> DataFrame:
    """Propagate `initial_values` until convergence and return the minimum `value` per `id`.

    `arcs` must have `src`, `dst` and `length`, and derive from a materialized table. `offer`
    computes the receiver's candidate value from the sender's `value`, the path's total `length` and
    `via`, the source of its last arc. It must never be less than the sender's value. Unreachable
    nodes are omitted.
    """
    paths = longest_paths = arcs.withColumn("via", col("src"))
    node_ids = arcs.select(col("dst").alias("id")).union(initial_values.select("id"))
    nodes = initial_values
    max_iterations = STEPS_BEFORE_SHORTCUTS
    while True:
        nodes = _relax(with_self_loops(paths, node_ids), nodes, offer, max_iterations)
        if has_converged(nodes):
            return nodes.drop("changed")
        for _ in range(DOUBLINGS_PER_ROUND):
            longest_paths = materialize(_double_paths(longest_paths))
            paths = paths.unionByName(longest_paths)
        max_iterations *= 2


def _relax(
    paths: DataFrame, nodes: DataFrame, offer: Column, max_iterations: int
) -> DataFrame:
    """Relax the outgoing paths of all nodes, then only of nodes whose value just improved."""
    min_value = F.min(when(is_self_message(), col("value")).otherwise(offer))
    aggregations = [
        min_value.alias("value"),
        (~min_value.eqNullSafe(own("value"))).alias("changed"),
    ]
    with DeltaNetwork(paths) as network:

        def step(senders: DataFrame) -> DataFrame:
            return network.send(senders).groupBy("id").agg(*aggregations)

        return iterate_until_converged(
            nodes.withColumn("changed", lit(True)), step, max_iterations
        )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Join consecutive paths into shortcuts, keeping the shortest per `src`, `dst` pair.

    Joins only through nodes with in- and out-degree at most 2, so each yields at most four paths.
    """
    low_degree_nodes = (
        arc_degrees(paths)
        .filter("n_in <= 2 AND n_out <= 2")
        .select(col("id").alias("middle"))
    )
    incoming = paths.selectExpr("src", "dst AS middle", "length AS first_length")
    outgoing = paths.withColumnRenamed("src", "middle")
    joined = join_lookup(incoming, low_degree_nodes, "middle").join(
        join_lookup(outgoing, low_degree_nodes, "middle"), "middle"
    )
    shortest = expr("min(struct(first_length + length AS length, via)) AS shortest")
    shortcuts = joined.filter(~is_self_loop()).groupBy("src", "dst").agg(shortest)
    return shortcuts.select("src", "dst", "shortest.*")
