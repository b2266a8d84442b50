"""Community detection with a parallel variant of the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Each community is then
contracted into a single node, and the process repeats while modularity improves.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from edgewright.graph.groups import flatten_levels, assign_group_ids
from edgewright.graph.links import symmetrize, is_self_loop, with_self_loops
from edgewright.graph.network import Network
from edgewright.runtime.scratch import materialize, collect_metrics
from edgewright.runtime.skew import join_endpoints, join_lookup

# Minimum modularity gain required to keep moving nodes and adding levels.
MIN_GAIN = 0.02

# An iteration may stall by chance, so a level ends only after this many consecutive stalls.
PATIENCE = 2

# If all nodes moved at once, neighbours would oscillate. A hash selects the nodes that may move.
MOVING_PERCENT = 70

# Rounding precision: the last digits of a floating-point sum depend on task completion order.
_DIGITS = 9


def detect_communities(links: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Deterministically assign a `community` and `community_size` to each node `id` in `links`."""
    arcs = materialize(symmetrize(links).withColumn("weight", lit(1).cast("bigint")))
    nodes, total_weight, modularity = _compute_graph_stats(arcs)
    levels = [nodes.select("id", col("id").alias("label"))]
    gain = min_gain if total_weight else 0.0
    while gain >= min_gain:
        labels = _move_nodes(arcs, nodes, total_weight, min_gain, seed=len(levels))
        contracted = (
            join_endpoints(arcs, labels).groupBy("src_label", "dst_label").sum("weight")
        )
        arcs = materialize(contracted.toDF("src", "dst", "weight"))
        nodes, _, new_modularity = _compute_graph_stats(arcs)
        gain = new_modularity - modularity
        modularity = new_modularity
        if gain > 0:
            levels.append(labels)
    return assign_group_ids(flatten_levels(levels[1:] or levels), "community")


def _compute_graph_stats(arcs: DataFrame) -> tuple[DataFrame, int, float]:
    """Return the node degrees, the total weight and the modularity of singleton communities."""
    degrees = arcs.groupBy(col("src").alias("id")).agg(
        F.sum("weight").alias("degree"),
        F.sum(when(is_self_loop(), col("weight"))).alias("inside"),
    )
    nodes = materialize(degrees)
    sums = collect_metrics(
        nodes,
        total=zeroifnull(F.sum("degree")),
        inside=zeroifnull(F.sum("inside")),
        squares=F.sum(F.pow("degree", 2)),
    )
    total = sums["total"]
    modularity = sums["inside"] / total - sums["squares"] / total**2 if total else 0.0
    return nodes.drop("inside"), total, modularity


def _move_nodes(
    arcs: DataFrame, nodes: DataFrame, total_weight: int, min_gain: float, seed: int
) -> DataFrame:
    """Run the Louvain local moving phase from singleton communities and return `id`, `label`.

    Selecting a move also yields each node's `share` of the modularity before that move, so gains
    are measured at no extra cost. A node's message to itself is identified by a null weight.

    Inactive nodes (`rests`) don't move, so they don't need their neighbours' messages. Each of
    their links therefore carries only one message, which is `counted` for both endpoints.
    """
    community_aggs = [
        zeroifnull(F.sum("weight")).alias("weight"),
        expr("zeroifnull(sum(IF(rests, 2, 1) * weight)) AS counted"),
        F.max("volume").alias("volume"),
        F.max("receiver_degree").alias("degree"),
        F.max(isnull("weight")).alias("is_own"),
    ]
    volume_excl_self = col("volume") - when(col("is_own"), col("degree")).otherwise(0)
    gain = col("weight") - col("degree") * (volume_excl_self / total_weight)
    best_label = max_by("label", struct(gain, xxhash64(lit(seed), "label")))
    node_aggs = [
        F.max("degree").alias("degree"),
        best_label.alias("label"),
        expr("max(label) FILTER (WHERE is_own) AS former_label"),
        expr(
            f"sum(counted - degree * (volume / {total_weight})) FILTER (WHERE is_own) AS share"
        ),
    ]

    def select_community(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy("id", "label")
            .agg(*community_aggs)
            .groupBy("id")
            .agg(*node_aggs)
        )

    routes = join_lookup(
        with_self_loops(arcs.filter(~is_self_loop()), nodes),
        nodes.toDF("dst", "receiver_degree"),
        "dst",
    )
    assignments = nodes.withColumn("label", col("id"))
    best_modularity = -math.inf
    n_stalled = 0
    with Network(routes) as network:
        for iteration in count():
            volumes = assignments.groupBy("label").agg(F.sum("degree").alias("volume"))
            is_inactive_sql = f"pmod(xxhash64({seed}, {iteration}, {{}}), 100) >= {MOVING_PERCENT}".format
            is_active = ~expr(is_inactive_sql("id"))
            sent = network.send(
                join_lookup(assignments.select("id", "label"), volumes, "label")
            )
            received = sent.withColumn("rests", expr(is_inactive_sql("src")))
            moves = network.gather(
                received.filter(is_active | expr("rests AND src <= id")),
                select_community,
            )
            label = when(is_active, col("label")).otherwise(col("former_label"))
            assignments = materialize(moves.withColumn("label", label))
            total = collect_metrics(assignments, total=F.sum("share"))["total"]
            modularity = round(total / total_weight, _DIGITS)
            n_stalled = n_stalled + 1 if modularity - best_modularity < min_gain else 0
            if modularity > best_modularity:
                best_assignments, best_modularity = (
                    assignments.selectExpr("id", "former_label AS label"),
                    modularity,
                )
            if n_stalled == PATIENCE:
                return best_assignments
