"""Node ranking with global and personalized PageRank."""

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from edgewright.graph.links import (
    arc_degrees,
    as_arcs,
    symmetrize,
    compute_degrees,
    binary_relations,
)
from edgewright.graph.network import CHECKPOINT_INTERVAL, Network
from edgewright.runtime.scratch import IterationCheckpoint, materialize, collect_metrics
from edgewright.runtime.skew import join_lookup


def random_walk_arcs(relations: DataFrame) -> DataFrame:
    """Build random walk arcs: one way for directed relations, both ways for undirected ones."""
    pairs = binary_relations(relations).select("src", "dst", "directed")
    reverse_arc = expr("IF(directed, NULL, struct(dst AS src, src AS dst))")
    return as_arcs(pairs.select(inline(array(struct("src", "dst"), reverse_arc))))


def pagerank(arcs: DataFrame, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank `score` of every `id` on an arc. Scores sum to 1.

    The score of sinks (nodes without outgoing arcs) is redistributed uniformly by a virtual node,
    which receives a copy of every contribution to a sink and has an arc to every node. This avoids
    a blocking global aggregation in each iteration.
    """
    arcs = materialize(arcs)
    nodes = materialize(arc_degrees(arcs).select("id", col("n_out").alias("degree")))
    is_sink = col("degree") == 0
    counts = collect_metrics(nodes, nodes=count("*"), sinks=count_if(is_sink))
    uniform_prob = 1 / max(counts["nodes"], 1)
    virtual_id = lit(_generate_unused_id(nodes)).cast("bigint")

    weighted_arcs = _with_transition_weights(arcs, nodes).union(
        nodes.select(virtual_id, "id", lit(uniform_prob))
    )
    arcs_to_sinks = join_lookup(
        weighted_arcs, nodes.filter(is_sink).toDF("dst", "degree"), "dst", "semi"
    )
    # Always add a self-loop: without sinks, the virtual node would get no messages and be dropped.
    self_loop = arcs.sparkSession.range(1).select(virtual_id, lit(0.0))
    sink_weights = arcs_to_sinks.select("src", "weight").union(self_loop)
    arcs_to_virtual = sink_weights.groupBy("src").agg(virtual_id, F.sum("weight"))
    initial_score = when(
        col("id") == virtual_id, counts["sinks"] * uniform_prob
    ).otherwise(uniform_prob)
    scores = _run_power_iteration(
        weighted_arcs.union(arcs_to_virtual), initial_score, 1 - damping, iterations
    )
    return scores.filter(col("id") != virtual_id)


def find_highest_degree_node(links: DataFrame, candidates: DataFrame) -> int | None:
    """Return the candidate `id` with the highest degree, or None if no candidate has a link.

    Ties are broken by the smallest id.
    """
    candidate_degrees = compute_degrees(links).join(candidates, "id", "semi")
    top_row = candidate_degrees.orderBy(desc("degree"), "id").first()
    return None if top_row is None else top_row.id


def personalized_pagerank(
    links: DataFrame, origin: int, iterations: int = 15, restart_prob: float = 0.3
) -> DataFrame:
    """Compute the `score` of every linked `id` by random walk with restart at `origin`.

    Scores sum to 1, unless the origin has no link. `links` should come from a materialized table.
    """
    weighted_arcs = _with_transition_weights(symmetrize(links), compute_degrees(links))
    return _run_power_iteration(
        weighted_arcs, (col("id") == origin).cast("double"), restart_prob, iterations
    )


def _with_transition_weights(arcs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Set each arc's `weight` to 1 / the `degree` of its source node."""
    weights = degrees.select("id", try_divide(lit(1), "degree")).toDF("src", "weight")
    return join_lookup(arcs, weights, "src").select("src", "dst", "weight")


def _run_power_iteration(
    arcs: DataFrame, initial_score: Column, restart_prob: float, iterations: int
) -> DataFrame:
    """Run power iteration over weighted arcs. `initial_score` is also the restart distribution."""
    incoming_score = F.sum(col("score") * col("weight"))
    score = (restart_prob * initial_score + (1 - restart_prob) * incoming_score).alias(
        "score"
    )
    checkpoint = IterationCheckpoint()
    with Network(arcs) as network:
        scores = network.senders().withColumn("score", initial_score)
        for iteration in range(1, iterations + 1):
            scores = network.send(scores).groupBy("id").agg(score)
            if iteration % CHECKPOINT_INTERVAL == 0 and iteration < iterations:
                scores = checkpoint.save(scores)
        return checkpoint.save(scores)


def _generate_unused_id(nodes: DataFrame) -> int:
    rng = random.Random(0)
    while True:
        candidate = rng.getrandbits(63)
        if nodes.filter(col("id") == candidate).count() == 0:
            return candidate
