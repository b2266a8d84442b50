"""Betweenness centrality, estimated from the shortest paths of a sample of source nodes.

Implements Brandes' algorithm (2001) with the linear scaling of Geisberger, Sanders and Schultes
(2008), which avoids overestimating nodes that happen to be near a sampled source. The estimate is
unbiased, and exact if every node is a source. Its error depends on the number of sources, not on
the size of the graph.

Trees are pruned first, and paths that must cross a node to enter or leave a tree are counted
exactly. Breadth-first search (BFS) then runs on the 2-core, with nodes weighted by their tree size.

All searches advance together, one per vector lane. A lane is zero for nodes outside its current
frontier. The forward pass sends path counts as small integers. The backward pass sends floats,
which take far more bytes, so they are sent only to where a path count came from.
"""

import random
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from edgewright.graph.blocks import (
    Block,
    BlockNetwork,
    Outbox,
    Parcel,
    block_network,
    kept_in,
    sent_in,
    without_numbers,
)
from edgewright.graph.components import connected_components
from edgewright.graph.lanes import Lanes, narrowed
from edgewright.graph.links import compute_degrees
from edgewright.graph.trees import prune_trees
from edgewright.operators.tables import union_by_name
from edgewright.runtime.jobs import run_concurrently
from edgewright.runtime.ordering import (
    range_partition,
    sum_before,
    with_running_aggregates,
)
from edgewright.runtime.scratch import materialize, collect_metrics
from edgewright.runtime.skew import join_endpoints

DEFAULT_SOURCES = 128


def betweenness(
    links: DataFrame, n_sources: int = DEFAULT_SOURCES, seed: int = 0
) -> DataFrame:
    """Estimate the normalized betweenness centrality of each node `id` in `links`."""
    links = materialize(links)
    components, (core_links, pruned) = run_concurrently(
        links.sparkSession,
        lambda: materialize(
            connected_components(links, nodes=compute_degrees(links).limit(0))
        ),
        lambda: prune_trees(links),
    )
    subtree_stats = pruned.groupBy(col("parent").alias("id")).agg(
        F.sum("size").alias("below"), F.sum(F.pow("size", 2)).alias("squares")
    )
    nodes = materialize(
        components.join(subtree_stats, "id", "left").fillna(0, ["below", "squares"])
    )
    tree_score_sql = (
        "pow(below, 2) - squares + 2D * below * (component_size - 1 - below) AS credit"
    )
    weights = nodes.selectExpr("id", "1 + below AS weight")
    core_nodes = materialize(compute_degrees(core_links).join(weights, "id"))
    core_scores = _estimate_core_dependencies(core_links, core_nodes, n_sources, seed)
    n_nodes = nodes.count()
    n_ordered_pairs = float(max((n_nodes - 1) * (n_nodes - 2), 1))
    scores_by_id = union_by_name(
        [nodes.selectExpr("id", tree_score_sql), *core_scores]
    ).groupBy("id")
    return scores_by_id.agg((F.sum("credit") / n_ordered_pairs).alias("betweenness"))


def _estimate_core_dependencies(
    links: DataFrame, nodes: DataFrame, n_sources: int, seed: int
) -> list[DataFrame]:
    """Estimate each node's dependency score (`credit`) from paths between other 2-core nodes."""
    total_weight = collect_metrics(nodes, total=F.sum("weight"))["total"]
    if not total_weight:
        return []
    n_sources = min(n_sources, total_weight)
    links = materialize(join_endpoints(links, nodes.select("id", "degree")))
    sampled = _sample_sources(links, nodes, n_sources, total_weight, seed)
    sources = np.array(
        [row.id for row in sorted(sampled.collect(), key=lambda row: row.slot)]
    )
    with block_network(links, nodes, width=n_sources) as network:
        dependencies = materialize(
            _accumulate_dependencies(network, _count_paths(network, sources))
        )
    return [dependencies.withColumn("credit", total_weight / n_sources * col("credit"))]


def _sample_sources(
    links: DataFrame, nodes: DataFrame, n_sources: int, total_weight: int, seed: int
) -> DataFrame:
    """Sample nodes in proportion to their weight and assign each draw a 0-based `slot`.

    Uses systematic sampling over nodes sorted by the sum of their neighbours' degrees. This lowers
    the error by representing small components, peripheral nodes and hub neighbours proportionally.
    """
    neighbour_degrees = links.selectExpr(
        "stack(2, src, dst_degree, dst, src_degree) AS (id, degree)"
    )
    two_hop_counts = neighbour_degrees.groupBy("id").agg(
        F.sum("degree").alias("n_two_step")
    )
    sort_keys = ["n_two_step", "lot", "id"]
    hashed_nodes = nodes.selectExpr("*", f"xxhash64({seed}, id) AS lot", "0 AS queue")
    partitioned = range_partition(hashed_nodes.join(two_hop_counts, "id"), sort_keys)
    cumulative = with_running_aggregates(
        partitioned, "queue", sort_keys, n=sum_before(col("weight"))
    )
    offset = random.Random(seed).randrange(total_weight)
    slot_start, slot_end = (
        f"(({n}) * {n_sources} + {offset}) DIV {total_weight}"
        for n in ("n", "n + weight")
    )
    sampled = cumulative.filter(f"{slot_start} < {slot_end}")
    return sampled.selectExpr(
        "id", f"explode(sequence({slot_start}, {slot_end} - 1)) AS slot"
    )


def _count_paths(network: BlockNetwork, sources: np.ndarray) -> list[DataFrame]:
    """Return the shortest-path counts for each BFS level, starting at distance 0."""
    levels = []
    level = materialize(network.step(partial(_start_bfs, sources)))
    while not level.isEmpty():
        levels.append(level)
        # A neighbour of the frontier is in the current level, in the previous one, or unvisited.
        visited = without_numbers(kept_in(union_by_name(levels[-2:])))
        level = materialize(
            network.step(_expand_frontier, arriving=sent_in(level), visited=visited)
        )
    return levels


def _start_bfs(sources: np.ndarray, block: Block) -> Outbox:
    level = Lanes.of(block.ids[:, None] == sources)
    yield from block.keep(level)
    yield from block.send(level)


def _expand_frontier(
    block: Block, arriving: Sequence[Parcel], visited: Sequence[Parcel]
) -> Outbox:
    reached = Lanes.of(block.receive(arriving))
    path_counts = narrowed(reached.values)
    for seen in map(Parcel.open, visited):
        reached_idx, seen_idx = seen.find(reached.nodes)
        path_counts[reached_idx] = np.where(
            seen.values[seen_idx], 0, path_counts[reached_idx]
        )
    level = Lanes(reached.nodes, path_counts).trimmed()
    yield from block.keep(level)
    yield from block.send(level)


def _accumulate_dependencies(
    network: BlockNetwork, levels: list[DataFrame]
) -> DataFrame:
    """Accumulate each node's dependency score (`credit`) backwards from the deepest BFS level."""
    level_results: list[DataFrame] = []
    for distance in range(len(levels) - 1, 0, -1):
        nearer = without_numbers(sent_in(levels[distance - 1]))
        inputs = {"level": kept_in(levels[distance]), "nearer": nearer}
        if level_results:
            inputs["further"] = sent_in(level_results[-1])
        level_results.append(
            materialize(network.step(partial(_accumulate_level, distance), **inputs))
        )
    return network.by_node(kept_in(union_by_name(level_results)), "credit")


def _accumulate_level(
    distance: int,
    block: Block,
    level: Sequence[Parcel],
    nearer: Sequence[Parcel],
    further: Sequence[Parcel] = (),
) -> Outbox:
    """Store one BFS level's dependency scores and send `path_score` to its predecessors.

    A path of length n gives the node at distance d the weight 2 * d / n. `path_score` is the
    downstream contribution of each path into a node, before applying the factor 2 * d.
    """
    for nodes, path_counts in map(Parcel.open, level):
        path_score = block.receive(further)[nodes]
        path_score[path_counts == 0] = 0
        dependency = (
            2 * distance * (path_counts * path_score).sum(axis=1, keepdims=True)
        )
        yield from block.keep(Lanes(nodes, dependency))
        scaled_weights = block.weights[nodes, None] / distance
        path_score += np.divide(
            scaled_weights,
            path_counts,
            out=np.zeros(path_score.shape),
            where=path_counts != 0,
        )
        yield from block.answer(Lanes(nodes, path_score), nearer)
