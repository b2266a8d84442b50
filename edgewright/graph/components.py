"""Connected components and strongly connected components."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, min_by, struct, xxhash64

from edgewright.graph.groups import flatten_levels, assign_group_ids
from edgewright.graph.links import arc_degrees, as_links
from edgewright.graph.network import CHECKPOINT_INTERVAL, Network
from edgewright.graph.spreading import propagate_minimum
from edgewright.operators.tables import empty_table, union_by_name
from edgewright.runtime.jobs import run_concurrently
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_endpoints


def connected_components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign `component` and `component_size` to each id in `links` and non-null id in `nodes`.

    Each level contracts nodes that share a local representative under a new random ordering, then
    continues with the links between those groups. Any graph, even a long chain, is expected to
    shrink by a constant factor, so the number of levels is logarithmic in its size.
    """
    levels = []
    links = materialize(links)
    while not levels or not links.isEmpty():
        levels.append(_find_local_representatives(links, seed=len(levels)))
        contracted = join_endpoints(links, levels[-1]).select("src_label", "dst_label")
        links = materialize(as_links(contracted.toDF("src", "dst")))
    isolated_nodes = (
        nodes.select("id").dropna().distinct().join(levels[0], "id", "anti")
    )
    labels = flatten_levels(levels).unionByName(
        isolated_nodes.withColumn("label", col("id"))
    )
    return assign_group_ids(labels, "component")


def _find_local_representatives(links: DataFrame, seed: int) -> DataFrame:
    representative = min_by("label", xxhash64(lit(seed), "label"))
    with Network.of_links(links) as network:
        labels = network.senders().withColumn("label", col("id"))
        for _ in range(CHECKPOINT_INTERVAL):
            labels = (
                network.send(labels).groupBy("id").agg(representative.alias("label"))
            )
        return materialize(labels)


def strong_components(arcs: DataFrame) -> DataFrame:
    """Return the strongly connected `component` and `component_size` of each `id` on a cycle.

    Each pass ranks the nodes and finds the best-ranked node upstream and downstream of each. If
    both are the same pivot node, that pivot's component is complete. Members of a component always
    share both values, so the next pass keeps only arcs between unassigned nodes that match on both.
    """
    arcs, assigned = materialize(arcs), []
    for seed in count():
        ranks = materialize(_rank_cycle_candidates(arcs, seed))
        if ranks.isEmpty():
            break
        arcs = materialize(
            join_endpoints(arcs, ranks.select("id"), "semi").select("src", "dst")
        )
        pivots = _propagate_ranks_bidirectionally(arcs, ranks)
        same_pivot = col("best.upstream") == col("best.downstream")
        assigned.append(
            pivots.filter(same_pivot).select("id", col("best.upstream").alias("label"))
        )
        unassigned_arcs = join_endpoints(arcs, pivots.filter(~same_pivot))
        candidate_arcs = unassigned_arcs.filter(col("src_best") == col("dst_best"))
        arcs = materialize(candidate_arcs.select("src", "dst"))
    labels = union_by_name(
        [empty_table(arcs.sparkSession, "id bigint, label bigint"), *assigned]
    )
    return assign_group_ids(labels, "component").filter(col("component_size") > 1)


def _rank_cycle_candidates(arcs: DataFrame, seed: int) -> DataFrame:
    """Rank nodes that have both incoming and outgoing arcs by min(in-degree, out-degree).

    High-degree nodes rank first because they tend to belong to the largest component.
    """
    min_degree = least("n_in", "n_out")
    rank = struct(
        (-min_degree).alias("quietness"), xxhash64(lit(seed), "id").alias("lot"), "id"
    )
    return arc_degrees(arcs).filter(min_degree > 0).select("id", rank.alias("value"))


def _propagate_ranks_bidirectionally(arcs: DataFrame, ranks: DataFrame) -> DataFrame:
    def find_pivots(oriented_arcs: DataFrame, output_col: str) -> DataFrame:
        min_ranks = propagate_minimum(
            oriented_arcs.withColumn("length", lit(0)), ranks, offer=col("value")
        )
        return min_ranks.select("id", col("value.id").alias(output_col))

    upstream, downstream = run_concurrently(
        arcs.sparkSession,
        lambda: find_pivots(arcs, "upstream"),
        lambda: find_pivots(arcs.toDF("dst", "src"), "downstream"),
    )
    joined = upstream.join(downstream, "id")
    return joined.select("id", struct("upstream", "downstream").alias("best"))
