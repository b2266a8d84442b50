"""Per-node cohesion metrics: triangle counts and k-core numbers."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    try_divide,
    when,
    zeroifnull,
)

from edgewright.graph.blocks import (
    OWN,
    Block,
    Outbox,
    Parcel,
    block_network,
    kept_in,
    without_numbers,
)
from edgewright.graph.lanes import Lanes
from edgewright.graph.links import compute_degrees
from edgewright.graph.network import iterate_until_converged
from edgewright.graph.trees import prune_trees
from edgewright.operators.tables import union_by_name
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_endpoints, join_lookup

CORES_PER_BAND = 12


def triangle_counts(links: DataFrame) -> DataFrame:
    """Compute `degree`, `n_triangles` and the `clustering` coefficient of each node in `links`.

    Each link is oriented towards its higher-degree endpoint. A node then has at most
    sqrt(2 * links) out-neighbours, and hubs have almost none. Each triangle is found once, as a
    common out-neighbour of its two lower-ranked nodes.
    """
    links = materialize(links)
    degrees = materialize(compute_degrees(links))
    src_is_lower = col("src_degree") <= col("dst_degree")
    oriented = join_endpoints(links, degrees).select(
        when(src_is_lower, col("src")).otherwise(col("dst")).alias("low"),
        when(src_is_lower, col("dst")).otherwise(col("src")).alias("high"),
    )
    adjacency = materialize(
        oriented.groupBy("low").agg(collect_list("high").alias("ahead"))
    )
    candidates = adjacency.filter(size("ahead") > 1).withColumn(
        "middle", explode("ahead")
    )
    triangles = join_lookup(
        candidates, adjacency.toDF("middle", "further"), "middle"
    ).select(
        "low", "middle", explode(array_intersect("ahead", "further")).alias("high")
    )
    triangle_nodes = triangles.select(
        explode(array("low", "middle", "high")).alias("id")
    )
    counts = triangle_nodes.groupBy("id").agg(count("*").alias("n_triangles"))
    max_triangles = col("degree") / 2 * (col("degree") - 1)
    return (
        degrees.join(counts, "id", "left")
        .fillna(0, ["n_triangles"])
        .withColumn("clustering", zeroifnull(try_divide("n_triangles", max_triangles)))
    )


def core_numbers(links: DataFrame, band_width: int = CORES_PER_BAND) -> DataFrame:
    """Compute the `degree` and `core` number of each node `id` in `links`.

    Trees are pruned first; their nodes have core number 1. The rest is processed in bands of
    `band_width` core numbers. Only the subgraph induced by the nodes that reach a band's upper
    bound is passed to the next band.
    """
    links = materialize(links)
    bands = [compute_degrees(links).withColumn("core", lit(1))]
    links = prune_trees(links).links
    degrees = materialize(compute_degrees(links))
    while (min_core := degrees.agg(F.min("degree")).first()[0]) is not None:
        max_core = min_core + band_width
        bands.append(_compute_capped_core_numbers(links, degrees, min_core, max_core))
        capped_nodes = bands[-1].filter(col("core") == max_core).select("id")
        links = materialize(join_endpoints(links, capped_nodes, "semi"))
        degrees = materialize(compute_degrees(links))
    return (
        union_by_name(bands)
        .groupBy("id")
        .agg(F.max("degree").alias("degree"), F.max("core").cast("int").alias("core"))
    )


def _compute_capped_core_numbers(
    links: DataFrame, degrees: DataFrame, min_core: int, max_core: int
) -> DataFrame:
    """Compute `core` numbers capped at `max_core`. All degrees must be at least `min_core`.

    The band's k-cores are peeled in parallel, one per vector lane. A node tracks its neighbour
    count in each core it still belongs to, and messages its neighbours only when it leaves one.
    """
    levels = np.arange(min_core + 1, max_core + 1)
    links = materialize(join_endpoints(links, degrees))
    nodes = degrees.withColumnRenamed("degree", "weight")
    with block_network(links, nodes, width=len(levels)) as network:

        def step(parcels: DataFrame) -> DataFrame:
            peeled = network.step(
                partial(_update_neighbour_counts, levels), parcels=parcels
            )
            return peeled.withColumn("changed", col("kind") != OWN)

        converged = iterate_until_converged(
            network.step(partial(_init_neighbour_counts, levels)), step
        )
        core_counts = network.by_node(without_numbers(kept_in(converged)), "n_cores")
        return materialize(
            core_counts.selectExpr("id", f"{min_core} + bigint(n_cores) AS core")
        )


def _init_neighbour_counts(levels: np.ndarray, block: Block) -> Outbox:
    counts = Lanes.of(np.tile(block.weights[:, None], len(levels)))
    return _peel(levels, block, counts, n_left=0)


def _update_neighbour_counts(
    levels: np.ndarray, block: Block, parcels: Sequence[Parcel]
) -> Outbox:
    n_left = block.receive(parcel for parcel in parcels if parcel.kind != OWN)
    for counts in (parcel.open() for parcel in parcels if parcel.kind == OWN):
        yield from _peel(levels, block, counts, n_left[counts.nodes])


def _peel(
    levels: np.ndarray, block: Block, counts: Lanes, n_left: np.ndarray | int
) -> Outbox:
    """Subtract `n_left` removed neighbours; drop a node from the k-core if fewer than k remain."""
    remaining = counts.values - n_left
    in_core = remaining >= levels
    yield from block.keep(Lanes(counts.nodes, remaining * in_core).trimmed())
    yield from block.send(
        Lanes(counts.nodes, ~in_core & (counts.values != 0)).trimmed()
    )
