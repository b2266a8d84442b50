"""Connected components from stars: small task-local clusters whose members point to a leader.

Merging stars takes a single aggregation by member. This leaves only the bridge edges between
leaders that share a member, which form a much smaller graph than the original edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, coalesce, collect_set

from edgewright.graph.components import connected_components
from edgewright.graph.links import as_links
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_lookup

# Maximum bridge edges (16 MB) for single-task union-find. Larger graphs use join-based contraction.
BRIDGES_PER_TASK = 1 << 20


def union_groups(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find on row pairs. `parents` maps each row to its group's lowest row index."""
    while len(left):
        left = parents[left]
        right = parents[right]
        parents = parents.copy()
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


def merge_stars(stars: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute `aggregates` for each `id` and assign its connected component `label`.

    `stars` has `id` and `leader` columns and must include a self-loop row for every leader. The
    label is the smallest leader ID in the component.
    """
    leaders = collect_set("leader").alias("leaders")
    members = materialize(stars.groupBy("id").agg(leaders, *aggregates))
    with_anchor = members.withColumn("anchor", array_min("leaders"))
    bridges = with_anchor.selectExpr("anchor AS src", "explode(leaders) AS dst").filter(
        "src != dst"
    )
    if bridges.count() <= BRIDGES_PER_TASK:
        components = bridges.repartition(1).mapInArrow(
            _union_bridge_edges, "id bigint, component bigint"
        )
    else:
        components = connected_components(as_links(bridges), nodes=members.limit(0))
    components = materialize(components.selectExpr("id AS anchor", "component"))
    labelled = join_lookup(with_anchor, components, "anchor", "left")
    label = coalesce("component", "anchor").alias("label")
    return labelled.select(*members.drop("leaders").columns, label)


def _union_bridge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]:
        ids, (left, right) = np.unique_inverse(np.hstack(edges))
        component_ids = ids[union_groups(np.arange(len(ids)), left, right)]
        yield pa.record_batch([ids, component_ids], names=["id", "component"])
