"""Compute exact Jaccard similarity within candidate groups without enumerating pairs.

A group that fits in one tile is processed in a single task. Larger groups are split into tiles, and
each task compares a pair of tiles. Even then, most comparisons in a large near-duplicate cluster
are skipped: by the triangle inequality, sets close enough to the group's centroid are all similar
to each other. These form the core, and only non-core (fringe) sets are compared with the rest.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from edgewright.llm import hashing
from edgewright.llm.shingles import shingle_sets
from edgewright.llm.stars import merge_stars, union_groups
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_lookup

_COLUMNS_PER_PRODUCT = 2048


class ComparisonConfig(NamedTuple):
    """Shingle size, similarity threshold, and average number of sets and shingles per tile."""

    shingle_words: int
    threshold: float
    tile_sets: int = 1024
    tile_shingles: int = 1 << 20

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors on exact ties."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def verify_groups(members: DataFrame, comparison: ComparisonConfig) -> DataFrame:
    """Verify candidate groups by exact similarity and label their connected components.

    `members` must be materialized, with columns `group`, `id`, `n_docs`, `n_shingles` and `text`.
    Each `id` gets `n_linked`, the sum of `n_docs` over the other sets similar to it, and a `label`
    that identifies its connected component.
    """
    n_tiles = _count_tiles(lit(True), comparison).alias("n_tiles")
    large_groups = materialize(
        members.groupBy("group").agg(n_tiles).filter("n_tiles > 1")
    )
    single_tile_cols = {"tile": lit(0), "other_tile": lit(0)}
    if large_groups.isEmpty():
        links = _compare_tiles(members.withColumns(single_tile_cols), comparison)
    else:
        single_tile_rows = join_lookup(
            members, large_groups, "group", "anti"
        ).withColumns(single_tile_cols)
        multi_tile_rows, core_links = _assign_tiles(
            join_lookup(members, large_groups, "group"), comparison
        )
        links = _compare_tiles(
            single_tile_rows.unionByName(multi_tile_rows), comparison
        ).unionByName(core_links)
    return merge_stars(links, F.sum("n_linked").alias("n_linked"))


def _count_tiles(condition: Column, comparison: ComparisonConfig) -> Column:
    """Build an aggregate for the number of tiles needed by the members matching `condition`."""
    by_sets = count_if(condition) / comparison.tile_sets
    by_shingles = F.sum(when(condition, col("n_shingles"))) / comparison.tile_shingles
    return least(ceil(greatest(by_sets, by_shingles)), count_if(condition)).cast("int")


def _assign_tiles(
    members: DataFrame, comparison: ComparisonConfig
) -> tuple[DataFrame, DataFrame]:
    """Tile large groups, returning one row per member and tile to compare, and intra-core links."""
    members = materialize(mark_core(members, comparison))
    in_core = col("in_core")
    layouts = members.groupBy("group").agg(
        _count_tiles(~in_core, comparison).alias("fringe_tiles"),
        _count_tiles(in_core, comparison).alias("core_tiles"),
        F.sum(when(in_core, col("n_docs"))).alias("core_docs"),
        F.min(when(in_core, col("id"))).alias("core_leader"),
    )
    with_layout = join_lookup(members, materialize(layouts), "group")
    id_hash = xxhash64("id")
    n_fringe = col("fringe_tiles")
    tile = when(in_core, n_fringe + pmod(id_hash, "core_tiles")).otherwise(
        pmod(id_hash, n_fringe)
    )
    n_paired_tiles = when(in_core, n_fringe).otherwise(n_fringe + col("core_tiles"))
    assignments = with_layout.filter(n_fringe > 0).select(
        *members.drop("in_core").columns,
        tile.cast("int").alias("tile"),
        explode(sequence(lit(0), n_paired_tiles - 1)).alias("other_tile"),
    )
    return assignments, with_layout.filter(in_core).selectExpr(
        "id", "core_docs - n_docs AS n_linked", "core_leader AS leader"
    )


def mark_core(members: DataFrame, comparison: ComparisonConfig) -> DataFrame:
    """Add `in_core`, which flags sets that are close enough to their group's centroid.

    Two sets are similar if their symmetric difference is at most `(1 - t) / (1 + t)` of their
    combined size, so any two sets that each differ from the centroid by at most that fraction of
    their own size are similar. This holds for any choice of centroid. Here it consists of the
    shingles present in a majority of the sets in one tile.
    """
    shingle_words, (numerator, denominator) = comparison.shingle_words, comparison.ratio

    @arrow_udf("array<bigint>")
    def compute_centroids(tiles: pa.Array) -> pa.Array:
        def find_majority_shingles(texts: pa.Array) -> np.ndarray:
            shingles, counts = np.unique_counts(
                np.concatenate(shingle_sets(texts, shingle_words))
            )
            return shingles[2 * counts > len(texts)]

        return pa.array(
            [find_majority_shingles(tile.values) for tile in tiles],
            pa.list_(pa.int64()),
        )

    @arrow_udf("boolean")
    def is_near_centroid(texts: pa.Array, centroids: pa.Array) -> pa.Array:
        flags = []
        for chunk in hashing.chunk_text_batches(
            [pa.record_batch([texts, centroids], ["text", "centre"])]
        ):
            for shingles, centroid in zip(
                shingle_sets(chunk["text"], shingle_words), chunk["centre"]
            ):
                sym_diff = np.setxor1d(
                    shingles, centroid.values.to_numpy(), assume_unique=True
                )
                flags.append(
                    len(sym_diff) * (denominator + numerator)
                    <= len(shingles) * (denominator - numerator)
                )
        return pa.array(flags, pa.bool_())

    first_tile = members.filter(pmod(xxhash64("id"), "n_tiles") == 0)
    centroids = first_tile.groupBy("group").agg(
        compute_centroids(collect_list("text")).alias("centre")
    )
    joined = join_lookup(members, materialize(centroids), "group", "left")
    in_core = is_near_centroid("text", coalesce("centre", array()))
    return joined.select(
        "group", "id", "n_docs", "n_shingles", "text", in_core.alias("in_core")
    )


def _compare_tiles(assignments: DataFrame, comparison: ComparisonConfig) -> DataFrame:
    """Compute each member's `n_linked` and `leader` for every (`tile`, `other_tile`) pair."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _compare_members(members.values, comparison)
                for members in batch["members"]
            ]
            columns = [np.concatenate(column) for column in zip(*results)]
            yield pa.record_batch(columns, names=["id", "n_linked", "leader"])

    pair_key = [least("tile", "other_tile"), greatest("tile", "other_tile")]
    is_cross_tile = (col("tile") != col("other_tile")).alias("is_across")
    member = struct("id", "n_docs", "text", "tile", is_cross_tile)
    tile_pairs = assignments.groupBy("group", *pair_key).agg(
        collect_list(member).alias("members")
    )
    return tile_pairs.select("members").mapInArrow(
        compare_batches, "id bigint, n_linked bigint, leader bigint"
    )


def _compare_members(
    members: pa.StructArray, comparison: ComparisonConfig
) -> tuple[np.ndarray, ...]:
    members = members.sort(by="id")
    ids, n_docs, tiles = (
        members.field(name).to_numpy() for name in ("id", "n_docs", "tile")
    )
    sets = shingle_sets(members.field("text"), comparison.shingle_words)
    is_cross_tile = members.field("is_across")[0].as_py()
    left = np.flatnonzero(tiles == tiles[0])
    right = np.flatnonzero(tiles != tiles[0]) if is_cross_tile else left
    sizes, (numerator, denominator) = (
        np.array([len(shingles) for shingles in sets]),
        comparison.ratio,
    )
    intersections = _count_intersections(sets, left, right)
    is_similar = intersections * (denominator + numerator) >= numerator * (
        sizes[left, None] + sizes[right]
    )
    is_similar &= left[:, None] != right
    n_linked = np.zeros(len(ids), np.int64)
    n_linked[left], n_linked[right] = (
        is_similar @ n_docs[right],
        n_docs[left] @ is_similar,
    )
    rows, columns = np.nonzero(is_similar)
    return (
        ids,
        n_linked,
        ids[union_groups(np.arange(len(ids)), left[rows], right[columns])],
    )


def _count_intersections(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between left and right sets by matrix multiplication.

    Counts are only valid for pairs of different sets, not for a set paired with itself.
    """
    rows = hashing.offsets_to_row_indices(
        hashing.lengths_to_offsets([len(shingles) for shingles in sets])
    )
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_run_start = np.concatenate(([True], np.diff(shingles[order]) != 0, [True]))
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    rows = rows[order[is_shared]]
    columns = np.cumsum(is_run_start[:-1][is_shared]) - 1
    counts = np.zeros((len(left), len(right)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    for first_column in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, n_columns - first_column)
        start, end = np.searchsorted(columns, [first_column, first_column + width])
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[rows[start:end], columns[start:end] - first_column] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts
