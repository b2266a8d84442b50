"""Exact Jaccard set similarity join that avoids comparing all pairs.

With items sorted by ascending frequency, two similar sets must share an item in their prefixes
(the prefix filter of Xiao, Wang, Lin and Yu, 2008). Hubs sort last, so they generate very few
candidate pairs but still count towards the overlap when a candidate is verified.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from edgewright.runtime.ordering import number_rows_per_group
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_endpoints, join_expanding, join_lookup

# Maximum items per array. Larger sets keep one row per item and go through the same filters.
MAX_ARRAY_ITEMS = 20_000


def similar_sets(
    members: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    min_shared: int = 1,
    max_listed: int = MAX_ARRAY_ITEMS,
) -> DataFrame:
    """Return all pairs `id_a < id_b` whose `jaccard` is at least `threshold`, with `n_shared`.

    `members` has one distinct `id`, `item` row for each item of each set.
    """
    members = materialize(members)
    counts = members.groupBy("id").agg(count("*").alias("size"))
    sizes = materialize(counts.filter(col("size") >= max(min_size, min_shared)))
    frequencies = members.groupBy("item").agg(count("*").alias("frequency"))
    member_stats = join_lookup(join_lookup(members, sizes, "id"), frequencies, "item")
    fits_in_array = col("size") <= max_listed
    sorted_items = sort_array(collect_list(struct("frequency", "item")))["item"]
    item_arrays = materialize(
        member_stats.filter(fits_in_array)
        .groupBy("id")
        .agg(sorted_items.alias("items"))
    )
    item_positions = item_arrays.selectExpr(
        "id", "size(items) AS size", "posexplode(items) AS (position, item)"
    )
    if has_large_sets := not sizes.filter(~fits_in_array).isEmpty():
        ranked = number_rows_per_group(
            member_stats.filter(~fits_in_array), "id", ["frequency", "item"], "rank"
        )
        item_positions = item_positions.union(
            ranked.selectExpr("id", "size", "rank - 1", "item")
        )

    candidates = materialize(
        _generate_candidate_pairs(item_positions, threshold, min_shared)
    )
    overlaps = _count_overlaps_by_array(candidates, item_arrays)
    if has_large_sets:
        large_candidates = candidates.filter(col("dst_size") > max_listed)
        overlaps = overlaps.unionByName(
            _count_overlaps_by_join(large_candidates, members)
        )

    n_shared = col("n_shared")
    union_size = col("src_size") + col("dst_size") - n_shared
    return overlaps.filter(
        n_shared >= _min_overlap(union_size, threshold, min_shared)
    ).select(
        least("src", "dst").alias("id_a"),
        greatest("src", "dst").alias("id_b"),
        n_shared,
        (n_shared / union_size).alias("jaccard"),
    )


def _min_overlap(size: Column, ratio: Fraction, min_shared: int) -> Column:
    """Return the required overlap, `max(ceil(size * ratio), min_shared)`."""
    return greatest(ceil(size * ratio.numerator / ratio.denominator), lit(min_shared))


def _generate_candidate_pairs(
    item_positions: DataFrame, threshold: Fraction, min_shared: int
) -> DataFrame:
    """Return the pairs that pass the size and prefix filters, with the smaller set as `src`."""

    def select_prefixes(side: str, ratio: Fraction) -> DataFrame:
        """Select a prefix of each set that intersects any subset holding `ratio` of its items."""
        n_remaining = col("size") - col("position")
        prefix_items = item_positions.filter(
            n_remaining >= _min_overlap(col("size"), ratio, min_shared)
        )
        return prefix_items.select("id", "size", n_remaining, "item").toDF(
            side, f"{side}_size", f"{side}_rest", "item"
        )

    # The overlap of two similar sets is at least this fraction of the sum of their sizes.
    overlap_ratio = threshold / (1 + threshold)
    src_prefixes = select_prefixes("src", 2 * overlap_ratio)
    dst_prefixes = select_prefixes("dst", threshold)
    required_overlap = _min_overlap(
        col("src_size") + col("dst_size"), overlap_ratio, min_shared
    )
    candidates = join_expanding(dst_prefixes, src_prefixes, "item").filter(
        (least("src_rest", "dst_rest") >= required_overlap)
        & (array("src_size", "src") < array("dst_size", "dst"))
    )
    return candidates.select("src", "dst", "src_size", "dst_size").distinct()


def _count_overlaps_by_array(
    candidates: DataFrame, item_arrays: DataFrame
) -> DataFrame:
    n_shared = F.size(array_intersect("src_items", "dst_items")).cast("bigint")
    return join_endpoints(candidates, item_arrays).select(
        *candidates.columns, n_shared.alias("n_shared")
    )


def _count_overlaps_by_join(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Count shared items by semi-joining the smaller set's items against the larger set."""
    src_items = materialize(
        join_expanding(candidates, members.toDF("src", "item"), "src")
    )
    shared_items = join_lookup(
        src_items, members.toDF("dst", "item"), ["dst", "item"], "semi"
    )
    return shared_items.groupBy(*candidates.columns).agg(count("*").alias("n_shared"))
