"""Salted joins for skewed data, where one key, such as a hub node, has a large share of the rows.

Adaptive execution splits a skewed join only if both inputs come directly from a shuffle, which is
not the case when the lookup side is an aggregate. These joins detect and salt hot keys themselves.
Detection affects only partitioning: the result is the same as that of a regular join.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from edgewright.functions.sql_text import identifier
from edgewright.runtime.scratch import materialize
from edgewright.runtime.sizing import (
    estimated_bytes,
    shuffle_partitions,
    will_broadcast,
)

# Approximate row count at which a key is hot. Only the hottest keys are salted, which leaves every
# other key with less than 1 / MAX_HOT_KEYS of the rows.
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 1_000
PROBE_FRACTION = 0.01

# The salt count scales with a key's row count, so replicated lookup rows remain a small fraction
# of the rows joined.
ROWS_PER_SALT = 2_000
MAX_SALTS_PER_PARTITION = 16

# Skip hot-key detection for inputs whose estimated size is below this threshold.
NEGLIGIBLE_BYTES = 2 << 20

# In an expanding join, a key is split if it produces more output rows than this.
PAIRS_PER_CELL = 100_000

SALT = "_salt"

# Maps the hash of each hot key to its number of salts.
HotKeys = Mapping[int, int]


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys:
    """Detect up to MAX_HOT_KEYS hot values of `key` by sampling, and return their salt counts."""
    if estimated_bytes(rows) < NEGLIGIBLE_BYTES:
        return {}
    sample = rows.select(*key).sample(PROBE_FRACTION, seed=0)
    counts = sample.groupBy(xxhash64(*key)).agg(
        (count("*") / PROBE_FRACTION).alias("n_rows")
    )
    hot_keys = counts.filter(col("n_rows") >= HOT_KEY_ROWS).orderBy(desc("n_rows"))
    max_salts = MAX_SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    return {
        key_hash: min(math.ceil(n_rows / ROWS_PER_SALT), max_salts)
        for key_hash, n_rows in hot_keys.take(MAX_HOT_KEYS)
    }


def assign_salt(key: Sequence[str], hot: HotKeys, salt_source: Column) -> Column:
    """Return the salt for the large side of a join: `salt_source` modulo the key's salt count."""
    return pmod(salt_source, _n_salts(key, hot))


def explode_salts(key: Sequence[str], hot: HotKeys) -> Column:
    """Return the salts for the lookup side of a join, replicating each row once per salt."""
    return explode(sequence(lit(0), _n_salts(key, hot) - 1))


def _n_salts(key: Sequence[str], hot: HotKeys) -> Column:
    # A map lookup is a linear scan, so check set membership first to skip it for non-hot keys.
    key_hash = f"xxhash64({', '.join(map(identifier, key))})"
    hashes_sql = ", ".join(f"{hot_hash}L" for hot_hash in hot)
    entries_sql = ", ".join(
        f"{hot_hash}L, {n_salts}" for hot_hash, n_salts in hot.items()
    )
    return expr(f"IF({key_hash} IN ({hashes_sql}), map({entries_sql})[{key_hash}], 1)")


def _deterministic_row_hash(rows: DataFrame) -> Column:
    """Return a hash that varies among rows with the same key and is stable across task retries.

    A random number or row counter is unsafe because row order after a shuffle is nondeterministic.
    The partition id separates even exact duplicates, and string columns are excluded so that they
    can still be pruned.
    """
    int_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    ]
    return F.hash(spark_partition_id(), *int_cols)


def _salt_join_sides(
    rows: DataFrame, lookup: DataFrame, key: list[str], hot: HotKeys
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and the join key, adding a salt column if any key is hot."""
    if not hot:
        return rows, lookup, key
    salted = rows.withColumn(SALT, assign_salt(key, hot, _deterministic_row_hash(rows)))
    return salted, lookup.withColumn(SALT, explode_salts(key, hot)), [*key, SALT]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key.

    `how` is inner, left, semi or anti. A lookup within the broadcast threshold needs no shuffle.
    Otherwise `rows` is sampled for hot keys first, so materialize it if it is expensive to compute,
    or pass `hot` from an earlier `find_hot_keys` call.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"A salted join cannot keep unmatched lookup rows, as {how!r} would"
        )
    key = [on] if isinstance(on, str) else list(on)
    if hot is None:
        hot = {} if will_broadcast(lookup) else find_hot_keys(rows, key)
    rows, lookup, key = _salt_join_sides(rows, lookup, key, hot)
    return rows.join(lookup, key, how).drop(SALT)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys` to reduce a later shuffle, if `keys` can be broadcast.

    Otherwise `rows` is unchanged, so use this only when a later join drops unmatched rows anyway.
    """
    return rows.join(keys, keys.columns, "semi") if will_broadcast(keys) else rows


def join_expanding(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Perform a high-fan-out inner join, whose output is much larger than its inputs.

    Adaptive execution sizes tasks by their input and would coalesce this join into very few tasks,
    so it is explicitly spread across all shuffle partitions. Keys with many output rows are salted
    on a grid: each side is split into buckets, and each bucket is joined to every bucket of the
    other side. Both inputs are read twice, so pass materialized tables.
    """
    key = [on] if isinstance(on, str) else list(on)
    n_partitions = shuffle_partitions(rows.sparkSession)
    grids = materialize(_compute_salt_grids(rows, other, key, n_partitions))
    salt_cols = []
    if not grids.isEmpty():
        salt_cols = ["_across", "_down"]
        rows = _assign_grid_cells(rows, grids, *salt_cols)
        other = _assign_grid_cells(other, grids, *salt_cols[::-1])
    repartitioned = rows.repartition(n_partitions, *key, *salt_cols)
    return repartitioned.join(other.hint("merge"), [*key, *salt_cols]).drop(*salt_cols)


def _compute_salt_grids(
    rows: DataFrame, other: DataFrame, key: list[str], n_partitions: int
) -> DataFrame:
    """Return the keys to split, with salt counts for `rows` (`_across`) and `other` (`_down`)."""
    tagged_keys = rows.select(*key, lit(1.0).alias("_side")).union(
        other.select(*key, lit(0.0))
    )
    n_left = F.sum("_side")
    n_right = F.sum(1 - col("_side"))
    max_cells = lit(MAX_SALTS_PER_PARTITION * n_partitions)
    n_cells = least(n_left * n_right / PAIRS_PER_CELL, max_cells)
    # Square cells minimize row replication.
    left_salts = least(ceil(sqrt(try_divide(n_cells * n_left, n_right))), ceil(n_cells))
    right_salts = ceil(try_divide(n_cells, left_salts))
    grids = tagged_keys.groupBy(*key).agg(
        left_salts.alias("_across"), right_salts.alias("_down")
    )
    return grids.filter("_across * _down > 1")


def _assign_grid_cells(
    rows: DataFrame, grids: DataFrame, salt_col: str, other_salt_col: str
) -> DataFrame:
    with_grid = join_lookup(
        rows, grids, grids.drop(salt_col, other_salt_col).columns, "left"
    )
    salt = pmod(_deterministic_row_hash(rows), coalesce(salt_col, lit(1)))
    other_salts = explode(sequence(lit(0), coalesce(other_salt_col, lit(1)) - 1))
    return with_grid.withColumn(salt_col, salt).withColumn(other_salt_col, other_salts)


def join_endpoints(edges: DataFrame, nodes: DataFrame, how: str = "inner") -> DataFrame:
    """Join `src` and `dst` to `nodes` on `id`, adding each node column `x` as `src_x`, `dst_x`."""
    endpoint_ids = edges.select(explode(array("src", "dst")).alias("id"))
    hot = {} if will_broadcast(nodes) else find_hot_keys(endpoint_ids, ["id"])
    for endpoint in ("src", "dst"):
        col_names = [
            endpoint if name == "id" else f"{endpoint}_{name}" for name in nodes.columns
        ]
        edges = join_lookup(edges, nodes.toDF(*col_names), endpoint, how, hot)
    return edges
