"""Ranking and running aggregates that scale to groups of any size.

A window function processes each group in a single task. These helpers instead range-partition rows
into ordered blocks of roughly equal size. Each block is processed independently, and the window
across blocks reads only one summary row per group and block.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from edgewright.runtime.scratch import materialize

BLOCK = "_block"
_POSITION = "_position"

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1

Order = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows, with their 1-based rank in `place`.

    Each task emits at most `k` rows, which Spark merges into one sorted partition.
    """
    rank = (monotonically_increasing_id() + 1).cast("int")
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def top_per_group(
    df: DataFrame, group_by: str | list[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so even a large group shuffles at most
    `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition by `order_by` and add the partition id as BLOCK.

    The result is materialized so that retries cannot change the partition boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK, spark_partition_id())
    )


def _with_block_positions(df: DataFrame, order_by: Order) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return materialize(
        sorted_df.withColumns({BLOCK: spark_partition_id(), _POSITION: position})
    )


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive global row numbers, collecting only one count per block to the driver."""
    indexed = _with_block_positions(df, order_by)
    block_sizes = dict(indexed.groupBy(BLOCK).count().collect())
    block_ids = range(max(block_sizes, default=0))
    offsets = accumulate(
        (block_sizes.get(block_id, 0) for block_id in block_ids), initial=start
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    row_number = expr(f"array({offsets_sql})[{BLOCK}] + {_POSITION}")
    return indexed.withColumn(output_col, row_number).drop(BLOCK, _POSITION)


def number_rows_per_group(
    df: DataFrame, group_by: str, order_by: Order, output_col: str
) -> DataFrame:
    """Assign 1-based row numbers within each non-null group, like `row_number`."""
    indexed = _with_block_positions(df, [group_by, *order_by])
    block_stats = indexed.groupBy(group_by, BLOCK).agg(
        count("*").alias("size"), F.max(_POSITION).alias("last")
    )
    running_count = F.sum("size").over(Window.partitionBy(group_by).orderBy(BLOCK))
    offsets = block_stats.select(
        group_by, BLOCK, (running_count - col("last")).alias("_shift")
    )
    row_number = col(_POSITION) + col("_shift")
    # Materialized offsets have a known size, so Spark can broadcast them if they are small enough
    # and avoid shuffling the rows again.
    with_offsets = indexed.join(materialize(offsets), [group_by, BLOCK])
    return with_offsets.select(*df.columns, row_number.alias(output_col))


class RunningAggregate(NamedTuple):
    """An aggregate over the rows before or after the current row, for `with_running_aggregates`."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Sum the value over preceding rows; 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b), asc
    )


def count_before(condition: Column) -> RunningAggregate:
    """Count the preceding rows that satisfy the condition."""
    return sum_before(condition.cast("bigint"))


def max_before(value: Column) -> RunningAggregate:
    """Compute the maximum over preceding rows; null if there are none."""
    return RunningAggregate(value, F.max, greatest, asc)


def min_after(value: Column) -> RunningAggregate:
    """Compute the minimum over following rows; null if there are none."""
    return RunningAggregate(value, F.min, least, desc)


def with_running_aggregates(
    partitioned_df: DataFrame,
    group_by: str,
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns within each non-null group.

    `partitioned_df` must come from `range_partition(df, [group_by, *order_by])`, optionally
    followed by a filter.
    """

    def apply_window(
        spec: RunningAggregate,
        value: Column,
        partition_cols: list[str],
        sort_cols: Sequence[str],
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(spec.direction, sort_cols)
        )
        return spec.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    block_key = [group_by, BLOCK]
    block_totals = partitioned_df.groupBy(*block_key).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    cumulative_totals = block_totals.withColumns(
        {
            name: apply_window(spec, col(name), [group_by], [BLOCK])
            for name, spec in aggregates.items()
        }
    )
    return partitioned_df.join(cumulative_totals, block_key).withColumns(
        {
            name: spec.combine(
                col(name), apply_window(spec, spec.value, block_key, order_by)
            )
            for name, spec in aggregates.items()
        }
    )
