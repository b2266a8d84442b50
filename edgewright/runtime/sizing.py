"""Join strategies and partition counts based on the Spark planner's size estimates."""

from pyspark.sql import DataFrame, SparkSession

# Below this compressed input size, task startup overhead exceeds the processing time.
MIN_BYTES_PER_TASK = 1 << 20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate: file size for a stored table, inflated after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def will_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def hint_hash_join(build_side: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting, unless the narrow build side can be broadcast."""
    return build_side if will_broadcast(build_side) else build_side.hint("shuffle_hash")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(*tables: DataFrame, at_least: int) -> int:
    """Estimate a partition count from the table sizes, capped at the session's shuffle partitions.

    Use this where adaptive execution cannot coalesce partitions: cached data and streaming state.
    """
    n_partitions = sum(map(estimated_bytes, tables)) // MIN_BYTES_PER_TASK
    return min(max(n_partitions, at_least), shuffle_partitions(tables[0].sparkSession))
