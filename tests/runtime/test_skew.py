import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from edgewright.runtime.skew import (
    find_hot_keys,
    join_endpoints,
    join_expanding,
    join_lookup,
    prefilter_by_keys,
)
from tests.support import to_multiset, make_pairs_df, get_physical_plan, table


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, as_at_scale, how):
    keys = [7] * 40 + [8] * 40 + [None] * 40 + list(range(20, 40))
    df = table(spark, "key bigint, copy int", [(key, 0) for key in keys]).repartition(5)
    lookup_df = table(
        spark, "key bigint, name string", [(7, "a"), (7, "b"), (21, "c"), (None, "d")]
    )
    salted_df = join_lookup(df, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(df.join(lookup_df, "key", how))


@pytest.fixture
def skewed(spark, configure):
    """Return 600,000 distinct rows in eight partitions, a third of them with id 0."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(600_000, numPartitions=8).select(key, "id").toDF("id", "other")


def count_hot_key_rows_per_task(df):
    joined_df = join_lookup(df, df.sparkSession.range(600_000).distinct(), "id")
    task_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("id") == 0)
    )
    counts = [count for _, count in task_counts_df.collect()]
    assert sum(counts) == 200_000
    return counts


def test_hot_key_is_detected_and_split_across_tasks(skewed):
    assert max(count_hot_key_rows_per_task(skewed)) < 200_000 / 2


def test_duplicate_rows_are_salted_by_input_partition(skewed):
    counts = count_hot_key_rows_per_task(skewed.drop("other"))
    assert len(counts) == 4
    assert all(count > 0 and count % 25_000 == 0 for count in counts)


def test_expanding_join_preserves_parallelism(spark):
    df = spark.range(400).select((col("id") % 40).alias("key"), "id")
    joined_df = join_expanding(df, df.toDF("key", "other"), "key")
    assert joined_df.count() == 4000
    assert joined_df.select(spark_partition_id()).distinct().count() == 4


def test_high_fanout_key_is_split_by_output_row_count(spark, configure):
    configure("spark.sql.shuffle.partitions", "8")
    df = spark.range(6000).selectExpr("IF(id < 5000, 0, id) AS key", "id")
    joined_df = join_expanding(df, df.toDF("key", "other"), "key")
    task_counts = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(task_counts) == 5000 * 5000 + 1000
    assert max(task_counts) <= 2 * sum(task_counts) / 8


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark, configure):
    assert prefilter_by_keys(spark.range(10), spark.range(3)).count() == 3
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert prefilter_by_keys(spark.range(10), spark.range(3)).count() == 10


def test_uniform_distribution_has_no_hot_keys(spark):
    assert find_hot_keys(spark.range(600_000), ["id"]) == {}


def test_join_endpoints_looks_up_src_and_dst(spark, as_at_scale):
    edges_df = make_pairs_df(spark, [(1, n) for n in range(15)])
    nodes_df = table(spark, "id bigint, label string", [(1, "hub"), (2, "two")])
    joined_df = join_endpoints(edges_df, nodes_df).select(
        "src", "dst", "src_label", "dst_label"
    )
    assert to_multiset(joined_df) == to_multiset(
        [(1, 1, "hub", "hub"), (1, 2, "hub", "two")]
    )


def test_join_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        join_lookup(spark.range(1), spark.range(1), "id", "full")
