import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, row_number

from edgewright.runtime import ordering
from tests.support import to_multiset, get_physical_plan, table


def ordered_group_window():
    return Window.partitionBy("group").orderBy("position")


@pytest.fixture
def rows(spark, as_at_scale):
    """Return a DataFrame with one group that spans several blocks, between two smaller groups."""
    rng = random.Random(0)
    values = [
        (rng.choice("abbbbbbc"), 7 * n, rng.choice([None, *range(50)]))
        for n in range(300)
    ]
    return table(
        spark, "group string, position bigint, value int", rng.sample(values, 300)
    )


def test_row_numbers_are_consecutive(rows):
    numbered_df = ordering.number_rows(rows, [desc("position")], "number", start=0)
    assert to_multiset(numbered_df.select("position", "number")) == to_multiset(
        (7 * n, 299 - n) for n in range(300)
    )


def test_number_rows_handles_empty_input(rows):
    assert ordering.number_rows(rows.limit(0), ["position"], "number").isEmpty()


def test_row_numbers_per_group_match_window_function(rows):
    numbered_df = ordering.number_rows_per_group(rows, "group", ["position"], "number")
    assert to_multiset(numbered_df) == to_multiset(
        rows.withColumn("number", row_number().over(ordered_group_window()))
    )


def test_running_aggregates_match_window_functions(rows):
    partitioned_df = ordering.range_partition(rows, ["group", "position"])
    assert (
        partitioned_df.filter("group = 'b'").select(ordering.BLOCK).distinct().count()
        > 2
    )
    value = col("value")
    actual_df = ordering.with_running_aggregates(
        partitioned_df,
        "group",
        ["position"],
        n=ordering.count_before(value > 10),
        highest=ordering.max_before(value),
        lowest=ordering.min_after(value),
    )
    preceding_window = ordered_group_window().rowsBetween(Window.unboundedPreceding, -1)
    following_window = ordered_group_window().rowsBetween(1, Window.unboundedFollowing)
    expected_df = rows.select(
        "position",
        count_if(value > 10).over(preceding_window),
        F.max(value).over(preceding_window),
        F.min(value).over(following_window),
    )
    assert to_multiset(
        actual_df.select("position", "n", "highest", "lowest")
    ) == to_multiset(expected_df)


def test_top_rows_are_ranked_across_partitions(rows):
    top_df = ordering.top_rows(rows.repartition(5), [desc("position")], 20).filter(
        "place > 1"
    )
    assert to_multiset(top_df.select("place", "position")) == to_multiset(
        (n, 7 * (300 - n)) for n in range(2, 21)
    )


def test_top_per_group_limits_before_shuffle(rows):
    top_df = ordering.top_per_group(rows, "group", ["position"], 2)
    assert "2, Partial" in get_physical_plan(top_df)
    assert to_multiset(top_df.select("group", "place")) == to_multiset(
        (g, n) for g in "abc" for n in (1, 2)
    )
