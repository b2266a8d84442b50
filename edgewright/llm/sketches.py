"""Mergeable quantile sketches as DataFrames (DDSketch: Masson, Rim and Lee, 2019).

A sketch is a histogram with geometrically growing bucket widths, so it has at most a few thousand
rows regardless of input size. Sketches are merged by summing bucket counts. Merging is lossless and
order-independent, so results are deterministic and sketches from separate crawls can be combined.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.005

# Values up to approximately this threshold are treated as zero.
ZERO_THRESHOLD = 1e-6

_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.ceil(math.log(ZERO_THRESHOLD, _GROWTH))


def build_sketches(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of a non-negative column per group, as rows of `by`, `bucket` and `n`."""
    bucket = ceil(log(_GROWTH, greatest(value_col, lit(ZERO_THRESHOLD))))
    non_null = df.filter(col(value_col).isNotNull())
    return non_null.groupBy(*by, bucket.alias("bucket")).agg(count("*").alias("n"))


def merge(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches grouped by the `by` columns, summing their bucket counts."""
    return sketches.groupBy(*by, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each group's count `n` and the named quantiles, accurate to within RELATIVE_ERROR."""
    window = Window.partitionBy(*by)
    bucket_value = 2 * F.pow(lit(_GROWTH), "bucket") / (_GROWTH + 1)
    buckets = sketches.select(
        *by,
        "n",
        when(col("bucket") > _ZERO_BUCKET, bucket_value).otherwise(0.0).alias("value"),
        (F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)).alias(
            "reached"
        ),
    )
    quantile_aggs = [
        F.min(when(col("reached") >= quantile, col("value"))).alias(name)
        for name, quantile in quantiles.items()
    ]
    return buckets.groupBy(*by).agg(F.sum("n").alias("n"), *quantile_aggs)
