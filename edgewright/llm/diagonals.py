"""Group alignment diagonals into bands, one per occurrence of a template in a document.

A match between document position `i` and template position `j` lies on diagonal `i - j`. All
matches of an exact copy share one diagonal. Inserting or deleting a word shifts the remaining
matches to an adjacent diagonal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when


def with_bands(
    df: DataFrame, group_cols: Sequence[str], max_drift: int, alone: Column
) -> DataFrame:
    """Add a `band` column that numbers the runs of neighbouring diagonals within each group.

    Expects one row per `diagonal` in each group. Consecutive diagonals share a band if they are at
    most `max_drift` apart. A diagonal for which `alone` is true always gets its own band.
    """
    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    is_near = col("diagonal") - lag("diagonal").over(window) <= max_drift
    continues_band = is_near & ~alone & ~lag(alone).over(window)
    flagged = df.withColumn("band", when(continues_band, 0).otherwise(1))
    return flagged.withColumn("band", F.sum("band").over(window))
