"""Helpers for node group assignments, represented as one `label` per `id`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_lookup


def flatten_levels(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each `id` to its top-level label. The labels of each level are the ids of the next.

    A label with no match in the next level is final.
    """
    resolved = levels[-1]
    for level in reversed(levels[:-1]):
        joined = join_lookup(
            level, resolved.toDF("label", "top_label"), "label", "left"
        )
        resolved = joined.select("id", coalesce("top_label", "label").alias("label"))
    return resolved


def assign_group_ids(labels: DataFrame, name: str) -> DataFrame:
    """Replace `label` with the group's minimum id as `<name>` and its size as `<name>_size`."""
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        F.min("id").alias(name), count("*").alias(f"{name}_size")
    )
    return join_lookup(labels, groups, "label").drop("label")
