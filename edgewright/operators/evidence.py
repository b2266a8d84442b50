"""Aggregate evidence per relation.

Evidence is always aggregated before it is joined to the relations. With map-side partial
aggregation, even a relation cited a billion times shuffles only one row per task, and the
subsequent join is one-to-one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from edgewright.functions.relations import NEGATIVE, POSITIVE
from edgewright.functions.text import distinct_string_agg, fold
from edgewright.runtime.jobs import JobError
from edgewright.runtime.skew import prefilter_by_keys
from edgewright.schemas import PROPERTIES


def roll_up(evidence: DataFrame, properties: Sequence[str] = PROPERTIES) -> DataFrame:
    """Group evidence by relation `id`, concatenating the distinct values of each property."""
    valid_evidence = evidence.filter(col("id").isNotNull())
    if not properties:
        return valid_evidence.select("id").distinct()
    return valid_evidence.groupBy("id").agg(*map(distinct_string_agg, properties))


def get_evidence_properties(
    relations: DataFrame, evidence: DataFrame, properties: Sequence[str] = PROPERTIES
) -> list[str]:
    """Return the properties found in `evidence`. Each property must be in exactly one input."""
    for name in properties:
        if name in relations.columns and name in evidence.columns:
            raise JobError(
                f"The property {name} is on both the relations and the evidence"
            )
        if name not in relations.columns and name not in evidence.columns:
            raise JobError(
                f"The property {name} is on neither the relations nor the evidence"
            )
    return [name for name in properties if name in evidence.columns]


def join_evidence(
    relations: DataFrame, evidence: DataFrame, properties: Sequence[str] = PROPERTIES
) -> DataFrame:
    """Inner-join relations to their aggregated evidence, keeping properties from both inputs."""
    evidence_properties = get_evidence_properties(relations, evidence, properties)
    return relations.join(
        roll_up(
            prefilter_by_keys(evidence, relations.select("id")), evidence_properties
        ),
        "id",
    )


def count_evidence(evidence: DataFrame) -> DataFrame:
    """Count the evidence rows per cited relation `id` as `n_evidence`."""
    valid_evidence = evidence.filter(col("id").isNotNull())
    return valid_evidence.groupBy("id").agg(count("*").alias("n_evidence"))


def count_effects(evidence: DataFrame) -> DataFrame:
    """Compute `n_positive` and `n_negative` for each relation `id` with either effect."""
    signs = evidence.select("id", fold("effect").alias("sign"))
    return (
        signs.filter(col("id").isNotNull() & col("sign").isin(POSITIVE, NEGATIVE))
        .groupBy("id")
        .agg(
            count_if(col("sign") == POSITIVE).alias("n_positive"),
            count_if(col("sign") == NEGATIVE).alias("n_negative"),
        )
    )
