"""Evidence audits: spelling variants, property cardinality and conflicting effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    lower,
    min_by,
    struct,
    when,
    xxhash64,
)

from edgewright.functions.relations import NEGATIVE, POSITIVE, relation_type
from edgewright.functions.text import stated_value
from edgewright.graph.links import directed_relations
from edgewright.operators.evidence import count_effects
from edgewright.runtime.skew import join_lookup
from edgewright.schemas import PROPERTIES

# A HyperLogLog sketch with 2^14 buckets has a standard error of about 0.8 percent.
SKETCH_BITS = 14


def find_spelling_variants(evidence: DataFrame) -> DataFrame:
    """Find terms with multiple whitespace or case variants, and their most frequent spelling.

    Values are counted first, so each distinct spelling is trimmed and lowercased only once.
    """
    unpivoted = evidence.unpivot([], list(PROPERTIES), "property", "spelling")
    spellings = (
        unpivoted.filter(col("spelling").isNotNull())
        .groupBy("property", "spelling")
        .count()
    )
    terms = spellings.groupBy(
        "property", lower(stated_value("spelling")).alias("term")
    ).agg(
        count(stated_value("spelling")).alias("n_spellings"),
        F.sum("count").alias("n_cells"),
        min_by("spelling", struct(-col("count"), "spelling")).alias("commonest"),
    )
    return terms.filter(col("n_spellings") >= 2)


def find_conflicting_effects(relations: DataFrame, evidence: DataFrame) -> DataFrame:
    """Find directed node pairs with both positive and negative evidence, and the majority sign."""
    pairs = (
        directed_relations(relations)
        .join(count_effects(evidence), "id")
        .groupBy("src", "dst")
        .agg(
            F.sum("n_positive").alias("n_positive"),
            F.sum("n_negative").alias("n_negative"),
            count("*").alias("n_relations"),
        )
    )
    n_positive = col("n_positive")
    n_negative = col("n_negative")
    majority = when(n_positive > n_negative, POSITIVE).when(
        n_positive < n_negative, NEGATIVE
    )
    conflicts = pairs.filter((n_positive > 0) & (n_negative > 0))
    return conflicts.withColumn("majority", majority.otherwise("tie"))


def estimate_distinct_values_per_type(
    relations: DataFrame, evidence: DataFrame
) -> DataFrame:
    """Return the non-null and approximate distinct counts per relation type and property."""

    def summarize(column: str) -> Column:
        # Hash first, since the sketch would skip empty strings, which count as a value here.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return struct(
            lit(column).alias("property"),
            count(column).alias("n_filled"),
            hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_BITS)).alias(
                "approx_distinct"
            ),
        )

    relation_types = relations.select("id", relation_type().alias("rel_type"))
    joined = join_lookup(evidence, relation_types, "id")
    summaries = joined.groupBy("rel_type").agg(
        array(*map(summarize, PROPERTIES)).alias("summaries")
    )
    return summaries.select("rel_type", inline("summaries"))
