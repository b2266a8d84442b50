"""Data quality checks on the source relations: build outcomes and count reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    when,
    xxhash64,
    zeroifnull,
)

from edgewright.functions.relations import (
    array_endpoint,
    attribute_type,
    endpoints,
    is_attribute,
    is_directed,
    is_undirected,
    relation_type,
)
from edgewright.operators.evidence import count_evidence, join_evidence
from edgewright.runtime.ordering import top_per_group
from edgewright.schemas import PROPERTIES

# Maximum rank error of percentile_approx, as a fraction of the row count.
QUANTILE_RANK_ERROR = 1e-4


def _has_short_key() -> Column:
    first = array_endpoint("inoutkey", 1)
    second = array_endpoint("inoutkey", 2)
    return is_undirected() & (first.isNull() | second.isNull())


def classify_relation_outcomes(relations: DataFrame, evidence: DataFrame) -> DataFrame:
    """Classify each relation by the kind of edge it produces or the reason it is dropped.

    `fate` is the outcome for the evidence-backed edge, `attribute_fate` for the attribute edge.
    """
    outcome = (
        when(~is_directed() & ~is_undirected(), "one_endpoint")
        .when(col("n_evidence").isNull(), "no_evidence")
        .when(is_directed(), "directed")
        .when(_has_short_key(), "short_key")
        .otherwise("undirected")
    )
    attribute_outcome = (
        when(~is_attribute(), "not_attribute")
        .when(~is_directed(), "no_endpoint")
        .when(attribute_type().isNull(), "no_type")
        .otherwise("attribute")
    )
    return relations.join(count_evidence(evidence), "id", "left").select(
        col("id").alias("rel_id"),
        outcome.alias("fate"),
        attribute_outcome.alias("attribute_fate"),
    )


def find_short_key_relations(relations: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return undirected relations with evidence but a missing endpoint, tagged with a `reason`."""
    with_evidence = join_evidence(
        relations.filter(_has_short_key()), evidence, properties=()
    )
    return with_evidence.withColumn("reason", lit("short_key"))


def reconcile_counts(relations: DataFrame, evidence: DataFrame) -> DataFrame:
    """Compare each relation's `num_refs` to its actual evidence count and flag orphan evidence."""
    duplicate_counts = (
        evidence.filter(col("id").isNotNull()).groupBy("id", *PROPERTIES).count()
    )
    actual = duplicate_counts.groupBy("id").agg(
        F.sum("count").alias("n_evidence"), count("*").alias("n_distinct")
    )
    expected = relations.select("id", "num_refs", lit(True).alias("known"))
    status = (
        when(col("known").isNull(), "orphan")
        .when(col("num_refs").isNull(), "unstated")
        .when(col("num_refs") < col("n_evidence"), "too_low")
        .when(col("num_refs") > col("n_evidence"), "too_high")
        .otherwise("match")
    )
    joined = expected.join(actual, "id", "full").fillna(0, ["n_evidence", "n_distinct"])
    return joined.select(
        col("id").alias("rel_id"),
        "num_refs",
        "n_evidence",
        "n_distinct",
        status.alias("status"),
    )


def explode_participant_pairs(relations: DataFrame) -> DataFrame:
    """Explode each relation's key arrays into node pairs; the build keeps only the `is_first` pair.

    Pairs are generated from each row's own arrays, so no join or shuffle is needed.
    """
    directed = col("directed")
    first_src, first_dst = endpoints()

    def explode_keys(key_col: str) -> Column:
        keys = when(directed, col(key_col)).otherwise(col("inoutkey"))
        return explode(array_distinct(keys))

    def matches_pair(src: Column, dst: Column) -> Column:
        return col("src").eqNullSafe(src) & col("dst").eqNullSafe(dst)

    pairs = (
        relations.withColumn("directed", ~is_undirected())
        .withColumn("src", explode_keys("inkey"))
        .withColumn("dst", explode_keys("outkey"))
        .dropna(subset=["src", "dst"])
        .filter(directed | (col("src") < col("dst")))
    )
    is_first = matches_pair(first_src, first_dst) | (
        ~directed & matches_pair(first_dst, first_src)
    )
    return pairs.select(
        col("id").alias("rel_id"), "src", "dst", "directed", is_first.alias("is_first")
    )


def evidence_quantiles(relations: DataFrame, evidence: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the evidence count per relation, by relation type."""
    evidence_counts = relations.join(count_evidence(evidence), "id", "left").select(
        relation_type().alias("rel_type"), zeroifnull("n_evidence").alias("size")
    )
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "size", list(levels.values()), int(1 / QUANTILE_RANK_ERROR)
    )
    return evidence_counts.groupBy("rel_type").agg(
        count("*").alias("n_relations"),
        *[quantiles[index].alias(name) for index, name in enumerate(levels)],
        F.max("size").alias("max_size"),
    )


def sample_per_type(
    relations: DataFrame, evidence: DataFrame, k: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `k` relations of each type from those that have evidence.

    Relations are ordered by a seeded hash of their id, so the sample is deterministic per seed.
    """
    population = relations.join(count_evidence(evidence), "id").select(
        col("id").alias("rel_id"), relation_type().alias("rel_type"), "n_evidence"
    )
    type_counts = population.groupBy("rel_type").agg(count("*").alias("n_population"))
    sample = top_per_group(
        population, "rel_type", [xxhash64(lit(seed), "rel_id"), "rel_id"], k
    )
    return sample.join(type_counts, "rel_type").select(
        *population.columns, "n_population"
    )
