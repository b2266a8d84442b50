"""Predict whether a directed relation has a positive or negative effect.

Each relation has categorical features: its two nodes, their labels, its type and the mechanisms in
its evidence. Their cardinality grows with the node count, too high for one weight per value. Each
feature is therefore leave-one-out target encoded with a join, and a small logistic regression
learns one weight per feature kind.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    lit,
    log,
    lower,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from edgewright.functions.relations import (
    NEGATIVE,
    POSITIVE,
    is_attribute,
    relation_type,
)
from edgewright.functions.text import stated_value
from edgewright.graph.links import directed_relations
from edgewright.learning.features import CHANCE_DIGITS, is_held_out, stated_labels
from edgewright.operators.evidence import count_effects
from edgewright.runtime.scratch import materialize, collect_metrics
from edgewright.runtime.skew import join_endpoints, join_lookup
from edgewright.sources.tables import Source

# Input columns for each feature kind, excluding mechanisms.
_FEATURE_COLUMNS = {
    "start": ("src",),
    "end": ("dst",),
    "type": ("rel_type",),
    "pattern": ("src_label", "rel_type", "dst_label"),
}
_FEATURE_KINDS = (*_FEATURE_COLUMNS, "mechanism")

# Additive smoothing: this pseudocount per class shrinks the log-odds of rare values towards zero.
_PRIOR_COUNT = 1.0


def predict_effects(source: Source) -> DataFrame:
    """Return `p_positive` and any `known_effect` for each directed, non-attribute relation.

    The effects of `held_out` relations are not used in any prediction.
    """
    target = col("target")
    relations = materialize(_relations_with_targets(source))
    counts = collect_metrics(
        relations, positive=count_if(target == 1), negative=count_if(target == 0)
    )
    if min(counts.values()) == 0:
        base_rate = (counts["positive"] + 1) / (sum(counts.values()) + 2)
        predicted = relations.withColumn("p_positive", lit(base_rate))
    else:
        examples = _target_encode(
            materialize(_extract_features(relations, source.evidence))
        ).join(relations, "id")
        examples = materialize(examples).withColumn(
            "features", array_to_vector("leanings")
        )
        estimator = LogisticRegression(labelCol="target", regParam=0.01, maxIter=15)
        model = estimator.fit(examples.dropna(subset="target"))
        probability = F.round(vector_to_array("probability")[1], CHANCE_DIGITS)
        predicted = model.transform(examples).withColumn("p_positive", probability)
    return predicted.select(
        col("id").alias("rel_id"), "known_effect", "held_out", "p_positive"
    )


def _relations_with_targets(source: Source) -> DataFrame:
    """Return the relations to score. `target` is 1 or 0 for training rows and null otherwise."""
    directed = directed_relations(source.relations.filter(~is_attribute()))
    typed = directed.select("id", "src", "dst", relation_type().alias("rel_type"))
    labelled = join_endpoints(typed, stated_labels(source.entities), "left")
    net_effect = col("n_positive") - col("n_negative")
    known_effect = when(net_effect > 0, POSITIVE).when(net_effect < 0, NEGATIVE)
    return labelled.join(count_effects(source.evidence), "id", "left").select(
        *labelled.columns,
        known_effect.alias("known_effect"),
        (known_effect.isNotNull() & is_held_out("id")).alias("held_out"),
        when(~is_held_out("id"), known_effect == POSITIVE).cast("int").alias("target"),
    )


def _extract_features(relations: DataFrame, evidence: DataFrame) -> DataFrame:
    def hash_feature(kind: str, *values: Column | str) -> Column:
        return struct(lit(kind).alias("kind"), xxhash64(*values).alias("clue"))

    base_features = array(
        *[hash_feature(kind, *columns) for kind, columns in _FEATURE_COLUMNS.items()]
    )
    mechanisms = evidence.select(
        "id", lower(stated_value("mechanism")).alias("mechanism")
    )
    observed = mechanisms.dropna().distinct().join(relations, "id")
    return relations.select("id", "target", inline(base_features)).union(
        observed.select(
            "id", "target", inline(array(hash_feature("mechanism", "mechanism")))
        )
    )


def _target_encode(features: DataFrame) -> DataFrame:
    """Return the mean leave-one-out log-odds of a positive effect per relation and feature kind."""
    positive = zeroifnull("target")
    negative = zeroifnull(1 - col("target"))
    class_counts = features.groupBy("kind", "clue").agg(
        F.sum(positive).alias("n_positive"), F.sum(negative).alias("n_negative")
    )
    log_odds = log(
        (col("n_positive") - positive + _PRIOR_COUNT)
        / (col("n_negative") - negative + _PRIOR_COUNT)
    )
    means = [
        zeroifnull(avg(when(col("kind") == kind, log_odds))) for kind in _FEATURE_KINDS
    ]
    with_counts = join_lookup(features, class_counts, ["kind", "clue"])
    return with_counts.groupBy("id").agg(array(*means).alias("leanings"))
