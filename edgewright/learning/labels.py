"""Predict a node's label from its relations and the labels of its neighbours."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    explode,
    lit,
    log1p,
    when,
)

from edgewright.learning.features import (
    CHANCE_DIGITS,
    count_vectors,
    is_held_out,
    number_values,
    occurrences,
    stated_labels,
)
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_lookup


def predict_labels(relations: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the `label` (if known), `predicted_label` and `confidence` of each endpoint node.

    Labels that are `held_out` are excluded from both the features and the training set.
    """
    labels = materialize(stated_labels(entities))
    training_labels = labels.filter(~is_held_out("id")).toDF("other", "other_label")
    endpoints = join_lookup(occurrences(relations), training_labels, "other", "left")
    neighbour = when(col("id") != col("other"), concat("side", lit(">"), "other_label"))
    token_array = array(concat("side", lit(":"), "rel_type"), neighbour)
    tokens = endpoints.select("id", explode(token_array).alias("token"))
    vectors = count_vectors(tokens, lambda count, total: log1p(count))
    held_out = col("label").isNotNull() & is_held_out("id")
    nodes = materialize(
        vectors.join(labels, "id", "left").withColumn("held_out", held_out)
    )
    return _classify(nodes).select(
        "id", "label", "held_out", "predicted_label", "confidence"
    )


def _classify(nodes: DataFrame) -> DataFrame:
    training = nodes.filter(~col("held_out"))
    classes = number_values(training, "label", "class")
    if len(first_two := classes.take(2)) < 2:
        constant_label = lit(first_two[0].label if first_two else None).cast("string")
        confidence = when(constant_label.isNotNull(), 1.0)
        return nodes.withColumns(
            {"predicted_label": constant_label, "confidence": confidence}
        )
    estimator = LogisticRegression(
        labelCol="class", family="multinomial", regParam=0.01, tol=1e-4
    )
    model = estimator.fit(join_lookup(training, classes, "label"))
    predicted = model.transform(nodes).select(
        *nodes.drop("features").columns,
        col("prediction").cast("bigint").alias("class"),
        F.round(array_max(vector_to_array("probability")), CHANCE_DIGITS).alias(
            "confidence"
        ),
    )
    return join_lookup(
        materialize(predicted), classes.toDF("predicted_label", "class"), "class"
    )
