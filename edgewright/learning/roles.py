"""Cluster nodes into roles by their distribution of relation types."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from edgewright.learning.features import count_vectors, occurrences
from edgewright.runtime.ordering import top_rows
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_lookup


def node_roles(relations: DataFrame, n_roles: int = 8, seed: int = 0) -> DataFrame:
    """Return the `role` and relation endpoint count (`n_ends`) of each node `id`.

    A node's profile is the fraction of its endpoints per relation type and side. Roles are k-means
    clusters of the profiles. Most nodes have few relations and share a profile with many others,
    so profiles are deduplicated and weighted by count before fitting. If there are no more
    profiles than roles, each profile gets its own role.
    """
    tokens = occurrences(relations).withColumn(
        "token", concat_ws(" ", "side", "rel_type")
    )
    frequencies = count_vectors(tokens, lambda count, total: count / total)
    nodes = materialize(frequencies.withColumnRenamed("total", "n_ends"))
    profiles = materialize(nodes.groupBy("features").count())
    if profiles.count() <= n_roles:
        roles = top_rows(profiles, ["features"], n_roles).withColumn(
            "role", col("place") - 1
        )
        return join_lookup(nodes, roles, "features").select("id", "n_ends", "role")
    # Each initialization step adds a centroid, so one step per role guarantees enough centroids.
    estimator = KMeans(
        k=n_roles, initSteps=n_roles, seed=seed, weightCol="count", predictionCol="role"
    )
    return estimator.fit(profiles).transform(nodes).select("id", "n_ends", "role")
