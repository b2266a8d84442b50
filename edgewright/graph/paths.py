"""Multi-source shortest paths to all reachable nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from edgewright.graph.links import symmetrize, directed_relations, is_self_loop
from edgewright.graph.spreading import propagate_minimum
from edgewright.operators.evidence import count_evidence
from edgewright.runtime.scratch import materialize


def find_nearest_origin(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest `origin` and its distance in `hops` for each reachable `id`.

    The origins themselves are included. Ties are broken by the smallest origin id.
    """
    arcs = symmetrize(materialize(links)).withColumn("length", lit(1.0))
    initial_values = origins.selectExpr(
        "id", "struct(0D AS hops, id AS origin) AS value"
    )
    candidate_value = expr("struct(value.hops + length AS hops, value.origin)")
    nearest = propagate_minimum(arcs, initial_values, candidate_value)
    return nearest.selectExpr("id", "int(value.hops) AS hops", "value.origin")


def evidence_weighted_arcs(relations: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return the arcs that have evidence, with `length` set to 1 / their evidence row count."""
    with_evidence = (
        directed_relations(relations)
        .filter(~is_self_loop())
        .join(count_evidence(evidence), "id")
    )
    return with_evidence.groupBy("src", "dst").agg(
        (1 / F.sum("n_evidence")).alias("length")
    )


def weighted_shortest_paths(arcs: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum total `length` as `cost`, and the `previous_id`, for each reachable `id`.

    Lengths must be positive. Following `previous_id` leads back to an origin, where it is null.
    """
    initial_values = origins.selectExpr(
        "id", "struct(0D AS cost, bigint(NULL) AS previous_id) AS value"
    )
    candidate_value = expr("struct(value.cost + length AS cost, via AS previous_id)")
    return propagate_minimum(materialize(arcs), initial_values, candidate_value).select(
        "id", "value.*"
    )
