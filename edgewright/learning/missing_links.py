"""Predict links that are likely to exist but are missing from the graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log

from edgewright.graph.links import symmetrize, compute_degrees, with_self_loops
from edgewright.graph.two_step import top_two_hop_targets
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_lookup

# About one in this many links is held out to evaluate the predictions.
HOLDOUT_MODULUS = 10

# Sum weights as fixed-point integers (millionths) so ties do not depend on summation order.
_WEIGHT_SCALE = 1_000_000


def predict_links(links: DataFrame, k: int = 10) -> DataFrame:
    """Return up to `k` non-adjacent candidates for each linked `id`, ranked by descending `score`.

    The score is the Adamic-Adar index (2003): each common neighbour adds 1 / ln(its degree).
    `links` should come from a materialized table.
    """
    arcs = symmetrize(links)
    degrees = compute_degrees(links)
    weight = (_WEIGHT_SCALE / log("degree")).cast("bigint")
    weights = (
        degrees.filter(col("degree") > 1).select("id", weight).toDF("middle", "weight")
    )
    top_targets = top_two_hop_targets(
        first=arcs.toDF("source", "middle"),
        second=materialize(
            join_lookup(arcs.toDF("middle", "target"), weights, "middle")
        ),
        excluded=with_self_loops(arcs, degrees).toDF("source", "target"),
        k=k,
    )
    scaled = top_targets.withColumn("score", col("score") / _WEIGHT_SCALE)
    return scaled.withColumnsRenamed({"source": "id", "target": "partner_id"})


def backtest_link_predictions(links: DataFrame, k: int = 10) -> DataFrame:
    """Hold out some links, predict from the rest, and flag the recovered links as `is_hidden`."""
    links = materialize(links)
    held_out = symmetrize(links.filter(_is_held_out())).toDF("id", "partner_id")
    predicted = predict_links(links.filter(~_is_held_out()), k)
    flagged = predicted.join(
        held_out.withColumn("is_hidden", lit(True)), held_out.columns, "left"
    )
    return flagged.select(*predicted.columns, "is_hidden").fillna(False, ["is_hidden"])


def _is_held_out() -> Column:
    """Check whether `src + dst` is a multiple of HOLDOUT_MODULUS, avoiding 64-bit overflow."""
    return (
        col("src") % HOLDOUT_MODULUS + col("dst") % HOLDOUT_MODULUS
    ) % HOLDOUT_MODULUS == 0
