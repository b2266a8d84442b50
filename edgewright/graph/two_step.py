"""Exact top-k two-hop targets for each source, without enumerating paths through hubs.

A hub with in-degree m and out-degree n lies on m * n paths, far too many to enumerate. Instead,
each source and target gets a *profile*: the set of its adjacent hubs, with no limit on its size.
The hubs' contribution to a pair's score depends only on the two profiles.

Sources with the same profile therefore share one ranking of targets by hub score. A source's only
candidates are the top of that ranking and the targets it reaches through non-hub nodes: any other
target is outranked by at least `k` of the top-ranked ones.

Non-hub paths are shuffled once, by source. Only pairs that can still be in the top `k` are passed
downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from edgewright.operators.tables import union_by_name
from edgewright.runtime.ordering import number_rows_per_group, top_per_group
from edgewright.runtime.scratch import materialize
from edgewright.runtime.sizing import shuffle_partitions
from edgewright.runtime.skew import (
    SALT,
    find_hot_keys,
    join_expanding,
    join_lookup,
    assign_salt,
)

# Profiles pay off once a middle node lies on more than HUB_PATH_THRESHOLD paths. Additional hubs
# are then cheap, so they only need to exceed a fraction of that threshold.
HUB_PATH_THRESHOLD = 2_000_000
SECONDARY_HUB_FRACTION = 0.05


def top_two_hop_targets(
    first: DataFrame,
    second: DataFrame,
    excluded: DataFrame,
    k: int,
    hub_paths: int = HUB_PATH_THRESHOLD,
) -> DataFrame:
    """Return the top `k` `target`s per `source` by `score`, then id, with their rank as `place`.

    `first` has distinct `source`, `middle` rows. `second` has distinct `middle`, `target` rows and
    the middle node's positive integer `weight`. A pair's score is the total weight of its paths.
    `excluded` lists `source`, `target` pairs to omit. All three are read several times, so pass
    materialized tables.
    """
    hubs = materialize(_find_hubs(first, second, hub_paths * SECONDARY_HUB_FRACTION))
    if hubs.filter(col("n_paths") > hub_paths).isEmpty():
        paths = join_expanding(first, second, "middle").select(
            "source", "target", "weight"
        )
        scores = _select_top_candidates(paths, first, excluded, k)
    else:
        scores = _score_pairs_with_hubs(
            first, second, excluded, k, hubs.drop("n_paths")
        )
    top_targets = top_per_group(scores, "source", [desc("score"), "target"], k)
    return top_targets.select("source", "place", "target", "score")


def _select_top_candidates(
    paths: DataFrame, first: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Sum path `weight` into a `score` per pair and keep each source's top `k` non-excluded pairs.

    Extra columns must be functionally dependent on the pair and are added to the ranking's group
    key. Sources that are hot keys in `first` are salted by target, and each salt bucket keeps `k`.
    """
    extra_cols = paths.drop("source", "target", "weight").columns
    rows = union_by_name([paths, excluded.select("source", "target")])
    key = ["source"]
    if hot_keys := find_hot_keys(first, key):
        rows = rows.withColumn(SALT, assign_salt(key, hot_keys, F.hash("target")))
        key = [*key, SALT]
    partitioned = rows.repartition(shuffle_partitions(paths.sparkSession), *key)
    pairs = partitioned.groupBy(*key, "target").agg(
        F.sum("weight").alias("score"),
        F.max(isnull("weight")).alias("is_excluded"),
        *[F.max(name).alias(name) for name in extra_cols],
    )
    allowed = pairs.filter("NOT is_excluded")
    top_pairs = top_per_group(
        allowed, [*key, *extra_cols], [desc("score"), "target"], k
    )
    return top_pairs.select("source", "target", "score", *extra_cols)


def _find_hubs(first: DataFrame, second: DataFrame, min_paths: float) -> DataFrame:
    fan_in = first.groupBy("middle").agg(count("*").cast("double").alias("n_in"))
    fan_out = second.groupBy("middle", "weight").agg(count("*").alias("n_out"))
    counts = fan_in.join(fan_out, "middle").withColumn(
        "n_paths", col("n_in") * col("n_out")
    )
    return counts.filter(col("n_paths") > min_paths).select(
        "middle", "weight", "n_paths"
    )


def _score_pairs_with_hubs(
    first: DataFrame, second: DataFrame, excluded: DataFrame, k: int, hubs: DataFrame
) -> DataFrame:
    """Compute the `score` of each source's top candidates from non-hub paths and the hub ranking."""
    sources, source_hubs = _build_hub_profiles(first, "source", hubs)
    targets, target_hubs = _build_hub_profiles(second, "target", hubs)
    profiles = ["source_profile", "target_profile"]
    shared_hubs = join_expanding(source_hubs, target_hubs.drop("weight"), "middle")
    hub_scores = materialize(
        shared_hubs.groupBy(*profiles).agg(F.sum("weight").alias("hub_score"))
    )

    def build_non_hub_arcs(
        arcs: DataFrame, node_profiles: DataFrame, join_key: str
    ) -> DataFrame:
        non_hub_arcs = join_lookup(arcs, hubs, "middle", "anti")
        return materialize(join_lookup(non_hub_arcs, node_profiles, join_key, "left"))

    paths = join_expanding(
        build_non_hub_arcs(first, sources, "source"),
        build_non_hub_arcs(second, targets, "target"),
        "middle",
    )
    excluded_counts = excluded.groupBy("source").count()
    limits = materialize(
        sources.join(excluded_counts, "source", "left").withColumn(
            "n", k + zeroifnull("count")
        )
    )
    hub_candidates = _join_top_n(
        limits, _rank_by_hub_score(limits, targets, hub_scores), "source_profile"
    )
    # The hub score is the same for all pairs with the same profiles, and zero if either is null.
    has_profiles = isnotnull("source_profile") & isnotnull("target_profile")
    pair_cols = [
        "source",
        "target",
        *[when(has_profiles, col(name)).alias(name) for name in profiles],
    ]
    weighted = paths.select(*pair_cols, "weight").union(
        hub_candidates.select(*pair_cols, lit(0))
    )
    pairs = materialize(_select_top_candidates(weighted, first, excluded, k))
    scored = join_lookup(pairs.filter(has_profiles), hub_scores, profiles, "left")
    return union_by_name([scored, pairs.filter(~has_profiles)]).selectExpr(
        "source", "target", "score + ifnull(hub_score, 0) AS score"
    )


def _build_hub_profiles(
    arcs: DataFrame, node_col: str, hubs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each node's profile id (the smallest node id sharing it) and each profile's hubs."""
    profile_col = f"{node_col}_profile"
    sorted_hubs = sort_array(collect_list(struct("middle", "weight"))).alias("hubs")
    hub_arcs = join_lookup(arcs.select(node_col, "middle"), hubs, "middle")
    node_hubs = materialize(hub_arcs.groupBy(node_col).agg(sorted_hubs))
    profiles = materialize(
        node_hubs.groupBy("hubs").agg(F.min(node_col).alias(profile_col))
    )
    return join_lookup(node_hubs, profiles, "hubs").drop("hubs"), profiles.select(
        profile_col, inline("hubs")
    )


def _rank_by_hub_score(
    limits: DataFrame, targets: DataFrame, hub_scores: DataFrame
) -> DataFrame:
    """Rank enough targets per source profile to cover the largest limit `n` among its sources.

    Targets with the same profile tie, so only the smallest ids in each profile are candidates.
    """
    max_limits = materialize(
        limits.groupBy("source_profile").agg(F.max("n").alias("n"))
    )
    by_id = number_rows_per_group(targets, "target_profile", ["target"], "rank")
    candidates = _join_top_n(
        join_lookup(hub_scores, max_limits, "source_profile"), by_id, "target_profile"
    )
    scored = candidates.select(
        "source_profile", "target_profile", "target", "hub_score"
    )
    return number_rows_per_group(
        scored, "source_profile", [desc("hub_score"), "target"], "rank"
    )


def _join_top_n(limits: DataFrame, ranked: DataFrame, join_key: str) -> DataFrame:
    """Join each row of `limits` to the rows of `ranked` with the same key and `rank <= n`.

    Ranks are bucketed to turn the range join into an equi-join.
    """
    buckets = limits.withColumn("tier", explode(sequence(lit(1), _rank_bucket("n"))))
    bucketed_ranks = ranked.withColumn("tier", _rank_bucket("rank"))
    return (
        join_expanding(buckets, bucketed_ranks, [join_key, "tier"])
        .filter("rank <= n")
        .drop("tier")
    )


def _rank_bucket(rank_col: str) -> Column:
    """Return a rank's 1-based bucket. Bucket sizes double, capped at 1,024 ranks to limit skew."""
    return expr(f"least(length(bin({rank_col})), 10) + {rank_col} DIV 1024")
