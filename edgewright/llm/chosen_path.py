"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

A run starts with all sets in one bucket. Each bucket samples `1 / threshold` sketch positions on
average and splits its sets by the token at each position. Two sets at the threshold are therefore
expected to share one child bucket at any depth, while dissimilar sets are quickly separated. A
bucket is keyed by the hash of the tokens on its path. The recursion has two base cases:

- A small bucket is searched by brute force on the sketches.
- A large, dense bucket (all sets similar) would never shrink, so it becomes one candidate group.

Spark splits a bucket until it fits in one task, which finishes the recursion in memory. Runs are
repeated until a pair at the threshold is found with the target recall. A bucket never emits all
its pairs: it emits at most one row per member, pointing to the leader of its candidate group.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from edgewright.llm import hashing
from edgewright.llm.shingles import SKETCH_TOKENS, TOKEN_BYTES, token_matrix
from edgewright.llm.stars import merge_stars, union_groups
from edgewright.operators.tables import union_by_name
from edgewright.runtime.scratch import materialize, collect_metrics
from edgewright.runtime.skew import find_hot_keys, join_lookup

# Buckets are split to this depth without computing their sizes, which avoids a shuffle.
INITIAL_DEPTH = 3

# A large bucket is considered dense if this many randomly sampled members are pairwise similar.
_PROBES = 4
_MEMBERS_PER_CHUNK = 1 << 13


@dataclass(frozen=True)
class SearchConfig:
    """Parameters of the similarity search.

    A pair with a similarity of exactly `threshold` is found with probability at least `recall`.
    More similar pairs are missed far less often. The limits only affect how work is distributed:
    buckets of up to `task_limit` sets go to a single task, and buckets of up to `bucket_limit`
    sets are searched by brute force.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    bucket_limit: int = 512
    task_limit: int = 1 << 15
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    @cached_property
    def _chances(self) -> list[float]:
        """Binomial distribution of the number of shared tokens for a pair at the threshold."""
        n, p = SKETCH_TOKENS, self.threshold
        return [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]

    @cached_property
    def min_shared(self) -> int:
        """Minimum shared tokens for a candidate pair. Uses half of the false negative budget."""
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(self._chances))

    def recall_after(self, depths: Sequence[int]) -> float:
        """Return the probability that runs of the given depths find a pair at the threshold."""
        n_children, extra_prob = divmod(1 / self.threshold, 1)

        def miss_probability(similarity: float, depth: int) -> float:
            prob = 0.0
            for _ in range(depth):
                child_miss = 1 - similarity * (1 - prob)
                prob = child_miss**n_children * (
                    1 - extra_prob + extra_prob * child_miss
                )
            return prob

        return sum(
            prob
            * (
                1
                - math.prod(
                    miss_probability(n_shared / SKETCH_TOKENS, d) for d in depths
                )
            )
            for n_shared, prob in enumerate(self._chances)
            if n_shared >= self.min_shared
        )

    def runs_lacking(self, depths: Sequence[int]) -> int:
        """Return how many more runs the target recall needs, assuming they go slightly deeper."""
        run = [max(depths) + 2 if depths else INITIAL_DEPTH]
        return next(
            n for n in count() if self.recall_after([*depths, *run * n]) >= self.recall
        )


def candidate_groups(df: DataFrame, config: SearchConfig) -> DataFrame:
    """Assign a candidate `group` to each `id` that may be similar to another.

    The input must be materialized and have a `sketch` column. Deeper runs are more likely to miss
    a pair, so after each round, sets from deep buckets get more runs until they reach the target
    recall too.
    """
    rounds, depths = [], []
    while n_runs := config.runs_lacking(depths):
        if rounds:
            df = materialize(
                df.join(rounds[-1].filter(f"depth > {INITIAL_DEPTH}"), "id", "semi")
            )
        runs = range(len(depths), len(depths) + n_runs)
        rounds.append(
            materialize(_run_search_round(df.select("id", "sketch"), runs, config))
        )
        depths += [
            collect_metrics(rounds[-1], depth=F.max("depth"))["depth"] or INITIAL_DEPTH
        ] * n_runs
    return merge_stars(union_by_name(rounds).dropna()).withColumnRenamed(
        "label", "group"
    )


def _run_search_round(
    sketches: DataFrame, runs: range, config: SearchConfig
) -> DataFrame:
    """Run one round and return rows of `id`, its `leader` in a bucket (or null) and `depth`."""
    roots = array(*[xxhash64(lit(config.seed), lit(run)) for run in runs])
    paths = sketches.withColumn("path", explode(roots))
    for _ in range(INITIAL_DEPTH):
        paths = _split(paths, config)
    # Most sets are in singleton buckets by now, so join the sketches back only for the rest.
    members = _drop_singleton_buckets(paths.drop("sketch")).join(
        sketches.hint("merge"), "id"
    )
    fits_task = col("bucket_size") <= config.task_limit
    task_dfs = []
    dense_dfs = []
    for depth in count(INITIAL_DEPTH):
        members = materialize(members.withColumn("depth", lit(depth)))
        task_dfs.append(members.filter(fits_task))
        if (oversized := members.filter(~fits_task)).isEmpty():
            break
        flagged = join_lookup(
            oversized, materialize(_flag_dense_buckets(oversized, config)), "path"
        )
        dense_dfs.append(flagged.filter("is_dense").select("id", "leader", "depth"))
        members = _drop_singleton_buckets(
            _split(flagged.filter("NOT is_dense"), config)
        )
    return union_by_name(
        [_finish_search_in_partitions(union_by_name(task_dfs), config), *dense_dfs]
    )


def _token(sketch: Column, position: Column) -> Column:
    return substring(sketch, (TOKEN_BYTES * position + 1).cast("int"), TOKEN_BYTES)


def _split(paths: DataFrame, config: SearchConfig) -> DataFrame:
    """Assign each set to its child buckets. Sampling is determined by the path alone."""
    uniform = pmod(col("path"), 1 << 32) / (1 << 32)
    branches = sequence(lit(1), floor(1 / config.threshold + uniform))
    branched = paths.select("id", "sketch", "path", explode(branches).alias("branch"))
    position = pmod(xxhash64("path", "branch"), SKETCH_TOKENS)
    child_path = xxhash64("path", "branch", _token(col("sketch"), position))
    return branched.select("id", "sketch", child_path.alias("path"))


def _drop_singleton_buckets(paths: DataFrame) -> DataFrame:
    """Keep rows that share their `path` with another row, and add `bucket_size`."""
    sizes = paths.groupBy("path").agg(F.count("*").alias("bucket_size"))
    shared_paths = sizes.filter("bucket_size > 1").hint("merge")
    return join_lookup(paths, shared_paths, "path", hot=find_hot_keys(paths, ["path"]))


def _flag_dense_buckets(members: DataFrame, config: SearchConfig) -> DataFrame:
    """Return each `path` with its minimum id as `leader` and an `is_dense` flag."""

    def are_similar(left: str, right: str) -> Column:
        positions = sequence(lit(0), lit(SKETCH_TOKENS - 1))
        shared = F.filter(
            positions, lambda i: _token(col(left), i) == _token(col(right), i)
        )
        return size(shared) >= config.min_shared

    names = [f"probe_{i}" for i in range(_PROBES)]
    probes = [
        min_by("sketch", xxhash64(lit(name), "path", "sketch")).alias(name)
        for name in names
    ]
    sampled = members.groupBy("path").agg(F.min("id").alias("leader"), *probes)
    is_dense = least(*[are_similar(*pair) for pair in combinations(names, 2)])
    return sampled.select("path", "leader", is_dense.alias("is_dense"))


def _finish_search_in_partitions(members: DataFrame, config: SearchConfig) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["members"]).to_numpy()
            for chunk in hashing.split_batch_by_size(batch, sizes, _MEMBERS_PER_CHUNK):
                yield _InMemorySearch(chunk, config).run()

    sorted_members = sort_array(collect_list(struct("sketch", "id", "depth")))
    buckets = members.groupBy("path").agg(sorted_members.alias("members"))
    return buckets.mapInArrow(search_partition, "id bigint, leader bigint, depth int")


class _InMemorySearch:
    """Finishes the search for a batch of buckets in memory. Each row is one bucket member."""

    def __init__(self, buckets: pa.RecordBatch, config: SearchConfig) -> None:
        self._buckets, self._search = buckets, config
        self._members = buckets["members"].flatten()
        self._tokens = token_matrix(self._members.field("sketch"))
        self._leaders = np.arange(len(self._members))
        self._splits = np.zeros(len(self._members), np.int32)

    def run(self) -> pa.RecordBatch:
        """Return the members that have a candidate or whose depth exceeds INITIAL_DEPTH."""
        sizes = pc.list_value_length(self._buckets["members"]).to_numpy()
        paths = self._buckets["path"].to_numpy().view(np.uint64)
        self._visit(np.arange(sizes.sum()), sizes, paths, n_splits=0)
        ids = self._members.field("id").to_numpy()
        depths = self._members.field("depth").to_numpy() + self._splits
        is_singleton = np.bincount(self._leaders)[self._leaders] == 1
        leaders = pa.array(ids[self._leaders], mask=is_singleton)
        batch = pa.record_batch([ids, leaders, depths], names=["id", "leader", "depth"])
        return batch.filter(~is_singleton | (depths > INITIAL_DEPTH))

    def _visit(
        self, rows: np.ndarray, sizes: np.ndarray, paths: np.ndarray, n_splits: int
    ) -> None:
        """Search consecutive buckets of the given sizes."""
        self._splits[rows] = np.maximum(self._splits[rows], n_splits)
        is_small = sizes <= self._search.bucket_limit
        offsets = hashing.lengths_to_offsets(sizes)
        self._brute_force(rows[np.repeat(is_small, sizes)], sizes[is_small])
        for bucket in np.flatnonzero(~is_small):
            self._split(
                rows[offsets[bucket] : offsets[bucket + 1]], paths[bucket], n_splits
            )

    def _split(self, rows: np.ndarray, path: np.uint64, n_splits: int) -> None:
        rng = np.random.default_rng(path)
        if self._are_alike(
            *np.transpose(list(combinations(rng.choice(rows, _PROBES), 2)))
        ).all():
            self._leaders = union_groups(self._leaders, rows[:-1], rows[1:])
            return
        for _ in range(int(1 / self._search.threshold + rng.random())):
            column = self._tokens[rows, rng.integers(SKETCH_TOKENS)]
            tokens, sizes = np.unique(column, return_counts=True)
            child_paths = rng.integers(1 << 63, dtype=np.uint64) + tokens
            self._visit(
                rows[np.argsort(column, kind="stable")],
                sizes,
                child_paths,
                n_splits + 1,
            )

    def _brute_force(self, rows: np.ndarray, sizes: np.ndarray) -> None:
        """Compare all pairs within each bucket, one `gap` at a time, vectorised across buckets."""
        positions = np.arange(len(rows))
        ends = np.repeat(np.cumsum(sizes), sizes)
        for gap in range(1, sizes.max(initial=0)):
            positions = positions[positions + gap < ends[positions]]
            pairs = rows[np.stack((positions, positions + gap))]
            unmerged = pairs[:, self._leaders[pairs[0]] != self._leaders[pairs[1]]]
            self._leaders = union_groups(
                self._leaders, *unmerged[:, self._are_alike(*unmerged)]
            )

    def _are_alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_shared = (self._tokens[left] == self._tokens[right]).sum(
            axis=1, dtype=np.uint8
        )
        return n_shared >= self._search.min_shared
