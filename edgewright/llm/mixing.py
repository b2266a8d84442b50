"""Mix sources to target weights with a low-discrepancy schedule, using only Spark expressions.

Each source's documents are reshuffled every epoch and concatenated into a word stream, which is
split into fixed-size blocks. The mix is a sequence of slots. Slot `i` maps to the golden-ratio
point `i / phi mod 1` and is assigned to the source whose cumulative weight interval contains that
point. A source's n-th slot receives its n-th block. Any contiguous range of slots therefore
approximates the target proportions, so training can stop or shard at any position.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from edgewright.llm.expressions import null_to_empty, split_words
from edgewright.runtime import ordering
from edgewright.runtime.scratch import keeps_only_result, materialize, collect_metrics
from edgewright.runtime.skew import join_lookup

GOLDEN_RATIO = (1 + math.sqrt(5)) / 2

# Bin size for the range join of points to source intervals, which runs as an equi-join on `cell`.
_POINTS_PER_CELL = 256
_STRIDE_CANDIDATES = 64


class MixConfig(NamedTuple):
    """Mix settings: sample `total_share` of all words, using a document up to `max_epochs` times."""

    total_share: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    seed: int = 0


class MixPlan(NamedTuple):
    """A sampling plan that references documents by `key` and contains no text.

    documents: `key`, `source_key` and `size` in words.
    sources: `source_key`, `source_size`, `weight`, `target` and `quota` (the rounded target).
    pieces: document chunks per `epoch`, each `n_words` long, starting at `first_word` and placed
        at `offset` in the block assigned to `slot`. All indices are zero-based.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def _key() -> Column:
    return struct("doc_id", xxhash64("source", "text").alias("content_hash")).alias(
        "key"
    )


def _source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return struct("source").alias("source_key")


def cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, ordering sources by code point, nulls last."""
    sources = docs.select("source").distinct()
    numbered = ordering.number_rows(
        sources, [asc_nulls_last("source")], "number", start=0
    )
    weight = array(*map(lit, weight_cycle))[
        (col("number") % len(weight_cycle)).cast("int")
    ]
    return numbered.select("source", weight.cast("double").alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of documents (`doc_id`, `source`, `text`) using `weights` (`source`, `weight`).

    A source's target is capped at `max_epochs` times its size, and the excess is redistributed by
    weight. Each source contributes exactly its rounded target, so its last block may be partial
    and its last document truncated. Ties are broken by key, so the result is deterministic
    regardless of partitioning.

    Null or empty texts have size 0 and contribute nothing; long texts span multiple blocks. Null
    is a valid source or id. Sources without a positive weight contribute nothing, and multiple
    weights for one source are summed. Rows are deduplicated on id, source and text. Other columns
    are ignored, and empty input produces an empty mix.
    """
    size = F.size(split_words(null_to_empty("text"))).cast("bigint")
    documents = materialize(
        docs.select(_key(), _source_key(), size.alias("size")).distinct()
    )
    sources = _source_targets(documents, weights, recipe)
    return MixPlan(documents, sources, _schedule_chunks(documents, sources, recipe))


@keeps_only_result
def _source_targets(
    documents: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Compute per-source word targets by water-filling, moving any excess to uncapped sources."""
    sizes = documents.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = greatest("weight", lit(0.0))
    sources = materialize(
        sizes.join(source_weights, "source_key", "left").withColumn("weight", weight)
    )
    cap = recipe.max_epochs * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * col("weight") >= cap
        totals = collect_metrics(
            sources,
            words=F.sum("source_size"),
            capped_words=F.sum(when(is_capped, cap).otherwise(0)),
            open_weight=F.sum(when(~is_capped, col("weight"))),
        )
        if not totals["open_weight"]:
            break
        remaining_words = recipe.total_share * totals["words"] - totals["capped_words"]
        if remaining_words / totals["open_weight"] <= words_per_weight:
            break
        words_per_weight = remaining_words / totals["open_weight"]
    target = least(words_per_weight * col("weight"), cap)
    return sources.withColumns(
        {"target": target, "quota": F.round(target).cast("bigint")}
    )


@keeps_only_result
def _schedule_chunks(
    documents: DataFrame, sources: DataFrame, recipe: MixConfig
) -> DataFrame:
    active_sources = sources.filter("quota > 0").select(
        "source_key", "source_size", "quota"
    )
    block_counts = active_sources.select(
        "source_key", ceil(col("quota") / recipe.block_words).alias("n")
    )
    slots = ordering.number_rows_per_group(
        schedule_slots(block_counts), "source_key", ["slot"], "block"
    )
    chunks = _split_streams_into_blocks(documents, active_sources, recipe).join(
        slots, ["source_key", "block"]
    )
    return chunks.select("slot", "offset", "key", "epoch", "first_word", "n_words")


def schedule_slots(block_counts: DataFrame) -> DataFrame:
    """Assign a `source_key` to each `slot` so that every source gets exactly `n` slots.

    With N total slots, `1 / phi` is approximated by an irreducible fraction `stride / N`, so the
    points `i * stride mod N` are a permutation of 0 to N - 1.
    """
    ordered = ordering.range_partition(
        block_counts.withColumn("all", lit(0)), ["source_key"]
    )
    intervals = ordering.with_running_aggregates(
        ordered, "all", ["source_key"], low=ordering.sum_before(col("n"))
    ).selectExpr("source_key", "low", "low + n - 1 AS high")
    cells_expr = f"sequence(low DIV {_POINTS_PER_CELL}, high DIV {_POINTS_PER_CELL})"
    n_slots = collect_metrics(ordered, n=F.sum("n"))["n"] or 0
    point = pmod(
        col("id").cast("decimal(19, 0)") * golden_stride(n_slots), max(n_slots, 1)
    )
    points = block_counts.sparkSession.range(n_slots).select(
        col("id").alias("slot"), point.cast("bigint").alias("point")
    )
    candidates = points.withColumn("cell", expr(f"point DIV {_POINTS_PER_CELL}")).join(
        materialize(intervals.withColumn("cell", explode(expr(cells_expr)))), "cell"
    )
    return candidates.filter("point BETWEEN low AND high").select("slot", "source_key")


def golden_stride(n_slots: int) -> int:
    """Return the stride near `n_slots / phi`, coprime to `n_slots`, that spreads points most evenly.

    The discrepancy of the points is bounded by the sum of the terms in the continued fraction of
    `stride / n_slots`. For the golden ratio itself, all terms are 1.
    """

    def discrepancy_bound(stride: int) -> float:
        total, dividend, divisor = 0, n_slots, stride
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total if dividend == 1 else math.inf

    min_stride = max(round(n_slots / GOLDEN_RATIO) - _STRIDE_CANDIDATES // 2, 1)
    return min(
        range(min_stride, min_stride + _STRIDE_CANDIDATES), key=discrepancy_bound
    )


def _split_streams_into_blocks(
    documents: DataFrame, sources: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota and split into 1-indexed blocks."""
    epochs = sequence(lit(0), ceil(col("quota") / col("source_size")).cast("int") - 1)
    epoch_docs = join_lookup(
        documents.filter("size > 0"), sources, "source_key"
    ).select("source_key", "key", "size", "quota", explode(epochs).alias("epoch"))
    sort_cols = ["epoch", "lot", "key"]
    shuffled = epoch_docs.withColumn("lot", xxhash64(lit(recipe.seed), "epoch", "key"))
    with_offsets = ordering.with_running_aggregates(
        ordering.range_partition(shuffled, ["source_key", *sort_cols]),
        "source_key",
        sort_cols,
        start=ordering.sum_before(col("size")),
    )
    block_size = recipe.block_words
    sampled = with_offsets.filter("start < quota").withColumn(
        "end", expr("least(start + size, quota)")
    )
    block_starts = sequence(
        col("start") - col("start") % block_size, col("end") - 1, lit(block_size)
    )
    chunk_start = greatest("start", "border")
    return sampled.withColumn("border", explode(block_starts)).select(
        "source_key",
        expr(f"border DIV {block_size} + 1").alias("block"),
        (chunk_start - col("border")).alias("offset"),
        "key",
        "epoch",
        (chunk_start - col("start")).alias("first_word"),
        (least("end", col("border") + block_size) - chunk_start).alias("n_words"),
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return each document's `size`, sampled word count (`taken`), and source size and target."""
    sampled_counts = plan.pieces.groupBy("key").agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
    )
    with_targets = join_lookup(plan.documents, plan.sources, "source_key")
    return with_targets.join(sampled_counts, "key", "left").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source_key.source",
        "first_slot",
    )


def extract_chunk_texts(plan: MixPlan, docs: DataFrame) -> DataFrame:
    """Return every planned chunk with its `text`, to be read in `slot` and `offset` order.

    Words retain trailing whitespace, so concatenating a document's chunks reconstructs its text.
    Each text is joined and tokenized once, regardless of how many chunks it produces.
    """
    chunk_position = struct("slot", "offset", "epoch", "first_word", "n_words")
    positions = plan.pieces.groupBy("key").agg(
        collect_list(chunk_position).alias("places")
    )
    joined = (
        docs.select(_key(), "source", "text")
        .join(positions, "key")
        .dropDuplicates(["key"])
    )
    tokenized = joined.withColumn(
        "words", regexp_extract_all("text", lit(r"\s*\S+\s*"), 0)
    )
    words = F.slice(
        "words", (col("first_word") + 1).cast("int"), col("n_words").cast("int")
    )
    return tokenized.select("key.doc_id", "source", "words", inline("places")).select(
        "slot",
        "offset",
        "doc_id",
        "source",
        "epoch",
        "first_word",
        "n_words",
        concat_ws("", words).alias("text"),
    )
