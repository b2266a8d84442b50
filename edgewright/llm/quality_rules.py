"""Quality filters with adaptive limits per language and source, using only Spark expressions.

A single pass over the texts computes per-document counts. Quantile sketches estimate the
distribution of several ratios in each group, and documents that are outliers fail. The limits are
outlier fences set beyond the quantiles rather than at them, so a clean source loses no documents.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from edgewright.llm import sketches
from edgewright.llm.documents import document_key, exclude_keys
from edgewright.llm.expressions import (
    indexes,
    let,
    null_to_empty,
    safe_divide,
    split_words,
)
from edgewright.runtime.scratch import keeps_only_result, materialize
from edgewright.runtime.skew import join_lookup

# Base rules. Texts that fail them are too short or too repetitive to use for estimating limits.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

REPEAT_WINDOW = 3
SYMBOLS = "[#*$%&|<>]"


class QualitySignal(NamedTuple):
    """A ratio of two counts. Deviations within `tolerance` are never flagged as outliers."""

    name: str
    part: str
    whole: str
    tolerance: float
    may_be_too_low: bool = False

    @property
    def value(self) -> Column:
        """The ratio `part / whole` as a column expression."""
        return safe_divide(self.part, self.whole)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, may_be_too_low=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.05),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.1),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.35),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.25),
)


class OutlierConfig(NamedTuple):
    """Settings for deriving outlier limits from a group's quantile sketch.

    The upper limit is the `1 - tail` quantile plus `reach` times its distance from the median, and
    the lower limit is defined analogously. A group smaller than `min_documents` falls back to the
    merged sketch of its parent group, obtained by dropping the last column of `by`.
    """

    by: Sequence[str] = ("lang", "source")
    tail: float = 0.2
    reach: float = 6.0
    min_documents: int = 50


def evaluate_quality(
    docs: DataFrame, fences: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return each row's `doc_id`, counts, `base_failed`, `kept` and outlier signals (`unusual`).

    Null or empty texts have zero counts and fail the base rules. Null is a valid language or
    source. Values exactly on a limit pass. Duplicate rows are counted and evaluated individually,
    other columns are ignored, and empty input produces empty output. The cost per text is
    O(n log n) in its length.
    """
    return _with_quality_flags(docs, fences).select("key.doc_id", "*").drop("key")


def apply_quality_rules(
    docs: DataFrame, fences: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Filter to the rows that `evaluate_quality` keeps, preserving all columns unchanged."""
    return exclude_keys(docs, _with_quality_flags(docs, fences).filter("NOT kept"))


def _with_quality_flags(docs: DataFrame, fences: OutlierConfig) -> DataFrame:
    group_key = array(*[col(name).cast("string") for name in fences.by]).cast(
        "array<string>"
    )
    counts = inline(array(text_counts(null_to_empty("text"))))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    doc_counts = materialize(
        docs.select(document_key(), group_key.alias("group"), counts).withColumn(
            "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
        )
    )
    limits = group_limits(signal_sketches(doc_counts.filter("NOT base_failed")), fences)

    def flag_outlier(signal: QualitySignal) -> Column:
        limit = try_element_at("limits", lit(signal.name))
        too_low = (signal.value < limit["low"]) & signal.may_be_too_low
        return when(too_low | (signal.value > limit["high"]), signal.name)

    outlier_signals = array_compact(array(*map(flag_outlier, SIGNALS)))
    passes_rules = ~col("base_failed") & (size("unusual") == 0)
    flagged = join_lookup(doc_counts, limits, "group", "left").withColumn(
        "unusual", outlier_signals
    )
    return flagged.select(
        *doc_counts.drop("group").columns, passes_rules.alias("kept"), "unusual"
    )


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. `text` must not be null."""

    def build_counts(words: Column, lines: Column) -> Column:
        uppercase_runs = regexp_extract_all(text, lit(r"\p{Lu}+"), 0)
        values = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_repeated_window_starts(words), _count_covered_words),
            "n_lines": size(lines),
            "n_capitals": F.length(concat_ws("", uppercase_runs)),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in values.items()]
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        split_words(text),
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def _repeated_window_starts(words: Column) -> Column:
    """Find the start indices of repeated word n-grams by sorting their hashes."""

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            prev_ngram = get(ngrams, index - 1)
            next_ngram = get(ngrams, index + 1)
            return (prev_ngram["hash"] == ngram["hash"]) | (
                next_ngram["hash"] == ngram["hash"]
            )

        return F.filter(ngrams, is_repeated)["start"]

    starts = indexes(size(words) - (REPEAT_WINDOW - 1))
    hashes = transform(
        starts,
        lambda start: xxhash64(
            *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        ),
    )
    sorted_ngrams = sort_array(arrays_zip(hashes.alias("hash"), starts.alias("start")))
    return sort_array(let(sorted_ngrams, find_repeated_starts))


def _count_covered_words(starts: Column) -> Column:
    covered_counts = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(covered_counts, lit(0), lambda acc, count: acc + count)


def signal_sketches(doc_counts: DataFrame) -> DataFrame:
    """Build a sketch per `group` and `signal`. Sketches from multiple corpora can be unioned."""
    values = [
        struct(lit(s.name).alias("signal"), s.value.alias("value")) for s in SIGNALS
    ]
    signal_values = doc_counts.select("group", inline(array(*values)))
    return sketches.build_sketches(signal_values, ["group", "signal"], "value")


@keeps_only_result
def group_limits(sketched: DataFrame, fences: OutlierConfig) -> DataFrame:
    """Compute `limits` for each sketched `group`: a map from signal to `low` and `high` limits."""
    depth = len(fences.by)
    scopes = array(*[F.slice("group", 1, length) for length in range(depth + 1)])
    merged_sketches = sketches.merge(
        sketched.withColumn("scope", explode(scopes)), ["scope", "signal"]
    )
    limits_by_scope = materialize(_scope_limits(merged_sketches, fences))
    limits = limits_by_scope.filter(size("scope") == depth).toDF("group", "limits")
    for length in reversed(range(depth)):
        parent_limits = limits_by_scope.filter(size("scope") == length).toDF(
            "scope", "wider"
        )
        with_scope = limits.withColumn("scope", F.slice("group", 1, length))
        limits = join_lookup(with_scope, parent_limits, "scope").select(
            "group", coalesce("limits", "wider").alias("limits")
        )
    return limits


def _scope_limits(merged_sketches: DataFrame, fences: OutlierConfig) -> DataFrame:
    """Compute `limits` per `scope`, or null for non-global scopes with too few documents."""
    quantiles = sketches.estimate_quantiles(
        merged_sketches,
        ["scope", "signal"],
        low=fences.tail,
        middle=0.5,
        high=1 - fences.tail,
    )
    tolerances = create_map(
        *[lit(item) for s in SIGNALS for item in (s.name, s.tolerance)]
    )

    def margin(quantile_col: str) -> Column:
        distance = F.abs(col(quantile_col) - col("middle"))
        return greatest(fences.reach * distance, tolerances[col("signal")])

    signal_limits = struct(
        (col("low") - margin("low")).alias("low"),
        (col("high") + margin("high")).alias("high"),
    )
    use_own_limits = (F.max("n") >= fences.min_documents) | (size("scope") == 0)
    limits = map_from_entries(collect_list(struct("signal", signal_limits)))
    return quantiles.groupBy("scope").agg(when(use_own_limits, limits).alias("limits"))
