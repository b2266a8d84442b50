"""Finding benchmark items in documents, also with other numbers, names or units filled in.

Documents and items are both reduced to templates: `Tom walks 5 miles` and `Ana walks twelve km`
become `<name> walks <number> <unit>`. Every window of a document's template is hashed and joined
with the items' windows. Matches on neighbouring diagonals form one occurrence, whose slots must be
filled consistently: one value of the item by one value of the document, and the reverse.

Spark expressions only. The documents' windows are never shuffled, only their matches.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    initcap,
    inline,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from edgewright.llm.diagonals import with_bands
from edgewright.llm.documents import document_key, exclude_keys
from edgewright.llm.expressions import indexes, null_to_empty, safe_divide
from edgewright.llm.slot_words import NUMBER_WORDS, UNIT_WORDS
from edgewright.operators.tables import union_by_name
from edgewright.runtime.scratch import keeps_only_result, materialize, collect_metrics
from edgewright.runtime.skew import join_lookup

VERBATIM = "verbatim"
REPARAMETERISED = "reparameterised"

# Window hashes are broadcast in blocks of about this size, with one document scan per block.
HASHES_PER_PASS = 5_000_000

# Templates encode plain words as their hashes and slots as these sentinel values.
_SLOTS = _NUMBER, _NAME, _UNIT = 0, 1, 2

_TOKEN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}"
_CAPITALISED = r"^\p{Lu}.*\p{Ll}"

# A window with fewer plain words would fit any table or list of names, so it must match literally.
_MIN_PLAIN_WORDS = 3
_MAX_DRIFT = 4


class LeakCriteria(NamedTuple):
    """Thresholds for classifying an occurrence as a leak.

    Matching windows of `window_words` words must cover `min_words` of the item, or all of a shorter
    item. If slot values were substituted, coverage must also reach `min_coverage` and slot
    consistency must reach `min_consistency`. Items shorter than `min_item_words` are treated as
    common phrases and ignored.
    """

    window_words: int = 8
    min_words: int = 13
    min_coverage: float = 0.5
    min_consistency: float = 0.8
    min_item_words: int = 5


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, evidence: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per leak of an item (`item_id`, `text`) in a document (`doc_id`, `text`).

    Each row has both ids, the `kind` of leak, its zero-based `first_word` and `last_word` in the
    document, the item `coverage` and the slot `consistency`. Case, punctuation and whitespace are
    ignored, except that capitalised words are treated as names.

    Null and empty texts never match, and long texts are not truncated. Thresholds are inclusive.
    Rows are deduplicated by id and text, and null is a valid id. Other columns are ignored. The
    result is empty if either input is empty.
    """
    return (
        _find_keyed_leaks(docs, benchmark, evidence)
        .select("key.doc_id", "*")
        .drop("key")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, evidence: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_leaks` and the highest-coverage leak per input row.

    The leak is reported as `item_id`, `kind` and `coverage`, which are null for a clean document.
    Ties are broken by the lowest item id.
    """
    leak = struct((-col("coverage")).alias("rank"), "item_id", "kind", "coverage")
    leaks_by_doc = _find_keyed_leaks(docs, benchmark, evidence).groupBy("key")
    summary = leaks_by_doc.agg(count("*").alias("n_leaks"), F.min(leak).alias("leak"))
    return join_lookup(
        docs.select(document_key()), materialize(summary), "key", "left"
    ).select(
        "key.doc_id",
        col("leak").isNotNull().alias("contaminated"),
        zeroifnull("n_leaks").alias("n_leaks"),
        "leak.item_id",
        "leak.kind",
        "leak.coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, evidence: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop rows in which `find_leaks` detects a leak, keeping the rest with all their columns."""
    return exclude_keys(docs, _find_keyed_leaks(docs, benchmark, evidence))


@keeps_only_result
def _find_keyed_leaks(
    docs: DataFrame, benchmark: DataFrame, evidence: LeakCriteria
) -> DataFrame:
    index = materialize(_item_windows(benchmark, evidence))
    stats = collect_metrics(
        index, n_hashes=count_distinct("hash"), widths=collect_set("width")
    )
    widths = array(*map(lit, sorted(stats["widths"]))).cast("array<int>")
    doc_templates = _with_template(docs.select(document_key(), "text"))
    windows = _windows(doc_templates.withColumn("width", explode(widths)))
    n_passes = max(math.ceil(stats["n_hashes"] / HASHES_PER_PASS), 1)
    hashes = index.select("hash").distinct()
    matches = union_by_name(
        windows.join(
            broadcast(hashes.filter(pmod("hash", n_passes) == block)), "hash", "semi"
        )
        for block in range(n_passes)
    )
    matches = matches.select(
        "key", "hash", "start", _slice_window("words").alias("words")
    )
    return _classify_leaks(
        _aggregate_occurrences(join_lookup(materialize(matches), index, "hash")),
        evidence,
    )


def _with_template(df: DataFrame) -> DataFrame:
    """Replace `text` with two arrays of equal length: upper-cased `words` and their `template`."""

    def encode_token(token: Column, word: Column) -> Column:
        is_number = (word < ":") | word.isin(
            [number.upper() for number in NUMBER_WORDS]
        )
        return (
            when(is_number, _NUMBER)
            .when(word.isin([unit.upper() for unit in UNIT_WORDS]), _UNIT)
            .when(~token.between("a", "{") & token.rlike(_CAPITALISED), _NAME)
            .otherwise(xxhash64(word))
        )

    return (
        df.withColumn(
            "tokens", regexp_extract_all(null_to_empty("text"), lit(_TOKEN), 0)
        )
        .withColumn("words", transform("tokens", lambda token: upper(token)))
        .withColumn("template", zip_with("tokens", "words", encode_token))
        .drop("text", "tokens")
    )


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, col("start") + 1, col("width"))


def _windows(df: DataFrame) -> DataFrame:
    """Return one row per sliding window of `width` words, with its `start` and `hash`."""
    plain_words = _slice_window("template")
    for slot in _SLOTS:
        plain_words = array_remove(plain_words, slot)
    is_distinctive = size(plain_words) >= _MIN_PLAIN_WORDS
    template_hash = xxhash64(_slice_window("template"))
    literal_hash = xxhash64(_slice_window("words"))
    windows = df.withColumn(
        "start", explode(indexes(size("template") - col("width") + 1))
    )
    return windows.withColumn(
        "hash", when(is_distinctive, template_hash).otherwise(literal_hash)
    )


def _item_windows(benchmark: DataFrame, evidence: LeakCriteria) -> DataFrame:
    """Return the distinct windows of each item in its original, lower and title case."""
    item_key = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    case_variants = explode(array("text", lower("text"), initcap("text"))).alias("text")
    items = _with_template(benchmark.select(item_key, case_variants)).withColumns(
        {
            "item_length": size("words"),
            "width": least(size("words"), lit(evidence.window_words)),
        }
    )
    windows = _windows(
        items.filter(col("item_length") >= evidence.min_item_words)
    ).select(
        "hash",
        "item",
        "item_length",
        "width",
        col("start").alias("item_start"),
        _slice_window("words").alias("item_words"),
        transform(_slice_window("template"), lambda token: token.isin(*_SLOTS)).alias(
            "slots"
        ),
    )
    return windows.distinct()


def _aggregate_occurrences(matches: DataFrame) -> DataFrame:
    """Aggregate matching windows into one row per occurrence of an item in a document."""
    positions = sequence("item_start", col("item_start") + col("width") - 1)
    aligned = arrays_zip(
        positions.alias("place"),
        col("slots").alias("is_slot"),
        col("item_words").alias("old"),
        col("words").alias("new"),
    )
    group_cols = ["key", "item", "item_length"]
    words = matches.select(
        *group_cols,
        (col("start") - col("item_start")).alias("diagonal"),
        (col("words") == col("item_words")).alias("is_verbatim"),
        inline(aligned),
    )
    set_exprs = {
        "matched": col("place"),
        "verbatim": when(col("is_verbatim"), col("place")),
        "slots": when(col("is_slot"), col("place")),
        "fillings": when(col("is_slot"), concat_ws(" ", "old", "new")),
    }
    diagonals = words.groupBy(*group_cols, "diagonal").agg(
        *[collect_set(expr).alias(name) for name, expr in set_exprs.items()]
    )
    is_full_match = size("matched") == col("item_length")
    banded = with_bands(diagonals, group_cols, _MAX_DRIFT, alone=is_full_match)
    return banded.groupBy(*group_cols, "band").agg(
        F.min(col("diagonal") + array_min("matched"))
        .cast("bigint")
        .alias("first_word"),
        F.max(col("diagonal") + array_max("matched")).cast("bigint").alias("last_word"),
        *[
            array_distinct(flatten(collect_list(name))).alias(name)
            for name in set_exprs
        ],
    )


def _classify_leaks(occurrences: DataFrame, evidence: LeakCriteria) -> DataFrame:
    def count_distinct_values(side: int) -> Column:
        values = transform("fillings", lambda pair: substring_index(pair, " ", side))
        return size(array_distinct(values))

    # A one-to-one substitution has as many distinct pairs as distinct old and new values.
    n_conflicts = size("fillings") - least(
        count_distinct_values(1), count_distinct_values(-1)
    )
    scored = occurrences.withColumns(
        {
            "coverage": safe_divide(size("matched"), "item_length"),
            "consistency": 1
            - safe_divide(least(n_conflicts, size("slots")), size("slots")),
        }
    )
    required_words = least("item_length", lit(evidence.min_words))
    is_template_match = (
        (size("matched") >= required_words)
        & (col("coverage") >= evidence.min_coverage)
        & (col("consistency") >= evidence.min_consistency)
    )
    is_verbatim_match = size("verbatim") >= required_words
    is_reparameterised = is_template_match & (size("matched") > size("verbatim"))
    return scored.filter(is_template_match | is_verbatim_match).select(
        "key",
        "item.item_id",
        when(is_reparameterised, REPARAMETERISED).otherwise(VERBATIM).alias("kind"),
        "first_word",
        "last_word",
        "coverage",
        "consistency",
    )
