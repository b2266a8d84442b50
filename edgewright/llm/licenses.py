"""Detect license names and notices in documents using diagonal voting.

1. Join the rolling hashes of each document's word k-grams with the template k-grams.
2. Count each match as a vote for its diagonal: document position minus template position.
3. Merge neighbouring diagonals to tolerate inserted and deleted words.
4. Score each candidate span by aligning its words with the template.

Neither the k-grams nor the texts of unmatched documents are shuffled.
"""

import re
import string
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from edgewright.llm import hashing
from edgewright.llm.diagonals import with_bands
from edgewright.llm.documents import document_key, key_field_ddl
from edgewright.llm.license_templates import TEMPLATES, Template

GRAM_WORDS = 4
MAX_DRIFT = 8
MIN_SCORE = 0.75

# Caps the broadcast of template k-grams. All public license texts combined are far below this.
MAX_TEMPLATE_GRAMS = 2_000_000

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_LETTERS = hashing.build_translation_table(
    _SEPARATORS, dict(zip(string.ascii_uppercase, string.ascii_lowercase))
)

_SPAN = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "score": pa.float64(),
    }
)
_SPAN_SCHEMA = (
    "struct<template int, label string, first_word long, last_word long, score double>"
)


class LicenseSpan(NamedTuple):
    """A zero-based range of document words that matches the template at index `template`."""

    template: int
    label: str
    first_word: int
    last_word: int
    score: float


def _split_words(text: str) -> list[bytes]:
    return re.findall(rb"[^ ]+", text.encode().translate(_LETTERS))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the verified `spans`, in text order, for each input row.

    Matching ignores ASCII case, and non-alphanumeric ASCII characters separate words. A span's
    score is the fraction of span and template words that align. Every occurrence of an exact
    template is reported. Among overlapping notices, the highest-scoring one is kept, with ties
    going to the first.

    Null and empty texts have no words or spans, and long texts are not truncated. Rows with null or
    duplicate ids each get the spans of their own text. Other columns are ignored, and empty input
    gives an empty result.
    """
    grams = _template_grams(templates)
    texts = docs.select(document_key(), "text")
    index = broadcast(docs.sparkSession.createDataFrame(grams))
    matches = _document_grams(texts, grams).join(index, "gram")
    with_candidates = _matchable_texts(texts, grams).join(
        _find_candidates(matches), "key", "left"
    )
    template_words = [_split_words(template.text) for template in templates]

    def find_spans(
        text: str | None, candidates: list[dict] | None
    ) -> list[LicenseSpan]:
        words = _split_words(text) if candidates else []
        spans = []
        for candidate in candidates or ():
            idx = candidate["template"]
            alignment = _align(
                words, candidate["start"], candidate["end"], template_words[idx]
            )
            spans.append(LicenseSpan(idx, templates[idx].label, *alignment))
        exact = {
            span for span in spans if templates[span.template].exact and span.score == 1
        }
        fuzzy = [
            s for s in spans if not templates[s.template].exact and s.score >= min_score
        ]
        return sorted(
            [*exact, *_select_non_overlapping_spans(fuzzy, len(words))],
            key=lambda s: (s.first_word, s),
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in hashing.chunk_text_batches(batches):
            spans = map(
                find_spans, chunk["text"].to_pylist(), chunk["candidates"].to_pylist()
            )
            column = pa.array(list(spans), pa.list_(_SPAN))
            yield chunk.select(["key", "n_words"]).append_column("spans", column)

    schema = f"{key_field_ddl(texts)}, n_words bigint, spans array<{_SPAN_SCHEMA}>"
    return with_candidates.mapInArrow(verify_batches, schema).select(
        "key.doc_id", "n_words", "spans"
    )


def _template_grams(templates: Sequence[Template]) -> pa.Table:
    """Return each template k-gram with its `template` index and position (`place`).

    A template shorter than k words produces a single gram.
    """
    tables = []
    for idx, template in enumerate(templates):
        words = hashing.Words.of(pa.array([template.text]), _LETTERS).hashes()
        if not len(words.values):
            raise ValueError(f"A template for {template.label} has no words")
        width = min(GRAM_WORDS, len(words.values))
        grams = hashing.hash_windows(words, width).values.view(np.int64)
        metadata = {
            "template": idx,
            "width": width,
            "n_grams": len(grams),
            "exact": template.exact,
        }
        columns = {name: np.full(len(grams), value) for name, value in metadata.items()}
        tables.append(
            pa.table({"gram": grams, "place": np.arange(len(grams)), **columns})
        )
    if not 0 < sum(map(len, tables)) <= MAX_TEMPLATE_GRAMS:
        raise ValueError(
            f"A scan takes templates of 1 to {MAX_TEMPLATE_GRAMS} words in all"
        )
    return pa.concat_tables(tables)


def _document_grams(texts: DataFrame, template_grams: pa.Table) -> DataFrame:
    """Return every document `gram` and its `position`, for each gram width the templates use."""
    widths = pc.unique(template_grams["width"]).to_pylist()

    def hash_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in hashing.chunk_text_batches(batches):
            words = hashing.Words.of(chunk["text"], _LETTERS).hashes()
            for width in widths:
                values, offsets = hashing.hash_windows(words, width)
                grams = hashing.to_list_array(values.view(np.int64), offsets)
                yield chunk.select(["key"]).append_column("grams", grams)

    hashed = texts.mapInArrow(
        hash_grams, f"{key_field_ddl(texts)}, grams array<bigint>"
    )
    return hashed.select("key", posexplode("grams").alias("position", "gram"))


def _find_candidates(matches: DataFrame) -> DataFrame:
    """Return the `candidates` per document `key`, each a `template` and a word range to verify."""
    group_cols = ["key", "template", "width", "n_grams", "exact"]
    diagonal = (col("position") - col("place")).alias("diagonal")
    votes = matches.groupBy(*group_cols, diagonal).agg(
        size(collect_set("place")).alias("votes")
    )
    # A diagonal that matches every gram is a complete copy and must not merge with the next copy.
    is_full_match = col("votes") == col("n_grams")
    banded = with_bands(
        votes.filter(is_full_match | ~col("exact")),
        group_cols,
        MAX_DRIFT,
        alone=is_full_match,
    )
    padding = when(is_full_match, 0).otherwise(MAX_DRIFT)
    template_length = col("n_grams") + col("width") - 1
    bands = banded.groupBy(*group_cols, "band").agg(
        greatest(F.min(col("diagonal") - padding), lit(0)).alias("start"),
        F.max(col("diagonal") + template_length + padding).alias("end"),
    )
    candidate = struct("template", "start", "end")
    return bands.groupBy("key").agg(collect_list(candidate).alias("candidates"))


def _matchable_texts(texts: DataFrame, template_grams: pa.Table) -> DataFrame:
    """Return each row's `key`, `n_words` and `text`, with a null text if no gram matches."""
    widths = pc.unique(template_grams["width"]).to_pylist()
    lookup = np.unique(template_grams["gram"].to_numpy().view(np.uint64))

    def mask_unmatched_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in hashing.chunk_text_batches(batches):
            words = hashing.Words.of(chunk["text"], _LETTERS).hashes()
            has_match = np.zeros(len(chunk), bool)
            for width in widths:
                grams, offsets = hashing.hash_windows(words, width)
                matched = (
                    lookup.take(np.searchsorted(lookup, grams), mode="clip") == grams
                )
                has_match[hashing.offsets_to_row_indices(offsets)[matched]] = True
            masked_texts = chunk["text"].take(
                pa.array(np.arange(len(chunk)), mask=~has_match)
            )
            columns = [chunk["key"], np.diff(words.bounds), masked_texts]
            yield pa.record_batch(columns, names=["key", "n_words", "text"])

    return texts.mapInArrow(
        mask_unmatched_texts, f"{key_field_ddl(texts)}, n_words bigint, text string"
    )


def _align(
    words: list[bytes], start: int, end: int, template: list[bytes]
) -> tuple[int, int, float]:
    """Align `words[start:end]` with a template; return the first and last match index and score."""
    blocks = SequenceMatcher(
        None, words[start:end], template, autojunk=False
    ).get_matching_blocks()
    if len(blocks) == 1:
        return start, start, 0.0
    first = start + blocks[0].a
    stop = start + blocks[-2].a + blocks[-2].size
    return (
        first,
        stop - 1,
        2 * sum(block.size for block in blocks) / (stop - first + len(template)),
    )


def _select_non_overlapping_spans(
    spans: list[LicenseSpan], n_words: int
) -> Iterator[LicenseSpan]:
    covered = np.zeros(n_words, bool)
    for span in sorted(spans, key=lambda span: (-span.score, span)):
        span_covered = covered[span.first_word : span.last_word + 1]
        if not span_covered.any():
            span_covered[:] = True
            yield span


def summarize_licenses(
    scan_results: DataFrame, base_templates: Sequence[int]
) -> DataFrame:
    """Summarise the spans from `scan_licenses` as a flat report.

    `n_base`, `first_word`, `last_word` (the minimum and maximum span start) and `base_labels` cover
    only the template indices in `base_templates`. `labels` and the highest `score` cover all
    templates. For rows without spans, labels are empty, positions are null and the score is 0.
    """

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    base_spans = F.filter(
        "spans", lambda span: span["template"].isin(list(base_templates))
    )
    return scan_results.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels(col("base")).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )
