"""A document quality classifier using ordinal regression on hashed text features.

The model is trained on a bounded sample of rated documents. Scoring is a single pass with no
shuffle: the fixed-size weight vector is broadcast, and each task computes every document's
expected grade and its probability of meeting the minimum grade.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    xxhash64,
)

from edgewright.llm import hashing
from edgewright.llm.expressions import ASCII_WHITESPACE
from edgewright.llm.feature_scales import feature_scales
from edgewright.llm.ordinal import SparseRows, fit_ordinal, linear_scores, sigmoid

FEATURE_BITS = 20
MAX_EXAMPLES = 10_000
L2_PENALTY = 0.3

_WORDS = hashing.build_translation_table(ASCII_WHITESPACE + string.punctuation)
_SHAPES = hashing.build_translation_table(
    ASCII_WHITESPACE,
    dict.fromkeys(string.ascii_lowercase, "a")
    | dict.fromkeys(string.ascii_uppercase, "A")
    | dict.fromkeys(string.digits, "0"),
)[:128].ljust(256, b"x")
_STEM_BYTES = (4, 6)
_REPEAT_WINDOW = 3
_REPEAT_COLUMN = 0


class QualityModel(NamedTuple):
    """Shared `weights` by feature hash, ascending `grades`, and the `thresholds` between grades."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def text_features(texts: pa.Array) -> SparseRows:
    """Extract hashed features from full texts, with values `sqrt(feature count / word count)`.

    The features are lowercased words, their stems, word shapes (such as `Aaaa,` or `AAA!!`), and
    a count of word trigrams that already appeared earlier in the text.
    """
    tokens = hashing.Words.of(pc.utf8_lower(texts), _WORDS)
    words = tokens.hashes()
    stems = [tokens.stems(n_bytes).hashes() for n_bytes in _STEM_BYTES]
    shapes = hashing.Words.of(texts, _SHAPES).hashes()
    ngrams = hashing.hash_windows(words, _REPEAT_WINDOW)

    def pack_row_and_hash(
        hashes: np.ndarray, offsets: np.ndarray, bits: int
    ) -> np.ndarray:
        return hashing.offsets_to_row_indices(offsets) << bits | (
            hashes >> (64 - bits)
        ).view(np.int64)

    sorted_ngrams = np.sort(pack_row_and_hash(*ngrams, 40))
    repeat_rows = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]] >> 40
    occurrences = (
        pack_row_and_hash(*words, FEATURE_BITS),
        *[
            pack_row_and_hash(hashes << FEATURE_BITS, offsets, FEATURE_BITS)
            for hashes, offsets in stems
        ],
        pack_row_and_hash(~shapes.values, shapes.bounds, FEATURE_BITS),
        repeat_rows << FEATURE_BITS | _REPEAT_COLUMN,
    )
    packed_indices, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    rows = packed_indices >> FEATURE_BITS
    columns = packed_indices & (1 << FEATURE_BITS) - 1
    values = np.sqrt(counts / np.diff(shapes.bounds)[rows])
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseRows(columns.astype(np.int32), values.astype(np.float32), offsets)


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = L2_PENALTY,
) -> QualityModel:
    """Train the model on documents (`doc_id`, `text`) and `ratings` (`doc_id`, numeric `grade`).

    At most `max_examples` rated rows are sampled by id hash, and only their features are collected
    to the driver. Ratings that contain a null or match no document are ignored. Duplicate rows
    count once, and each distinct grade for a document is a separate example.
    """
    sample_order = [xxhash64("doc_id"), "doc_id", "grade"]
    valid_ratings = ratings.select("doc_id", "grade").dropna().distinct()
    sampled = (
        valid_ratings.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    rated_docs = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    examples = rated_docs.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    features, grades = _collect_features(examples)
    pa.default_memory_pool().release_unused()
    return fit_quality_model(features, grades, penalty)


def _collect_features(examples: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect the examples' features and grades in an order independent of partitioning."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in hashing.chunk_text_batches(batches):
            columns, values, offsets = text_features(chunk["text"])
            arrays = [
                hashing.to_list_array(columns, offsets),
                hashing.to_list_array(values, offsets),
            ]
            names = ["lot", "grade", "columns", "values"]
            yield pa.record_batch([chunk["lot"], chunk["grade"], *arrays], names=names)

    inputs = examples.selectExpr(
        "xxhash64(doc_id, grade) AS lot", "double(grade) AS grade", "text"
    )
    schema = "lot bigint, grade double, columns array<int>, values array<float>"
    table = inputs.mapInArrow(extract_features, schema).toArrow()
    order = np.argsort(table["lot"].to_numpy())

    def flatten_column(name: str, dtype: type) -> np.ndarray:
        arrays = [scalar.values.to_numpy() for scalar in table[name]]
        return np.concatenate([np.zeros(0, dtype), *[arrays[row] for row in order]])

    offsets = hashing.lengths_to_offsets(
        pc.list_value_length(table["columns"]).to_numpy()[order]
    )
    features = SparseRows(
        flatten_column("columns", np.int32),
        flatten_column("values", np.float32),
        offsets,
    )
    return features, table["grade"].to_numpy()[order]


def fit_quality_model(
    features: SparseRows, ratings: np.ndarray, penalty: float
) -> QualityModel:
    """Fit the model to features. With fewer than two distinct grades, all weights are zero."""
    grades, labels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if len(grades) < 2:
        return QualityModel(weights, grades, np.zeros(0))
    scales = feature_scales(features, labels, len(weights))
    feature_mask = scales > 0
    entry_mask = feature_mask[features.columns]
    columns = features.columns[entry_mask]
    scaled_features = SparseRows(
        (np.cumsum(feature_mask, dtype=np.int32) - 1)[columns],
        features.values[entry_mask] * scales[columns],
        hashing.lengths_to_offsets(
            [
                np.count_nonzero(row)
                for row in np.split(entry_mask, features.bounds[1:-1])
            ]
        ),
    )
    fitted_weights, thresholds = fit_ordinal(
        scaled_features, labels, feature_mask.sum(), penalty
    )
    weights[feature_mask] = fitted_weights * scales[feature_mask]
    return QualityModel(weights, grades, thresholds)


def predict(
    model: QualityModel, features: SparseRows, min_grade: float
) -> pa.StructArray:
    """Predict each row's `expected_grade` and `tail_probability`, or P(grade >= `min_grade`)."""
    names = ["expected_grade", "tail_probability"]
    scores = linear_scores(features, model.weights)
    if not len(model.grades):
        return pa.StructArray.from_arrays(
            [pa.nulls(len(scores), pa.float64())] * 2, names
        )
    tail_probs = sigmoid(
        scores[:, None] - np.array([-np.inf, *model.thresholds, np.inf])
    )
    expected_grades = (-np.diff(tail_probs) * model.grades).sum(axis=1)
    min_grade_probs = tail_probs[:, np.searchsorted(model.grades, min_grade)]
    return pa.StructArray.from_arrays(
        [pa.array(expected_grades), pa.array(min_grade_probs)], names
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Score each input row, returning `doc_id`, `expected_grade`, `tail_probability` and `kept`.

    A document is kept if its probability of meeting `min_grade` is at least `min_probability`.
    Texts are never truncated. Null or empty texts have no features and are scored from the
    thresholds alone. A model trained on no ratings predicts nulls and keeps every row. Duplicate
    rows get identical results, other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select("doc_id", _prediction(docs.sparkSession, model, min_grade))
    return scored.select(
        "doc_id", "prediction.*", _is_kept(min_probability).alias("kept")
    )


def select_by_grade(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Filter to the rows that `grade_documents` keeps, preserving all columns unchanged."""
    prediction = _prediction(docs.sparkSession, model, min_grade)
    scored = docs.select(struct("*").alias("row"), prediction)
    return scored.filter(_is_kept(min_probability)).select("row.*")


def _prediction(spark: SparkSession, model: QualityModel, min_grade: float) -> Column:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @arrow_udf("expected_grade double, tail_probability double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_model.value)
        chunks = hashing.chunk_text_batches([pa.record_batch([texts], names=["text"])])
        return pa.concat_arrays(
            [
                predict(local_model, text_features(chunk["text"]), min_grade)
                for chunk in chunks
            ]
        )

    return predict_batch("text").alias("prediction")


def _is_kept(min_probability: float) -> Column:
    return coalesce(col("prediction.tail_probability") >= min_probability, lit(True))
