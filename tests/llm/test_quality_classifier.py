import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from edgewright.llm import quality_classifier
from edgewright.llm.feature_scales import feature_scales
from edgewright.llm.ordinal import SparseRows, fit_ordinal
from edgewright.llm.quality_classifier import (
    grade_documents,
    select_by_grade,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import to_multiset, table

GRADES = (1, 3, 5)


def make_graded_text(grade: int, seed: int) -> str:
    """Generate synthetic text: grade 1 is uppercase with "!!", and grade 3 has two insults."""
    text = generate_text(60 + seed % 50, seed)
    return {1: text.upper().replace(" ", "!! "), 3: f"nitwit {text} dolt", 5: text}[
        grade
    ]


def make_ratings_df(spark, rows):
    return table(spark, "doc_id bigint, grade int", rows)


@pytest.fixture(scope="module")
def graded(spark):
    return make_documents_df(
        spark, [(n, make_graded_text(GRADES[n % 3], n)) for n in range(600)]
    )


@pytest.fixture(scope="module")
def model(spark, graded):
    train_ratings = [(n, GRADES[n % 3]) for n in range(300)]
    edge_cases = [(None, 1), (5, None), (10**6, 1), *train_ratings[:20]]
    return train_quality_model(
        with_conflicting_columns(graded),
        make_ratings_df(spark, train_ratings + edge_cases),
    )


def test_fit_ordinal_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [2, -1, 0]
    thresholds = [-2, 0.5, 1]
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    matrix = SparseRows(
        np.tile(range(3), len(features)), features.ravel(), np.arange(0, 60_001, 3)
    )
    fitted_weights, fitted_thresholds = fit_ordinal(matrix, ranks, 3, penalty=0.01)
    assert fitted_weights == pytest.approx(weights, abs=0.1)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.1)


def test_grades_held_out_documents_accurately(graded, model):
    predictions = grade_documents(
        graded.where("doc_id >= 300"), model, min_grade=5
    ).toPandas()
    true_grades = np.array(GRADES)[predictions.doc_id % 3]
    assert (abs(predictions.expected_grade - true_grades) < 1).mean() >= 0.98
    assert (predictions.kept == (true_grades == 5)).mean() >= 0.98


def test_learns_rare_words_from_small_training_set():
    # Synthetic data: in 10% of the texts, 2% of the words come from a list of ten offensive words.
    rng = np.random.default_rng(0)
    vocabulary = generate_words(5000, "plain")
    offensive_words = generate_words(10, "rude")
    zipf_weights = 1 / np.arange(1, len(vocabulary) + 1)
    grades, texts = np.tile([1, 3, *[5] * 8], 140), []
    for grade in grades:
        word_ids = rng.choice(
            len(vocabulary), rng.integers(150, 600), p=zipf_weights / zipf_weights.sum()
        )
        insults = rng.choice(offensive_words, len(word_ids) // 50 * (grade == 3))
        separator = "!! " if grade == 1 else " "
        texts.append(
            separator.join([*(vocabulary[word_id] for word_id in word_ids), *insults])
        )
    train_features = quality_classifier.text_features(pa.array(texts[:400]))
    test_features = quality_classifier.text_features(pa.array(texts[400:]))
    fitted_model = quality_classifier.fit_quality_model(
        train_features, grades[:400], quality_classifier.L2_PENALTY
    )
    tail_probs = quality_classifier.predict(
        fitted_model, test_features, min_grade=5
    ).field("tail_probability")
    keep_rate = {
        grade: (tail_probs.to_numpy()[grades[400:] == grade] >= 0.5).mean()
        for grade in GRADES
    }
    assert keep_rate[1] == 0 and keep_rate[3] <= 0.05 and keep_rate[5] >= 0.99


def test_does_not_overfit_to_footer_of_high_quality_texts():
    footer = "\nsubscribe to our weekly letter"
    grades = np.tile([1, 5], 50)
    texts = [
        make_graded_text(grade, n) + footer * int(grade == 5)
        for n, grade in enumerate(grades)
    ]
    train_features = quality_classifier.text_features(pa.array(texts))
    fitted_model = quality_classifier.fit_quality_model(
        train_features, grades, quality_classifier.L2_PENALTY
    )
    footer_swapped = pa.array(
        [make_graded_text(5, 1000), make_graded_text(1, 1001) + footer]
    )
    predictions = quality_classifier.predict(
        fitted_model, quality_classifier.text_features(footer_swapped), 5
    )
    assert list(predictions.field("tail_probability").to_numpy() >= 0.5) == [
        True,
        False,
    ]


def test_feature_scales_select_informative_features_and_normalize_units():
    # Column 0 is in every row, 1 and 2 are only in the lower grade, and 3 is in a single row.
    low_grade_row = {0: 1, 1: 0.01, 2: 1}
    high_grade_row = {0: 1}
    rows = [low_grade_row | {3: 1}, *[low_grade_row] * 49, *[high_grade_row] * 50]
    matrix = SparseRows(
        np.array([column for row in rows for column in row]),
        np.array([value for row in rows for value in row.values()]),
        np.cumsum([0, *map(len, rows)]),
    )
    scales = feature_scales(matrix, np.repeat([0, 1], 50), n_columns=5)
    assert list(np.flatnonzero(scales)) == [1, 2]
    assert scales[1] == pytest.approx(100 * scales[2], rel=1e-3)


def test_tail_probability_decreases_as_min_grade_increases(graded, model):
    offensive_doc = graded.where("doc_id = 301")
    tail_probs = [
        grade_documents(offensive_doc, model, grade).first().tail_probability
        for grade in (1, 2, 4, 6)
    ]
    assert 1 == tail_probs[0] > tail_probs[1] > 0.5 > tail_probs[2] > tail_probs[3] == 0


def test_edge_case_rows_are_graded_and_selected_unmodified(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (-7, make_graded_text(1, 0))])
    )
    predictions = grade_documents(docs, model, min_grade=5).collect()
    assert all(1 <= row.expected_grade <= 5 for row in predictions)
    expected = [
        row
        for row, prediction in zip(docs.collect(), predictions, strict=True)
        if prediction.kept
    ]
    assert [row.doc_id for row in expected].count(-7) == 3
    assert to_multiset(select_by_grade(docs, model, min_grade=5)) == to_multiset(
        expected
    )


def test_training_respects_max_examples(spark, graded):
    ratings = graded.select("doc_id", col("doc_id").alias("grade"))
    assert len(train_quality_model(graded, ratings, max_examples=7).grades) == 7


@pytest.mark.parametrize(
    ("ratings", "verdict"),
    [
        ([], (None, None, True)),
        ([(1, 2)], (2, 0, False)),
        ([(1, 2), (1, 4)], (3, 0.5, True)),
    ],
    ids=["no ratings", "one grade", "a tie"],
)
def test_handles_degenerate_training_sets(spark, ratings, verdict):
    docs = make_documents_df(spark, [(1, None)])
    fitted_model = train_quality_model(docs, make_ratings_df(spark, ratings))
    assert to_multiset(grade_documents(docs, fitted_model, min_grade=3)) == to_multiset(
        [(1, *verdict)]
    )


def test_empty_input_returns_no_grades(spark, model):
    assert (
        grade_documents(make_documents_df(spark, []), model, min_grade=5).collect()
        == []
    )
