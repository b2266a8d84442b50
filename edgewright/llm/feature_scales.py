"""Scale sparse features by how well they predict the grade, before fitting a regularised model.

With a uniform penalty, the weight due to a few slurs is spread over the hundreds of rare words that
co-occur with them, and their small values would need larger weights than the penalty allows.
Scaling a feature up reduces its effective penalty. The scale is the product of the confidence that
the feature is associated with a grade and its log-count ratio (Wang and Manning, 2012).

A few words can indicate low quality, but not high quality: a footer shared by highly rated texts
must not become a requirement for a good grade. So only features associated with low grades are
also divided by their typical (root mean square) value.
"""

import numpy as np

from edgewright.llm.ordinal import SparseRows

# The chi-square statistic at which a feature's confidence is 0.5. With some hundred thousand rare
# words, values up to about this size occur by chance.
_SIGNIFICANCE_THRESHOLD = 40
_MIN_CONFIDENCE = 0.02


def feature_scales(rows: SparseRows, ranks: np.ndarray, n_columns: int) -> np.ndarray:
    """Return a scale per column, with 0 for uninformative features and those seen in only one row.

    Values must be positive. `ranks` holds each row's zero-based grade index and must contain at
    least two distinct values.
    """
    sums = np.zeros((ranks.max() + 1, n_columns), np.float32)
    sum_sq, doc_freq = np.zeros((2, n_columns), np.float32)
    for rank, start, end in zip(ranks, rows.bounds, rows.bounds[1:]):
        columns = rows.columns[start:end]
        values = rows.values[start:end]
        sums[rank, columns] += values
        sum_sq[columns] += values**2
        doc_freq[columns] += 1
    active = np.flatnonzero(doc_freq > 1)
    sums = sums[:, active].astype(np.float64)
    sum_sq = sum_sq[active]
    class_sizes = np.bincount(ranks)
    rms = np.sqrt(sum_sq / doc_freq[active])
    confidence = _association_confidence(sums, sum_sq, class_sizes)
    is_low_grade = np.arange(len(class_sizes)) @ sums < ranks.mean() * sums.sum(axis=0)
    scales = np.zeros(n_columns, np.float32)
    scales[active] = (
        (confidence >= _MIN_CONFIDENCE)
        * confidence
        * _max_log_count_ratio(sums / rms, class_sizes)
    )
    scales[active[is_low_grade]] /= rms[is_low_grade]
    return scales


def _association_confidence(
    sums: np.ndarray, sum_sq: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Return the confidence, from 0 to 1, that each feature is associated with some grade.

    `class_sizes` holds the number of rows per grade.
    """
    totals = sums.sum(axis=0)
    priors = class_sizes[:, None] / class_sizes.sum()
    scatter = np.maximum(sum_sq - totals**2 / class_sizes.sum(), 1e-3 * sum_sq)
    chi_square = ((sums - priors * totals) ** 2 / (priors * (1 - priors))).max(
        axis=0
    ) / scatter
    threshold = min(_SIGNIFICANCE_THRESHOLD, class_sizes.sum() / 2)
    return chi_square**3 / (chi_square**3 + threshold**3)


def _max_log_count_ratio(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return each feature's largest absolute smoothed log-count ratio over all grade thresholds."""
    below = np.cumsum(counts[:-1], axis=0)
    prior = np.cumsum(class_sizes[:-1])[:, None] / class_sizes.sum()
    above = counts.sum(axis=0) - below
    return np.abs(np.log1p(below / prior) - np.log1p(above / (1 - prior))).max(axis=0)
