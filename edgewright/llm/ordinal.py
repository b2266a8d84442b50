"""Cumulative-link (proportional odds) regression on sparse rows.

All grades share one weight vector. Given ordered thresholds `t`, the probability that row `x` has
a grade above threshold `k` is `sigmoid(weights . x - t[k])`.
"""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Convergence tolerance on the relative decrease in loss per step.
TOLERANCE = 1e-5

_ROWS_PER_BLOCK = 256
_LBFGS_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-12

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SparseRows(NamedTuple):
    """A CSR matrix: row `i` is the slice `bounds[i]:bounds[i + 1]` of `columns` and `values`."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def blocks(self) -> Iterator[tuple[slice, "SparseRows"]]:
        """Yield (row slice, block) pairs, which keeps intermediate arrays small."""
        for start in range(0, len(self.bounds) - 1, _ROWS_PER_BLOCK):
            offsets = self.bounds[start : start + _ROWS_PER_BLOCK + 1]
            entries = slice(offsets[0], offsets[-1])
            block = SparseRows(
                self.columns[entries], self.values[entries], offsets - offsets[0]
            )
            yield slice(start, start + _ROWS_PER_BLOCK), block


def linear_scores(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Compute the dot product of each row with the weights."""
    is_nonempty = np.diff(features.bounds) > 0
    scores = np.zeros(len(is_nonempty))
    products = weights.take(features.columns) * features.values
    scores[is_nonempty] = np.add.reduceat(
        products, features.bounds[:-1][is_nonempty], dtype=np.float64
    )
    return scores


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_ordinal(
    features: SparseRows, labels: np.ndarray, n_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an L2 penalty on the weights.

    `labels` encodes the grades as consecutive integers from 0 and must contain at least two
    distinct values. Thresholds are parameterized as the first threshold and the logarithms of the
    gaps between them, which keeps them ordered.
    """
    n_grades = labels.max() + 1
    counts = np.bincount(labels)
    blocks = list(features.blocks())

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gaps = np.exp(params[n_features + 1 :])
        return params[:n_features], np.cumsum([params[n_features], *gaps]), gaps

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        # P(grade) = sigmoid(score - lower) * sigmoid(upper - score) * (1 - exp(lower - upper))
        weights, thresholds, gaps = unpack(params)
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        scores = np.concatenate([linear_scores(block, weights) for _, block in blocks])
        logit_below = cutpoints[labels] - scores
        logit_above = scores - cutpoints[labels + 1]
        loss = np.logaddexp(0, logit_below).sum() + np.logaddexp(0, logit_above).sum()
        loss += penalty / 2 * (weights @ weights) - counts[1:-1] @ np.log(
            -np.expm1(-gaps)
        )

        prob_below = sigmoid(logit_below)
        prob_above = sigmoid(logit_above)
        grad_scores = prob_above - prob_below
        grad_weights = penalty * weights
        for row_slice, block in blocks:
            grad_terms = (
                np.repeat(grad_scores[row_slice], np.diff(block.bounds)) * block.values
            )
            grad_weights += np.bincount(block.columns, grad_terms, n_features)
        grad_thresholds = (
            np.bincount(labels, prob_below)[1:] - np.bincount(labels, prob_above)[:-1]
        )
        grad_shifts = np.cumsum(grad_thresholds[::-1])[::-1]
        grad_log_gaps = gaps * (grad_shifts[1:] - counts[1:-1] / np.expm1(gaps))
        return loss, np.concatenate((grad_weights, grad_shifts[:1], grad_log_gaps))

    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        return unpack(minimize(objective, np.zeros(n_features + n_grades - 1)))[:2]


def minimize(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the loss converges."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    while True:
        direction = _descent_direction(gradient, history)
        step_size = 1.0
        while True:
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss <= loss + _SUFFICIENT_DECREASE * step_size * (
                gradient @ direction
            ):
                break
            step_size /= 2
            if step_size < _MIN_STEP_SIZE:
                return params
        step = step_size * direction
        grad_diff = new_gradient - gradient
        if loss - new_loss <= TOLERANCE * loss:
            return params + step
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        params = params + step
        loss = new_loss
        gradient = new_gradient


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
