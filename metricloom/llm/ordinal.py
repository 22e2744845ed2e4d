"""The cumulative-link model (McCullagh 1980): P(grade >= k) = sigmoid(score - threshold k).

All grades share one weight vector. The model is fitted in memory on a bounded sample.
"""

from collections import deque
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from metricloom.llm.kernels import arrays
from metricloom.llm.kernels.features import SparseFeatures

# Weak L2 regularization keeps the thresholds finite when a grade has no examples.
_THRESHOLD_PENALTY = 1e-2
_STEPS = 200
_REMEMBERED_STEPS = 10
_PRECISION = 1e-4


class OrdinalModel(NamedTuple):
    """Weights for the feature buckets selected in training, and ascending grade thresholds."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: tuple[float, ...]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit(
    examples: SparseFeatures, grades: np.ndarray, levels: int, penalty: float
) -> OrdinalModel:
    """Maximize the likelihood of grades from 0 to ``levels`` - 1 under a ridge ``penalty``."""
    buckets, scales, matrix = _select_and_scale_features(examples, grades, levels)
    interior_counts = np.bincount(grades, minlength=levels)[1:-1]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        spacing, weights = np.split(params, [levels - 1])
        gaps = np.logaddexp(0, spacing[1:])
        cutpoints = np.concatenate([[-np.inf], _thresholds(spacing), [np.inf]])
        scores = matrix.times(weights)
        lower_logits = cutpoints[grades] - scores
        upper_logits = scores - cutpoints[grades + 1]
        loss = np.logaddexp(
            0, [lower_logits, upper_logits]
        ).sum() - interior_counts @ np.log(-np.expm1(-gaps))

        p_below = sigmoid(lower_logits)
        p_above = sigmoid(upper_logits)
        threshold_grad = (
            np.bincount(grades, p_below, levels)[1:]
            - np.bincount(grades, p_above, levels)[:-1]
        )
        spacing_grad = np.cumsum(threshold_grad[::-1])[::-1]
        spacing_grad[1:] += interior_counts * np.exp(-gaps) / np.expm1(-gaps)
        spacing_grad[1:] *= sigmoid(spacing[1:])
        grad_terms = np.repeat(p_above - p_below, matrix.sizes) * matrix.values
        grad = np.concatenate(
            [spacing_grad, np.bincount(matrix.buckets, grad_terms, len(weights))]
        )
        ridge_grad = np.concatenate([_THRESHOLD_PENALTY * spacing, penalty * weights])
        return loss + ridge_grad @ params / 2, grad + ridge_grad

    spacing, weights = np.split(
        minimize(objective, np.zeros(levels - 1 + len(buckets))), [levels - 1]
    )
    return OrdinalModel(buckets, weights * scales, tuple(_thresholds(spacing).tolist()))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` returns its value and gradient."""
    (value, grad), history = objective(x), deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_STEPS):
        step = -_newton_step(grad, history)
        if (
            history
            and -(step @ grad) <= _PRECISION * (1 + abs(value))
            or not grad.any()
        ):
            break
        while (trial := objective(x + step))[0] > value + 1e-4 * (step @ grad):
            step /= 2
        if (curvature := step @ (trial[1] - grad)) > 0:
            history.append((step, trial[1] - grad, curvature))
        x, (value, grad) = x + step, trial
    return x


def _newton_step(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    direction, alphas = grad.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / (grad_delta @ grad_delta)
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - grad_delta @ direction / curvature) * step
    return direction


def _thresholds(spacing: np.ndarray) -> np.ndarray:
    """Build ascending thresholds: the first is unconstrained, and the rest add softplus gaps."""
    return np.cumsum(np.append(spacing[0], np.logaddexp(0, spacing[1:])))


def _select_and_scale_features(
    examples: SparseFeatures, grades: np.ndarray, levels: int
) -> tuple[np.ndarray, np.ndarray, SparseFeatures]:
    """Return the informative buckets, their scales, and the reduced, scaled feature matrix.

    The scale is the log ratio of a bucket's frequency on the two sides of a threshold (Wang and
    Manning 2012), minus two standard errors. A rare but predictive term, such as an insult, can
    get a large weight, while the millions of words seen once or twice are dropped to avoid
    overfitting.
    """
    offsets = arrays.lengths_to_offsets(examples.sizes)
    row_slices = [slice(start, end) for start, end in pairwise(offsets)]
    counts = np.zeros(
        (levels, examples.buckets.max() + 1), np.min_scalar_type(len(row_slices))
    )
    for row_slice, grade in zip(row_slices, grades):
        counts[grade, examples.buckets[row_slice]] += 1
    candidates = np.flatnonzero(counts.sum(axis=0, dtype=counts.dtype) > 1)
    counts = counts[:, candidates].astype(float)
    scales = np.zeros(len(candidates))
    for level in range(1, levels):
        prior = (counts[level:].sum() + 1) / (counts.sum() + 2)
        high_counts = counts[level:].sum(axis=0) + 0.5 / (1 - prior)
        low_counts = counts[:level].sum(axis=0) + 0.5 / prior
        log_ratio = np.abs(np.log(high_counts / low_counts * (1 - prior) / prior))
        scales = np.maximum(
            scales, log_ratio - 2 * np.sqrt(1 / high_counts + 1 / low_counts)
        )

    selected = candidates[scales > 0]
    scales = scales[scales > 0]
    is_selected = np.zeros(examples.buckets.max() + 1, bool)
    is_selected[selected] = True
    entry_indices = np.flatnonzero(is_selected[examples.buckets])
    columns = np.searchsorted(selected, examples.buckets[entry_indices])
    sizes = np.diff(np.searchsorted(entry_indices, offsets))
    return (
        selected,
        scales,
        SparseFeatures(
            sizes, columns, examples.values[entry_indices] * scales[columns]
        ),
    )
