"""The damped local trend model with Student-t errors, fit by iteratively reweighted least squares.

Outliers are downweighted, not replaced. The larger a day's residual, the lower its weight in the
regression (Lange et al. 1989) and in the local state update (Harvey and Luati 2014). Such a filter
cannot track a sudden change, so an extreme deviation that persists is treated as a level shift,
and the local level is reset to it.

Arrays are indexed by series on the first axis and by smoothing rate pair on the second.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from metricloom.operators.kernels import damped_trend
from metricloom.operators.kernels.damped_trend import ALPHAS, BETAS, DAMPING, RESPONSE

# Degrees of freedom of the Student-t errors, and that distribution's 95% and 99.5% quantiles.
FREEDOM = 4
QUANTILE_95 = 2.131847
EXTREME = 4.604095
# A jump is a level shift if over half of it persists on this many of the next 2 * LASTING - 1 days.
# That is longer than a week-long campaign plus one volatile day on either side.
LASTING = 10
# Minimum noise scale as a fraction of the median magnitude, so flat series tolerate small changes.
MIN_NOISE_FRACTION = 0.01

_PASSES, _NOISE_STEPS = 8, 8


class _FilterResult(NamedTuple):
    """Each column's one-step errors and final local state, plus a level shift flag per day."""

    errors: np.ndarray
    local_level: np.ndarray
    local_slope: np.ndarray
    is_shift: np.ndarray


def fit(
    values: np.ndarray,
    loglinear: np.ndarray,
    *regressors: np.ndarray,
    signs: Sequence[int] | None = None,
) -> dict:
    """Fit each series and return the ``damped_trend.fit`` fields plus a daily ``is_extreme`` flag.

    ``noise_sd`` is the scale of the errors. Its estimator ensures that fewer than a quarter of the
    days have errors beyond ``EXTREME`` times that scale.
    """
    columns, centre, scale = damped_trend.standardize_columns(
        values, loglinear, *regressors
    )
    priors = damped_trend.prior_precision(len(regressors))
    n_days = values.shape[1]
    median_abs = np.median(abs(values), axis=1) / damped_trend.safe_scale(
        scale[:, RESPONSE]
    )
    min_noise = np.maximum(
        (MIN_NOISE_FRACTION * median_abs[:, None]) ** 2,
        1e-6 * (median_abs[:, None] == 0),
    )
    parameters, noise = _initial_estimate(columns, min_noise)

    for _ in range(_PASSES):
        filtered = _run_robust_filter(columns, parameters, noise)
        weights = _day_weights(
            _model_errors(filtered, parameters) ** 2 / noise[..., None]
        )
        products = filtered.errors * weights[..., None, :] @ filtered.errors.mT
        parameters, precision = damped_trend.solve_map_estimate(
            products / noise[..., None, None], priors, signs
        )
        sq_errors = _model_errors(filtered, parameters) ** 2
        for _ in range(_NOISE_STEPS):
            weighted_sse = np.vecdot(
                _day_weights(sq_errors / noise[..., None]), sq_errors
            )
            noise = np.maximum(weighted_sse / max(n_days - 2, 1), min_noise)

    filtered = _run_robust_filter(columns, parameters, noise)
    scaled_sq_errors = _model_errors(filtered, parameters) ** 2 / noise[..., None]
    deviance = n_days * np.log(noise) + (FREEDOM + 1) * np.log1p(
        scaled_sq_errors / FREEDOM
    ).sum(axis=-1)
    mode = damped_trend.build_posterior_mode(parameters, precision, deviance, priors)
    state = filtered.local_level, filtered.local_slope
    problem = damped_trend.RegressionProblem(
        n_days, centre, scale, products, *state, priors
    )
    is_extreme = (scaled_sq_errors > EXTREME**2) & ~filtered.is_shift
    model = damped_trend.describe(problem, mode, noise, loglinear)
    return model | {"is_extreme": is_extreme[mode.best]}


def _initial_estimate(
    columns: np.ndarray, min_noise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Initialize a flat model at the first week's median, with noise from first differences."""
    response = columns[..., RESPONSE]
    parameters = np.zeros((len(columns), len(ALPHAS), columns.shape[-1]))
    parameters[..., damped_trend.ONES] = np.median(
        response[:, :7], axis=1, keepdims=True
    )
    diffs = np.diff(response, prepend=response[:, :1])
    noise = np.maximum(
        np.quantile(diffs**2, 0.75, axis=1, keepdims=True, method="lower"), min_noise
    )
    return parameters[..., :RESPONSE], noise.repeat(len(ALPHAS), axis=1)


def _run_robust_filter(
    columns: np.ndarray, parameters: np.ndarray, noise: np.ndarray
) -> _FilterResult:
    """Smooth every column, adapting each day's gain to the model's one-step error."""
    column_weights = damped_trend.column_weights(parameters)
    residuals = column_weights @ columns.mT
    level, slope = np.zeros((2, *column_weights.shape))
    errors = np.empty((*column_weights.shape, columns.shape[1]))
    is_shift = np.empty(residuals.shape, bool)
    for day in range(columns.shape[1]):
        slope *= DAMPING
        level += slope
        errors[..., day] = column_errors = columns[:, None, day] - level
        error = np.vecdot(column_errors, column_weights)
        scaled_sq_error = error**2 / noise

        future_changes = (
            residuals[..., day : day + 2 * LASTING - 1] - residuals[..., [day]]
        )
        persists = future_changes * error[..., None] > -(error[..., None] ** 2) / 2
        is_shift[..., day] = shift_mask = (scaled_sq_error > EXTREME**2) & (
            persists.sum(axis=-1) >= LASTING
        )
        gain = ALPHAS * np.minimum(_day_weights(scaled_sq_error), 1)
        level += np.where(shift_mask, 1, gain)[..., None] * column_errors
        slope += np.where(shift_mask, 0, gain * BETAS)[..., None] * column_errors
    return _FilterResult(errors, level, slope, is_shift)


def _model_errors(filtered: _FilterResult, parameters: np.ndarray) -> np.ndarray:
    return (damped_trend.column_weights(parameters)[..., None, :] @ filtered.errors)[
        ..., 0, :
    ]


def _day_weights(sizes: np.ndarray) -> np.ndarray:
    """Return each day's expected precision, given its squared standardized error in ``sizes``."""
    return (FREEDOM + 1) / (FREEDOM + sizes)
