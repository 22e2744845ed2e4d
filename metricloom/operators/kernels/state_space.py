"""Fit local level and local linear trend models with a Kalman filter.

    value = level + coefficients . covariates + noise
    level' = level + slope + noise * sqrt(level_ratio)
    slope' = slope + noise * sqrt(slope_ratio)

The noise variance has a closed form for given ratios (Durbin and Koopman, *Time Series Analysis
by State Space Methods*, 2.10), so fitting takes a single filter pass over a grid of ratios.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Nearly uninformative prior variance of the initial state, in units of the noise variance.
DIFFUSE_PRIOR_VARIANCE = 1e8

# (level_ratio, slope_ratio) candidates. The first grid is fine enough to come within 0.005 of
# the maximum log-likelihood on six weeks of daily data.
LEVEL_GRID = np.array([np.r_[0, np.geomspace(1e-5, 100, 255)], np.zeros(256)])
TREND_GRID = np.reshape(
    np.meshgrid(
        np.r_[0, np.geomspace(1e-3, 100, 16)], np.r_[0, np.geomspace(1e-4, 0.1, 4)]
    ),
    (2, -1),
)

# Indices into the state vector; the coefficients follow.
LEVEL, SLOPE = 0, 1


class _Design(NamedTuple):
    """Design matrices for a batch of series, with standardized covariates."""

    loadings: (
        np.ndarray
    )  # (day, state, series): observation matrix mapping states to values
    is_free: np.ndarray  # (state, series): whether a state is estimated or fixed at 0
    unscale: (
        np.ndarray
    )  # (series, reported state, state): transform back to original units


def fit(
    values: np.ndarray,
    *covariates: np.ndarray,
    trend: bool,
    most_likely: bool,
    traced: bool
) -> dict:
    """Fit each row of ``values``, in which NaN marks a missing day.

    Return the maximum likelihood model if ``most_likely``, else the likelihood-weighted mean of
    states and variances over all ratios. The state is (level, slope, coefficients...) after the
    last day. The slope is 0 without ``trend``, and a constant covariate has a coefficient of 0.
    If ``traced``, a second pass adds one-step-ahead predictions, averaged with the same weights.
    """
    is_observed = ~np.isnan(values)
    offset = np.nan_to_num(values[np.arange(len(values)), is_observed.argmax(axis=1)])
    design = _build_design(*values.shape, covariates, trend)
    grid = TREND_GRID if trend else LEVEL_GRID
    means, covariances, scaled_sse, log_det = _run_kalman_filter(
        values.T - offset, design, grid
    )

    n_free = design.is_free.sum(axis=0)[:, None]
    dof = np.maximum(is_observed.sum(axis=1, keepdims=True) - n_free, 1)
    deviance_per_dof = (
        np.log(2 * np.pi * np.maximum(scaled_sse / dof, np.finfo(float).tiny)) + 1
    )
    log_likelihood = (
        n_free * np.log(DIFFUSE_PRIOR_VARIANCE) - dof * deviance_per_dof - log_det
    ) / 2
    max_log_likelihood = log_likelihood.max(axis=1)
    if most_likely:
        weights, noise = (
            np.eye(grid.shape[1])[log_likelihood.argmax(axis=1)],
            scaled_sse / dof,
        )
    else:
        weights = np.exp(log_likelihood - max_log_likelihood[:, None])
        weights /= weights.sum(axis=1, keepdims=True)
        noise = scaled_sse / np.maximum(dof - 2, 1)

    mean = np.vecdot(means, weights)
    covariance = np.vecdot(covariances, weights * noise)
    state = np.einsum("sij,js->si", design.unscale, mean)
    state[:, LEVEL] += offset
    noise_var = np.vecdot(weights, noise)
    model = {
        "noise_var": noise_var,
        "level_step_var": (weights * noise) @ grid[LEVEL],
        "slope_step_var": (weights * noise) @ grid[SLOPE],
        "log_likelihood": np.where(noise_var > 0, max_log_likelihood, np.nan),
        "state": state,
        "covariance": np.einsum(
            "sij,jks,slk->sil", design.unscale, covariance, design.unscale
        ),
    }
    if not traced:
        return model

    def record_prediction(prediction: np.ndarray, prediction_var: np.ndarray) -> None:
        predictions.append(
            (
                np.vecdot(prediction, weights) + offset,
                np.vecdot(prediction_var, weights * noise),
            )
        )

    predictions = []
    _run_kalman_filter(values.T - offset, design, grid, record_prediction)
    return model | dict(
        zip(("expected", "expected_var"), np.moveaxis(predictions, 0, -1), strict=True)
    )


def _build_design(
    n_series: int, n_days: int, covariates: tuple[np.ndarray, ...], trend: bool
) -> _Design:
    n_reported = 2 + len(covariates)
    n_states = n_reported if trend or covariates else 1
    loadings = np.zeros((n_days, n_states, n_series))
    is_free = np.zeros((n_states, n_series), bool)
    unscale = np.tile(np.eye(n_reported, n_states), (n_series, 1, 1))
    loadings[:, LEVEL], is_free[LEVEL] = 1, True
    if trend:
        is_free[SLOPE] = True
    for i, covariate in enumerate(covariates, start=2):
        is_free[i] = np.ptp(covariate, axis=1) > 0
        centre = covariate.mean(axis=1)
        scale = np.where(is_free[i], covariate.std(axis=1), 1)
        loadings[:, i] = (covariate.T - centre) / scale
        unscale[:, i, i], unscale[:, LEVEL, i] = 1 / scale, -centre / scale
    return _Design(loadings, is_free, unscale)


def _run_kalman_filter(
    values: np.ndarray,
    design: _Design,
    grid: np.ndarray,
    on_prediction: Callable = lambda *_: None,
) -> tuple[np.ndarray, ...]:
    """Filter every series at every grid point. Each result's last two axes are (series, ratios)."""
    n_states, n_series = design.is_free.shape
    mean = np.zeros((n_states, n_series, grid.shape[1]))
    covariance = np.zeros((n_states, *mean.shape))
    covariance[range(n_states), range(n_states)] = (
        DIFFUSE_PRIOR_VARIANCE * design.is_free[:, :, None]
    )
    scaled_sse, log_det = np.zeros((2, *mean.shape[1:]))
    for day, value in enumerate(values[..., None]):
        if day and n_states > 1:
            mean[LEVEL] += mean[SLOPE]
            covariance[LEVEL] += covariance[SLOPE]
            covariance[:, LEVEL] += covariance[:, SLOPE]
            covariance[SLOPE, SLOPE] += grid[SLOPE]
        if day:
            covariance[LEVEL, LEVEL] += grid[LEVEL]
        is_observed = ~np.isnan(value)
        loading = design.loadings[day, ..., None]
        cross_cov = (covariance * loading).sum(axis=1)
        prediction = (mean * loading).sum(axis=0)
        prediction_var = (cross_cov * loading).sum(axis=0) + 1
        on_prediction(prediction, prediction_var)
        error = np.where(is_observed, value - prediction, 0)
        gain = cross_cov / prediction_var * is_observed
        mean += gain * error
        covariance -= gain[:, None] * cross_cov
        scaled_sse += error**2 / prediction_var
        log_det += np.log(prediction_var) * is_observed
    return mean, covariance, scaled_sse, log_det
