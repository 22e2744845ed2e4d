"""Damped trend model uncertainty, estimated by importance sampling around the posterior mode.

All series use common random numbers, so each result depends only on its own series and models of
the same series are directly comparable. Draws are aggregated within the task and never returned.
"""

from typing import NamedTuple

import numpy as np

from metricloom.operators.kernels import damped_trend
from metricloom.operators.kernels.damped_trend import (
    LEAST_NOISE,
    RESPONSE,
    RegressionProblem,
)

# Scale that makes the logistic proposal slightly wider than the standard normal distribution.
_LOGISTIC_WIDTH = 0.6


class _PosteriorSample(NamedTuple):
    """Weighted draws in standardized units, with the series on the first axis."""

    weights: np.ndarray
    parameters: np.ndarray
    noise: np.ndarray
    deviance: np.ndarray

    @property
    def effective_draws(self) -> np.ndarray:
        return 1 / np.vecdot(self.weights, self.weights)


def wbic(*inputs: np.ndarray, draws: int, seed: int) -> dict:
    """Compute WBIC, the mean deviance at likelihood power 1 / ln(days); NaN for a constant series."""
    problem = damped_trend.smooth_columns(*inputs)
    sample = _sample_posterior(problem, 1 / np.log(max(problem.days, 3)), draws, seed)
    response_sd = problem.scale[:, RESPONSE]
    scale_correction = (
        2 * problem.days * np.log(np.where(response_sd > 0, response_sd, np.nan))
    )
    return {
        "wbic": np.vecdot(sample.weights, sample.deviance) + scale_correction,
        "effective_draws": sample.effective_draws,
    }


def summarize(*inputs: np.ndarray, draws: int, seed: int) -> dict:
    """Summarize the posterior noise scale, global level, global slope and coefficients, in order."""
    problem = damped_trend.smooth_columns(*inputs)
    sample = _sample_posterior(problem, 1.0, draws, seed)
    noise_sd = np.sqrt(sample.noise) * problem.scale[:, [RESPONSE]]
    values = np.dstack(
        [noise_sd, *damped_trend.unstandardize_parameters(problem, sample.parameters)]
    )
    resample_idx = _sample_categorical(sample.weights, (np.arange(draws) + 0.5) / draws)
    resampled = np.take_along_axis(values, resample_idx[..., None], axis=1)
    q05, median, q95 = np.quantile(resampled, [0.05, 0.5, 0.95], axis=1)
    return {
        "mean": resampled.mean(axis=1),
        "sd": resampled.std(axis=1),
        "q05": q05,
        "median": median,
        "q95": q95,
        "effective_draws": sample.effective_draws,
    }


def _sample_posterior(
    problem: RegressionProblem, power: float, draws: int, seed: int
) -> _PosteriorSample:
    """Propose rates by evidence and parameters near the mode, then sample the noise exactly."""
    rng = np.random.default_rng(seed)
    mode = damped_trend.find_posterior_mode(problem, power)
    rate_probs = (
        0.9 * _normalize_log_weights(mode.log_evidence)
        + 0.1 / mode.log_evidence.shape[1]
    )
    rate_idx = (
        np.arange(len(rate_probs))[:, None],
        _sample_categorical(rate_probs, rng.random(draws)),
    )
    scale_tril = np.linalg.cholesky(np.linalg.inv(mode.precision)) * _LOGISTIC_WIDTH
    parameters, log_density = _propose_parameters(
        mode.parameters[rate_idx], scale_tril[rate_idx], rng
    )

    sse = damped_trend.sum_squared_errors(problem.error_products[rate_idx], parameters)
    sse += problem.days * LEAST_NOISE
    cost = power * problem.days * np.log(sse) + parameters**2 @ problem.prior_precision
    weights = _normalize_log_weights(
        -cost / 2 - np.log(rate_probs[rate_idx]) - log_density
    )
    noise = power * sse / rng.chisquare(power * problem.days, draws)
    deviance = problem.days * np.log(2 * np.pi * noise) + sse / noise
    return _PosteriorSample(weights, parameters, noise, deviance)


def _propose_parameters(
    centre: np.ndarray, scale_tril: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Draw parameters sequentially from logistic distributions, truncated at 0 for coefficients."""
    _, draws, n_parameters = centre.shape
    parameters, log_density = centre, 0.0
    for i in range(n_parameters):
        scale = scale_tril[..., i, i]
        is_coefficient = i < n_parameters - 2
        log_mass = (
            -np.logaddexp(0, -parameters[..., i] / scale) if is_coefficient else 0.0
        )
        log_sf = np.log(rng.random(draws)) + log_mass
        log_cdf = np.log1p(-np.exp(log_sf))
        parameters = parameters + scale_tril[..., i] * (log_cdf - log_sf)[..., None]
        log_density = log_density + log_cdf + log_sf - log_mass - np.log(scale)
    return parameters, log_density


def _normalize_log_weights(log_weights: np.ndarray) -> np.ndarray:
    weights = np.exp(log_weights - log_weights.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _sample_categorical(probs: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.searchsorted(cdf[:-1], uniforms) for cdf in probs.cumsum(axis=1)]
    )
