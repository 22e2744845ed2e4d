"""The damped local trend model (Ng et al. 2020, arXiv:2004.08492) with Gaussian errors.

    value = global_level + global_slope * clock(day) + coefficients . regressors + local component

The local component is damped exponential smoothing. For fixed smoothing rates its one-step errors
are linear in all other parameters, so each pair of rates is a small Bayesian regression. Priors
apply to standardized data, which makes the fit scale-invariant. Outliers are not downweighted.

Arrays are indexed by series on the first axis and, where applicable, by rate pair on the second.
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

from metricloom.operators.kernels.signed_squares import bounded_mode

DAMPING = 0.8
# Search grid of smoothing rates for the local level (alpha) and the local slope (beta).
ALPHAS, BETAS = np.array(
    list(product((0.02, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9), (0.02, 0.1, 0.3)))
).T

# Standard deviations of the zero-mean priors.
LEVEL_PRIOR = 1.0
SLOPE_PRIOR = 0.5
COEFFICIENT_PRIOR = 1.0
# Noise variance floor; avoids division by zero and log(0) when a model fits exactly.
LEAST_NOISE = 1e-10

# Column layout of the regression. Every column except the response has a parameter.
REGRESSORS = slice(-3)
ONES = -3
CLOCK = -2
RESPONSE = -1


class RegressionProblem(NamedTuple):
    """Statistics of the standardized columns after smoothing with every pair of rates."""

    days: int
    centre: np.ndarray
    scale: np.ndarray
    error_products: np.ndarray
    local_level: np.ndarray
    local_slope: np.ndarray
    prior_precision: np.ndarray


class PosteriorMode(NamedTuple):
    """The posterior mode, precision matrix and log evidence for every pair of rates."""

    parameters: np.ndarray
    precision: np.ndarray
    log_evidence: np.ndarray

    @property
    def best(self) -> tuple[np.ndarray, np.ndarray]:
        """The index of the rate pair with the highest evidence for each series."""
        return np.arange(len(self.log_evidence)), self.log_evidence.round(6).argmax(
            axis=1
        )


def fit(
    values: np.ndarray,
    loglinear: np.ndarray,
    *regressors: np.ndarray,
    signs: Sequence[int] | None = None,
) -> dict:
    """Fit each series and return its most probable rates, parameters and final local state.

    ``signs`` constrains each coefficient: 1 non-negative (default), -1 non-positive, 0 free.
    """
    problem = smooth_columns(values, loglinear, *regressors)
    mode = find_posterior_mode(problem, signs=signs)
    n_nonzero = (column_weights(mode.parameters)[..., REGRESSORS] != 0).sum(axis=-1)
    dof = np.maximum(problem.days - 2 - n_nonzero, 1)
    noise = sum_squared_errors(problem.error_products, mode.parameters) / dof
    return describe(problem, mode, noise, loglinear)


def describe(
    problem: RegressionProblem,
    mode: PosteriorMode,
    noise: np.ndarray,
    loglinear: np.ndarray,
) -> dict:
    """Return each series' model at its most probable rates, in the original units."""
    _, rate_idx = best = mode.best
    parameters = mode.parameters[best]
    response_sd = problem.scale[:, RESPONSE]
    weights = column_weights(parameters)
    slope_variance = np.linalg.inv(mode.precision[best])[:, -1, -1]
    level, slope, coefficients = unstandardize_parameters(problem, parameters[:, None])
    return {
        "alpha": ALPHAS[rate_idx],
        "beta": BETAS[rate_idx],
        "global_level": level[:, 0],
        "global_slope": slope[:, 0],
        "coefficients": coefficients[:, 0],
        "local_level": np.vecdot(problem.local_level[best], weights) * response_sd,
        "local_slope": np.vecdot(problem.local_slope[best], weights) * response_sd,
        "noise_sd": np.sqrt(noise[best]) * response_sd,
        "slope_sd": np.sqrt(slope_variance)
        * response_sd
        / safe_scale(problem.scale[:, CLOCK]),
        "response_mean": problem.centre[:, RESPONSE],
        "response_sd": problem.scale[:, RESPONSE],
        "regressor_means": problem.centre[:, REGRESSORS],
        "regressor_sds": problem.scale[:, REGRESSORS],
        "days": np.full(len(response_sd), problem.days, np.int32),
        "loglinear": loglinear,
    }


def standardize_columns(
    values: np.ndarray, loglinear: np.ndarray, *regressors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the standardized columns with their means and scales. Constant inputs become 0."""
    days = np.arange(values.shape[1])
    trend_time = np.where(loglinear[:, None], np.log1p(days), days)
    columns = np.stack(
        [*regressors, np.zeros_like(values), trend_time, values], axis=-1
    )
    centre, scale = _mean_and_sd(columns)
    columns = (
        (columns - centre[:, None]) / safe_scale(scale)[:, None] * (scale > 0)[:, None]
    )
    columns[..., ONES] = 1
    return columns, centre, scale


def prior_precision(regressors: int) -> np.ndarray:
    """Return the prior precision of each parameter, given the number of regressors."""
    return np.array([*[COEFFICIENT_PRIOR] * regressors, LEVEL_PRIOR, SLOPE_PRIOR]) ** -2


def smooth_columns(
    values: np.ndarray, loglinear: np.ndarray, *regressors: np.ndarray
) -> RegressionProblem:
    """Standardize the columns and apply damped exponential smoothing to each."""
    n_series, n_days = values.shape
    columns, centre, scale = standardize_columns(values, loglinear, *regressors)
    level, slope = np.zeros((2, n_series, len(ALPHAS), columns.shape[-1]))
    errors = np.empty((n_days, *level.shape))
    for day in range(n_days):
        slope *= DAMPING
        level += slope
        errors[day] = columns[:, None, day] - level
        level += ALPHAS[:, None] * errors[day]
        slope += (ALPHAS * BETAS)[:, None] * errors[day]
    errors = np.ascontiguousarray(np.moveaxis(errors, 0, -1))
    priors = prior_precision(len(regressors))
    return RegressionProblem(
        n_days, centre, scale, errors @ errors.mT, level, slope, priors
    )


def find_posterior_mode(
    problem: RegressionProblem, power: float = 1.0, signs: Sequence[int] | None = None
) -> PosteriorMode:
    """Compute the posterior's Laplace approximation, with the likelihood raised to ``power``."""
    noise = _estimate_ols_variance(problem)
    scaled_products = problem.error_products * (power / noise)[..., None, None]
    parameters, precision = solve_map_estimate(
        scaled_products, problem.prior_precision, signs
    )
    scaled_sse = sum_squared_errors(problem.error_products, parameters) / noise
    deviance = power * (problem.days * np.log(noise) + scaled_sse)
    return build_posterior_mode(
        parameters, precision, deviance, problem.prior_precision
    )


def solve_map_estimate(
    scaled_products: np.ndarray, priors: np.ndarray, signs: Sequence[int] | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the MAP estimate and its precision from error products divided by noise variance."""
    precision = scaled_products[..., :RESPONSE, :RESPONSE] + np.diag(priors)
    constraints = np.array([*(signs or [1] * (len(priors) - 2)), 0, 0])
    return (
        bounded_mode(precision, scaled_products[..., :RESPONSE, RESPONSE], constraints),
        precision,
    )


def build_posterior_mode(
    parameters: np.ndarray,
    precision: np.ndarray,
    deviance: np.ndarray,
    priors: np.ndarray,
) -> PosteriorMode:
    """Build a ``PosteriorMode``, computing the log evidence from the deviance at the mode."""
    cost = deviance + parameters**2 @ priors + np.linalg.slogdet(precision).logabsdet
    return PosteriorMode(parameters, precision, -cost / 2)


def sum_squared_errors(
    error_products: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Return the sum of squared one-step errors for the given parameters."""
    weights = column_weights(parameters)
    return np.maximum(np.einsum("...i,...ij,...j", weights, error_products, weights), 0)


def unstandardize_parameters(
    problem: RegressionProblem, parameters: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return global level, slope and coefficients in original units for each parameter vector.

    The level refers to the first day, with the regressors at their means.
    """
    scale = problem.scale[:, None]
    centre = problem.centre[:, None]
    effects = -column_weights(parameters) * scale[..., [RESPONSE]] / safe_scale(scale)
    level = (
        centre[..., RESPONSE]
        + effects[..., ONES]
        - effects[..., CLOCK] * centre[..., CLOCK]
    )
    # Adding zero turns a coefficient of -0.0 into 0.0.
    return level, effects[..., CLOCK], effects[..., REGRESSORS] + 0.0


def column_weights(parameters: np.ndarray) -> np.ndarray:
    """Return each column's weight in the residual, which is the response minus all other terms."""
    return np.concatenate([-parameters, np.ones_like(parameters[..., :1])], axis=-1)


def safe_scale(scale: np.ndarray) -> np.ndarray:
    """Replace the zero scale of constant columns with 1 to avoid division by zero."""
    return np.where(scale > 0, scale, 1)


def _mean_and_sd(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    has_variance = np.ptp(columns, axis=1) > 0
    return (
        columns.mean(axis=1),
        columns.std(axis=1, ddof=int(columns.shape[1] > 1)) * has_variance,
    )


def _estimate_ols_variance(problem: RegressionProblem) -> np.ndarray:
    """Estimate the noise variance from the ordinary least squares residuals."""
    products = problem.error_products
    gram = products[..., :RESPONSE, :RESPONSE] + 1e-6 * np.diag(problem.prior_precision)
    parameters = np.linalg.solve(gram, products[..., :RESPONSE, [RESPONSE]])[..., 0]
    dof = np.maximum(
        problem.days - 1 - (problem.scale[:, :RESPONSE] > 0).sum(axis=1), 1
    )
    return np.maximum(
        sum_squared_errors(products, parameters) / dof[:, None], LEAST_NOISE
    )
