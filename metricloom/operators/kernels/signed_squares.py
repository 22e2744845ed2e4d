"""Least squares with sign constraints, by an active-set method (Lawson and Hanson 1974)."""

import numpy as np

# A gradient below this fraction of its terms' total magnitude is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-13


def bounded_mode(
    precision: np.ndarray, rhs: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Return the x that minimizes x'Px / 2 - rhs'x subject to signs * x >= 0.

    Leading axes index independent problems, and a sign of 0 means unconstrained. Each step moves
    toward the optimum over the free parameters. If one would violate its constraint, the step stops
    there and fixes it at 0. Otherwise the fixed parameter with the steepest descent is freed.
    """
    shape, n_parameters = rhs.shape, len(signs)
    precision = precision.reshape(-1, n_parameters, n_parameters)
    rhs = rhs.reshape(-1, n_parameters)
    x = np.zeros_like(rhs)
    is_free = np.ones(rhs.shape, bool)
    unsolved = np.arange(len(rhs))
    # No step increases the objective, so only rounding error could cause cycling.
    for _ in range(20 * n_parameters):
        step = _active_set_step(
            precision[unsolved], rhs[unsolved], signs, x[unsolved], is_free[unsolved]
        )
        has_changed = (step[1] != is_free[unsolved]).any(axis=1)
        x[unsolved], is_free[unsolved] = step
        if not len(unsolved := unsolved[has_changed]):
            break
    return x.reshape(shape)


def _active_set_step(
    precision: np.ndarray,
    rhs: np.ndarray,
    signs: np.ndarray,
    x: np.ndarray,
    is_free: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    system = np.where(
        is_free[:, :, None] & is_free[:, None], precision, np.eye(len(signs))
    )
    candidate = np.linalg.solve(system, (rhs * is_free)[..., None])[..., 0]
    is_infeasible = candidate * signs < 0
    step_limits = np.divide(x, x - candidate, out=np.ones_like(x), where=is_infeasible)
    step_size = step_limits.min(axis=1, keepdims=True)
    x = np.where(step_size < 1, x + step_size * (candidate - x), candidate)
    is_free = is_free & ~(is_infeasible & (step_limits == step_size)) & (x * signs >= 0)
    x = x * is_free

    terms = precision * x[:, None]
    descent = signs * (rhs - terms.sum(axis=2)) - _ROUNDING_TOLERANCE * (
        abs(rhs) + abs(terms).sum(axis=2)
    )
    descent = np.where(is_free | is_infeasible.any(axis=1, keepdims=True), 0, descent)
    is_steepest = np.arange(len(signs)) == descent.argmax(axis=1, keepdims=True)
    return x, is_free | (is_steepest & (descent > 0))
