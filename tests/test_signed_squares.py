"""Test the active-set solver against brute-force enumeration of all active sets."""

import time
from itertools import product

import numpy as np
import pytest

from metricloom.operators.kernels import damped_trend, heavy_tails
from metricloom.operators.kernels.signed_squares import bounded_mode


def try_every_choice(precision, pull, signs):
    best_parameters = np.zeros_like(pull)
    best_objective = np.full(pull.shape[:-1], -np.inf)
    for free_mask in np.array(
        list(product(*((0, 1) if sign else (1,) for sign in signs)))
    ):
        system = precision * np.outer(free_mask, free_mask) + np.diag(1 - free_mask)
        parameters = np.linalg.solve(system, (pull * free_mask)[..., None])[..., 0]
        objective = np.vecdot(parameters, pull)
        improved = (parameters * signs >= 0).all(axis=-1) & (objective > best_objective)
        best_parameters[improved], best_objective[improved] = (
            parameters[improved],
            objective[improved],
        )
    return best_parameters


def make_least_squares_problems(size: int, num_problems: int, likeness: float):
    rng = np.random.default_rng(size)
    columns = rng.normal(size=(num_problems, size + 3, size + 1))
    columns += likeness * rng.normal(size=(num_problems, size + 3, 1))
    gram = columns.mT @ columns
    signs = rng.choice([1, 1, -1, -1, 0], size)
    return gram[:, :-1, :-1] + 1e-3 * np.eye(size), gram[:, :-1, -1], signs


@pytest.mark.parametrize("size", range(1, 9))
@pytest.mark.parametrize("likeness", [0, 30])
def test_solver_matches_brute_force_for_up_to_eight_parameters(size, likeness):
    problem = make_least_squares_problems(size, 200, likeness)
    assert bounded_mode(*problem) == pytest.approx(try_every_choice(*problem), abs=1e-7)


def test_model_fit_matches_fit_with_brute_force_solver(monkeypatch):
    rng = np.random.default_rng(1)
    regressors = rng.normal(size=(8, 20, 70))
    regressors[6], regressors[7] = regressors[0], 1
    values = np.tensordot(rng.normal(size=8), regressors, 1) + rng.normal(size=(20, 70))
    inputs = (values, np.arange(20) % 2 == 0, *regressors)
    signs = [1, -1, 0, 1, -1, 1, 1, 1]
    actual = damped_trend.fit(*inputs, signs=signs)
    monkeypatch.setattr(damped_trend, "bounded_mode", try_every_choice)
    for name, expected in damped_trend.fit(*inputs, signs=signs).items():
        assert actual[name] == pytest.approx(expected, abs=1e-7)


def test_sixty_parameter_solution_satisfies_kkt_conditions():
    precision, linear_term, signs = make_least_squares_problems(60, 50, likeness=5)
    solution = bounded_mode(precision, linear_term, signs)
    gradient = linear_term - np.vecdot(precision, solution[:, None])
    assert (solution * signs >= 0).all() and (gradient * signs < 1e-6).all()
    assert abs(gradient[solution != 0]).max() < 1e-6


@pytest.mark.parametrize(
    "fit", [damped_trend.fit, heavy_tails.fit], ids=["normal", "student"]
)
def test_thirty_sign_constrained_regressors_fit_in_under_one_second_per_series(fit):
    values, *regressors = np.random.default_rng(2).normal(size=(31, 5, 70))
    start_time = time.thread_time()
    model = fit(values, np.ones(5, bool), *regressors, signs=[1, -1] * 15)
    assert time.thread_time() - start_time < 5
    assert (model["coefficients"] * ([1, -1] * 15) >= 0).all()
