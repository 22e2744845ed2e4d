"""Test forecasts against holdout data, known parameters and a brute-force posterior."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from metricloom.jobs.forecast import forecast_activity, plan_capacity
from metricloom.operators import backtesting, forecasting
from metricloom.operators.kernels import damped_trend
from metricloom.plans import forecasts as plans
from metricloom.plans.app_calendar import (
    CONTEST_FLAG_PERIOD,
    FORECAST_TRAINING_PERIOD,
    LAUNCH,
)
from metricloom.plans.shared_sql import FEED_USERS, LOG_CTES
from tests.made_up import make_daily_views
from tests.results import query_duckdb, assert_same_rows, rows, to_pandas

CITY_KEY = ["city_id"]
DAYS = [LAUNCH + timedelta(offset) for offset in range(77)]
FLAG = np.array(
    [CONTEST_FLAG_PERIOD[0] <= date <= CONTEST_FLAG_PERIOD[1] for date in DAYS[:70]],
    int,
)
DAU = np.random.default_rng(7).integers(5, 25, 70)
ACTIVITY = 3 * DAU + 40 * FLAG + np.random.default_rng(8).poisson(20, 70)


def make_history(spark, activities, dau=DAU):
    num_days = len(activities[0])
    shared_cols = {
        "event_date": DAYS[:num_days],
        "dau": dau[:num_days],
        "event_flag": FLAG[:num_days],
    }
    series = [
        {"city_id": city, "activity": activity, **shared_cols}
        for city, activity in enumerate(activities)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(series))


@pytest.fixture(scope="module")
def actuals(sample):
    """Return activity and DAU for each sample city, pivoted to one column per day."""
    sql = f"""WITH {LOG_CTES}
        SELECT city_id, event_date, count(action) + count(receiver_id) AS activity,
               {FEED_USERS} AS dau
        FROM log WHERE city_id IS NOT NULL GROUP BY ALL"""
    daily = to_pandas(query_duckdb(sample, sql), "city_id", "event_date")
    return {
        name: daily[name].unstack().reindex(columns=DAYS).fillna(0) for name in daily
    }


def pivot_first_week(forecast: pd.DataFrame, column: str) -> pd.DataFrame:
    return forecast.pivot(index="city_id", columns="forecast_date", values=column)[
        DAYS[70:]
    ]


def compute_relative_error(predicted: pd.DataFrame, actual: pd.DataFrame) -> float:
    """Return the holdout MAE relative to a baseline that repeats the last training week's mean."""
    naive_errors = actual[DAYS[70:]].sub(actual[DAYS[63:70]].mean(axis=1), axis=0)
    return (
        actual[DAYS[70:]] - predicted
    ).abs().sum().sum() / naive_errors.abs().sum().sum()


def test_every_model_predicts_holdout_week(spark, sample, actuals):
    grid = to_pandas(plans.forecast_model_grid(spark, sample))
    scores = to_pandas(
        plans.forecast_holdout_scores(spark, sample), "model_id", "city_id"
    )
    holdout = actuals["activity"][DAYS[70:]]
    assert len(grid) == len(holdout) * 6 * 30
    for model_id, forecast in grid.groupby("model_id"):
        low, predicted, high = (
            pivot_first_week(forecast, name) for name in forecasting.PREDICTION_COLUMNS
        )
        covered = (low <= holdout) & (holdout <= high)
        assert compute_relative_error(predicted, actuals["activity"]) < 1.5
        assert covered.mean(axis=None) > 0.75
        np.testing.assert_allclose(
            scores.mae[model_id], (holdout - predicted).abs().mean(axis=1)
        )
        np.testing.assert_allclose(scores.coverage[model_id], covered.mean(axis=1))


def test_chained_forecast_decomposes_into_trend_and_regression(spark, sample, actuals):
    chained = to_pandas(plans.forecast_chained_regressor(spark, sample))
    centred_dau = chained.dau_forecast - chained.city_id.map(
        actuals["dau"][DAYS[:70]].mean(axis=1)
    )
    np.testing.assert_allclose(
        chained.regression, chained.dau_coefficient * centred_dau
    )
    np.testing.assert_allclose(chained.prediction, chained.trend + chained.regression)
    assert (
        compute_relative_error(
            pivot_first_week(chained, "dau_forecast"), actuals["dau"]
        )
        < 1.5
    )


def test_stored_models_match_fresh_fits_on_edge_case_series(spark, awkward):
    stored = plans.forecast_model_grid(spark, awkward)
    fresh = plans.forecast_damped_trend(spark, awkward)
    assert_same_rows(
        stored.where("model_id <= 2").drop("model_id"), fresh.drop("global_trend")
    )
    grid = to_pandas(stored)
    assert grid.prediction.between(grid.prediction_5, grid.prediction_95).all()
    assert np.isfinite(grid.prediction_95).all() and (grid.prediction_5 >= 0).all()
    assert (
        grid.loc[grid.city_id == 20, list(forecasting.PREDICTION_COLUMNS)] == 8
    ).all(axis=None)


def test_recovers_coefficients_from_isolated_spikes(spark):
    dau = np.ones(70, int)
    dau[[3, 11, 24, 30, 52, 61]] = 9, 14, 7, 20, 11, 16
    models = forecasting.fit_models(
        make_history(spark, [3 * dau + 2 * FLAG], dau), CITY_KEY, [5, 6]
    )
    estimates = to_pandas(
        forecasting.coefficients(models, CITY_KEY), "model_id", "regressor"
    )
    np.testing.assert_allclose(estimates.coefficient, [3, 2, 3, 2], rtol=1e-4)


def test_spikes_widen_intervals_and_forecast_varies_smoothly_with_spike_size(spark):
    saturday_spikes = [120 if date.weekday() == 5 else 20 for date in DAYS[:70]]
    history = make_history(
        spark, [saturday_spikes, [20] * 69 + [100], [20] * 69 + [101]]
    )
    models = forecasting.fit_models(history, CITY_KEY, [1])
    forecast = to_pandas(forecasting.forecast(models, CITY_KEY, horizon=1), "city_id")
    assert forecast.prediction_95[0] - forecast.prediction_5[0] > 2 * np.std(
        saturday_spikes
    )
    assert (
        20
        < forecast.prediction[1]
        < forecast.prediction[2]
        < forecast.prediction[1] + 1.5
    )


def test_first_interval_width_is_within_six_training_stddevs(spark, sample, actuals):
    forecast = to_pandas(plans.forecast_damped_trend(spark, sample))
    first_day = forecast[forecast.forecast_date == DAYS[70]]
    training_std = first_day.city_id.map(actuals["activity"][DAYS[:70]].std(axis=1))
    assert (
        ((first_day.prediction_95 - first_day.prediction_5) / training_std)
        .between(0.1, 6)
        .all()
    )


def test_backtest_error_is_at_most_twice_naive_forecast_error(spark, sample, actuals):
    weeks = actuals["activity"][DAYS[:70]].to_numpy().reshape(-1, 10, 7)
    naive_error = np.abs(weeks[:, 1:] - weeks[:, :-1, -1:]).sum()
    keys = ["model_id", "window_type"]
    backtest = to_pandas(plans.backtest_predict(spark, sample)).set_index(keys)
    assert (backtest.actual - backtest.prediction).abs().groupby(
        keys
    ).sum().max() <= 2 * naive_error
    scores = to_pandas(
        plans.best_model_per_metric(spark, sample).where("metric = 'mae'")
    )
    assert scores.groupby(keys).score.sum().max() <= 2 * naive_error / 63


def test_campaign_scenario_lift_matches_true_coefficients(spark, tables):
    weekend = np.array([date.weekday() >= 5 for date in DAYS[:70]], int)
    feed = make_daily_views(20 + 3 * DAU + 40 * FLAG - 9 * weekend, DAU)
    source = tables(feed_actions=feed + make_daily_views([4] * 70, city_id=2))
    scenarios = to_pandas(
        plans.capacity_scenarios(spark, source), *CITY_KEY, "scenario", "forecast_date"
    )
    baseline = scenarios.loc[1, "baseline"]
    campaign = scenarios.loc[1, "campaign"]
    np.testing.assert_allclose(
        campaign.filter(like="_coeff"), [[3, 40, -9]] * 30, rtol=1e-4
    )
    expected_baseline = 20 + 3 * DAU[-7:].mean() - 9 * baseline.weekend
    np.testing.assert_allclose(baseline.prediction, expected_baseline, rtol=1e-4)
    lift = (40 + 3 * 0.2 * DAU[-7:].mean()) * campaign.flag
    np.testing.assert_allclose(
        campaign.prediction - baseline.prediction, lift, rtol=1e-4
    )
    assert (
        list(np.flatnonzero(campaign.flag)) == list(range(14, 21))
        and not baseline.flag.any()
    )
    assert (scenarios.loc[2, list(forecasting.PREDICTION_COLUMNS)] == 4).all(axis=None)


def test_baseline_scenario_predicts_holdout_week(spark, sample, actuals):
    baseline = to_pandas(
        plans.capacity_scenarios(spark, sample).where("scenario = 'baseline'")
    )
    assert (
        compute_relative_error(
            pivot_first_week(baseline, "prediction"), actuals["activity"]
        )
        < 1.5
    )


def test_custom_regressors_respect_sign_constraints_and_require_daily_values(
    spark, tables, target
):
    source = tables(feed_actions=make_daily_views(90 - 2 * DAU - 10 * FLAG))
    past_df = spark.createDataFrame(
        pa.table({"event_date": DAYS[:70], "sun": DAU, "ads": FLAG})
    )

    def run_scenario(*sun_values):
        records = [("summer", date, sun, 0) for date, sun in zip(DAYS[70:], sun_values)]
        future_df = spark.createDataFrame(
            records, "scenario string, event_date date, sun int, ads int"
        )
        signs = {"sun": "negative", "ads": "positive"}
        return plan_capacity(
            spark,
            source,
            target,
            *FORECAST_TRAINING_PERIOD,
            signs,
            past_df,
            future_df,
            2,
        )

    assert run_scenario(5, 6).count() == 2
    coefficients = dict(rows(spark.read.parquet(f"{target}/coefficients")))
    assert coefficients == {"sun": pytest.approx(-2, rel=0.05), "ads": 0}
    for incomplete in ([5], [5, None]):
        with pytest.raises(
            ValueError, match="sun needs .* summer, event_date 2023-09-12"
        ):
            run_scenario(*incomplete)


@pytest.mark.parametrize("errors", forecasting.ERROR_DISTRIBUTIONS)
def test_recovers_thirty_coefficients_with_arbitrary_regressor_names(
    spark, tables, target, errors
):
    edge_case_names = [
        "ad spend",
        *"trend days beta activity a.b `x` it's model DAYS".split(),
    ]
    names = [*edge_case_names, *(f"r{n}" for n in range(20))]
    rng = np.random.default_rng(4)
    values = rng.integers(0, 4, (142, 30))
    effects = np.resize([3, -2, 1, 2, -1, -3], 30)
    activity = 100 + values @ effects
    dates = [LAUNCH + timedelta(offset) for offset in range(142)]
    arrow_table = pa.table(
        {"event_date": dates, **{f"c{n}": values[:, n] for n in range(30)}}
    )
    regressors_df = spark.createDataFrame(arrow_table).selectExpr("*", "'plan'")
    regressors_df = regressors_df.toDF("event_date", *names, "scenario")

    signs = dict(zip(names, ["positive", "negative", "free"] * 10))
    source = tables(feed_actions=make_daily_views(activity[:140]))
    period = (LAUNCH, dates[139])
    forecast = plan_capacity(
        spark,
        source,
        target,
        *period,
        signs,
        regressors_df,
        regressors_df,
        2,
        errors=errors,
    )
    coefficients = dict(rows(spark.read.parquet(f"{target}/coefficients")))
    assert coefficients == pytest.approx(dict(zip(names, effects)), abs=0.02)
    last_row = forecast.orderBy("forecast_date").collect()[-1]
    assert (last_row.planned, last_row.coefficients) == (
        dict(zip(names, values[-1])),
        coefficients,
    )
    assert last_row.prediction == pytest.approx(activity[-1], abs=0.5)


def test_forecast_ignores_post_training_data_and_other_cities(spark, tables):
    base_feed = make_daily_views(ACTIVITY, DAU)
    extended_feed = make_daily_views([*ACTIVITY, 900], DAU) + make_daily_views(
        DAU, city_id=2
    )
    assert_same_rows(
        plans.forecast_model_grid(spark, tables(feed_actions=extended_feed)).where(
            "city_id = 1"
        ),
        plans.forecast_model_grid(spark, tables(feed_actions=base_feed)),
    )


@pytest.mark.parametrize("model_id", [1, 2])
def test_forecast_matches_monte_carlo_simulation(spark, model_id):
    rng = np.random.default_rng(9)
    activity = 5_000 + rng.normal(size=70).cumsum().cumsum() * 5
    models = forecasting.fit_models(
        make_history(spark, [activity]), CITY_KEY, [model_id]
    )
    model = models.first().model
    forecast = to_pandas(forecasting.forecast(models, CITY_KEY))

    time_index = np.log1p(np.arange(100)) if model.loglinear else np.arange(100)
    global_trend = model.global_level + model.global_slope * time_index
    slope_noise = rng.normal(0, model.slope_sd, 20_000)
    level, slope, paths = 0, 0, []
    for t in range(100):
        level, slope = level + 0.8 * slope, 0.8 * slope
        if t < 70:
            error = activity[t] - global_trend[t] - level
        else:
            error = rng.normal(0, model.noise_sd, 20_000)
            paths.append(
                global_trend[t]
                + slope_noise * (time_index[t] - time_index[69])
                + level
                + error
            )
        level = level + model.alpha * error
        slope = slope + model.alpha * model.beta * error
    simulated = np.quantile(paths, [0.05, 0.5, 0.95], axis=1).T
    diffs = (
        forecast.sort_values("forecast_date")[list(forecasting.PREDICTION_COLUMNS)]
        - simulated
    )
    assert (diffs.abs().max(axis=1) < 0.06 * np.std(paths, axis=1)).all()


def test_true_coefficients_are_recovered_under_non_negativity_constraint(spark, tables):
    activities = [
        3 * DAU + 40 * FLAG,
        ACTIVITY,
        2 * ACTIVITY,
        60 - DAU,
        np.full(70, 30),
    ]
    feed = [
        row
        for city, activity in enumerate(activities)
        for row in make_daily_views(activity, DAU, city_id=city)
    ]
    result = plans.forecast_coefficients(spark, tables(feed_actions=feed))
    estimates = to_pandas(result, "city_id", "model_id", "regressor")
    assert len(estimates) == 5 * 6
    np.testing.assert_allclose(
        estimates.coefficient[0].loc[5:6], [3, 40, 3, 40], rtol=1e-4
    )
    np.testing.assert_allclose(
        estimates.coefficient[1].loc[5:6], [3, 40, 3, 40], rtol=0.1
    )
    np.testing.assert_allclose(estimates.coefficient[2], 2 * estimates.coefficient[1])
    assert estimates.standardized[0, 5, "dau"] == pytest.approx(
        3 * DAU.std() / activities[0].std(), 1e-4
    )
    assert (estimates.coefficient[3].xs("dau", level="regressor") == 0).all()
    assert (estimates.coefficient[4] == 0).all() and estimates.standardized[
        4
    ].isna().all()


def test_backtest_does_not_leak_data_from_outside_training_window(spark):
    perturbed = np.r_[ACTIVITY[:21], ACTIVITY[21:28] * 9, ACTIVITY[28:]]
    predictions = backtesting.backtest_models(
        make_history(spark, [ACTIVITY, perturbed]), CITY_KEY
    )
    backtest = to_pandas(
        predictions, "city_id", "window_type", "fold", "model_id", "event_date"
    )
    fold_changed = (
        (backtest.prediction[0] != backtest.prediction[1])
        .groupby(["window_type", "fold"])
        .any()
    )
    assert list(fold_changed["rolling"]) == [fold == 3 for fold in range(9)]
    assert list(fold_changed["expanding"]) == [fold >= 3 for fold in range(9)]
    assert list(backtest.actual[0, "rolling"].xs(1, level="model_id")) == list(
        ACTIVITY[7:]
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_scores_and_best_models_match_backtest_errors(spark, request, data):
    source = request.getfixturevalue(data)
    keys = ["city_id", "window_type", "model_id"]
    backtest = to_pandas(plans.backtest_predict(spark, source), *keys, "event_date")
    ranking = to_pandas(plans.best_model_per_metric(spark, source), "metric", *keys)
    errors = (backtest.actual - backtest.prediction).abs()
    np.testing.assert_allclose(ranking.score["mae"], errors.groupby(keys).mean())
    np.testing.assert_allclose(ranking.score["mse"], (errors**2).groupby(keys).mean())
    best_models = (
        ranking.score.dropna().groupby(["metric", "city_id", "window_type"]).idxmin()
    )
    assert list(ranking.index[ranking.is_best]) == list(best_models)


def compute_grid_posterior(activity, dau, inverse_temperature):
    """Approximate model 3's posterior mean deviance, noise scale and coefficient on a grid."""
    n = len(activity)
    y, x, time_index = (
        (v - v.mean()) / v.std(ddof=1) for v in (activity, dau, np.arange(n))
    )
    axis = np.linspace(-3, 3, 49)
    coef, level, slope, sd = np.ix_(
        np.arange(0.025, 2, 0.05), axis, axis, np.geomspace(0.15, 4, 20)
    )
    totals = np.zeros(4)
    for alpha, beta in zip(damped_trend.ALPHAS, damped_trend.BETAS):
        local_level = local_slope = sse = 0
        for t in range(n):
            local_level = local_level + 0.8 * local_slope
            local_slope = 0.8 * local_slope
            error = y[t] - coef * x[t] - level - slope * time_index[t] - local_level
            local_level = local_level + alpha * error
            local_slope = local_slope + alpha * beta * error
            sse = sse + error**2
        deviance = n * np.log(2 * np.pi * sd**2) + sse / sd**2
        weights = np.exp(
            -(inverse_temperature * deviance + coef**2 + level**2 + (slope / 0.5) ** 2)
            / 2
        )
        totals += [(weights * value).sum() for value in (1, deviance, sd, coef)]
    deviance, sd, coef = totals[1:] / totals[0]
    activity_std = activity.std(ddof=1)
    return (
        deviance + 2 * n * np.log(activity_std),
        sd * activity_std,
        coef * activity_std / dau.std(ddof=1),
    )


@pytest.mark.parametrize("per_user", [1.0, -0.3], ids=["free", "at its bound"])
def test_wbic_and_parameters_match_a_brute_force_posterior(spark, per_user):
    activity = 100 + per_user * DAU[:30] + np.random.default_rng(10).normal(0, 6, 30)
    candidate = forecasting.with_candidates(make_history(spark, [activity]), [3])
    wbic, *_ = compute_grid_posterior(activity, DAU[:30], 1 / np.log(30))
    assert forecasting.rank_by_wbic(candidate, CITY_KEY).first().wbic == pytest.approx(
        wbic, abs=0.7
    )
    means = dict(
        rows(forecasting.summarize_parameters(candidate, CITY_KEY), "parameter", "mean")
    )
    _, *expected = compute_grid_posterior(activity, DAU[:30], 1)
    assert [means["noise_sd"], means["dau"]] == pytest.approx(expected, rel=0.06)
    assert "event_flag" not in means


def test_wbic_and_backtests_prefer_data_generating_model(spark, tables):
    source = tables(
        feed_actions=make_daily_views(ACTIVITY, DAU)
        + make_daily_views([2] * 70, city_id=2)
    )
    ranking = to_pandas(plans.forecast_wbic(spark, source), "city_id", "place")
    assert list((ranking.model_id[1] + 1) // 2) == [3, 3, 2, 2, 1, 1]
    assert ranking.delta[1, 1] == 0 and ranking.wbic[2].isna().all()

    summary = to_pandas(
        plans.forecast_parameter_summary(spark, source), "city_id", "parameter"
    )
    for name, true_value in (("dau", 3), ("event_flag", 40), ("noise_sd", 20**0.5)):
        assert (
            abs(summary["mean"][1, name] - true_value)
            < 3 * summary.sd[1, name]
            < true_value / 2
        )
    assert summary["median"].between(summary.q05, summary.q95).all()
    assert summary["mean"][2].to_dict() == {
        "global_level": 2,
        "global_slope": 0,
        "noise_sd": 0,
    }


@pytest.mark.parametrize("by", [[], CITY_KEY], ids=["app", "city"])
def test_job_writes_diagnostics_and_forecasts_with_best_model(
    spark, tables, target, by
):
    source = tables(feed_actions=make_daily_views(ACTIVITY, DAU))
    result = forecast_activity(
        spark, source, target, *FORECAST_TRAINING_PERIOD, CONTEST_FLAG_PERIOD, 10, by
    )
    forecast = to_pandas(result, "forecast_date")
    assert list(forecast.index[:7]) == DAYS[70:] and set(forecast.model_id) in (
        {5},
        {6},
    )
    assert forecast.prediction.mean() == pytest.approx(3 * DAU.mean() + 20, rel=0.15)
    row_counts = {
        "models": 6,
        "scores": 72,
        "best_models": 12,
        "wbic": 6,
        "coefficients": 2,
    }
    assert {
        name: spark.read.parquet(f"{target}/{name}").count() for name in row_counts
    } == row_counts


def test_forecast_is_zero_without_activity(spark, silent):
    forecast = plans.activity_forecast(spark, silent)
    assert (
        rows(forecast, "model_id", *forecasting.PREDICTION_COLUMNS)
        == [(1, 0, 0, 0)] * 30
    )


def test_model_selection_requires_two_weeks_of_history(spark, silent, target):
    with pytest.raises(ValueError, match="14 days"):
        forecast_activity(spark, silent, target, DAYS[0], DAYS[12], CONTEST_FLAG_PERIOD)
