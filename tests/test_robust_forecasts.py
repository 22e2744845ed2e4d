"""Test heavy-tailed forecasts on injected outliers, and the forecast horizon backtest."""

from datetime import timedelta

import numpy as np
import pytest

from metricloom.jobs.forecast import (
    check_forecast_horizon,
    forecast_activity,
    forecast_despite_outliers,
)
from metricloom.operators import forecasting
from metricloom.operators.kernels import heavy_tails
from metricloom.plans import forecasts as plans
from metricloom.plans.app_calendar import (
    CONTEST_FLAG_PERIOD,
    FORECAST_TRAINING_PERIOD,
    LAUNCH,
)
from metricloom.plans.shared_sql import LOG_CTES
from tests.made_up import make_daily_views
from tests.results import query_duckdb, assert_same_rows, rows, to_pandas
from tests.test_forecasting import ACTIVITY, CITY_KEY, DAU, DAYS, make_history

NOISE_PATTERNS = {
    "flat": np.zeros(70),
    "noisy": np.random.default_rng(1).uniform(-20, 20, 70),
    "weekly": 20 * np.sin(np.arange(70) * 2 * np.pi / 7),
    "drifting": np.linspace(-20, 20, 70),
}


def predict(spark, series, model_id, errors="student"):
    """Return the fitted models and three percentile arrays of shape (series, days)."""
    models_df = forecasting.fit_models(
        make_history(spark, series), CITY_KEY, [model_id], errors
    )
    forecasts = to_pandas(
        forecasting.forecast(models_df, CITY_KEY), "city_id", "forecast_date"
    )
    return models_df, *(
        forecasts[name].unstack().to_numpy() for name in forecasting.PREDICTION_COLUMNS
    )


@pytest.mark.parametrize("model_id", [1, 2])
def test_20x_spike_on_any_day_is_flagged_and_does_not_distort_forecast(spark, model_id):
    factors = np.vstack([np.ones(70), 1 + 19 * np.eye(70)])
    series = [
        (1000 + noise) * factor
        for noise in NOISE_PATTERNS.values()
        for factor in factors
    ]
    models_df, lower, median, upper = predict(spark, series, model_id)
    outlier_flags = np.array(
        [flags for _, flags in rows(models_df, "city_id", "model.is_extreme")]
    )
    assert (outlier_flags.reshape(-1, 71, 70) == (factors > 1)).all()
    median = median.reshape(-1, 71, 30)
    assert (
        abs(median / median[:, :1] - 1).max() < 0.05
        and (upper - lower)[:, 0].max() < 500
    )


def test_spike_distorts_forecast_with_normal_errors(spark):
    spiked = (1000 + NOISE_PATTERNS["noisy"]) * np.where(np.arange(70) == 60, 20, 1)
    _, _, median, _ = predict(spark, [spiked], 1, errors="normal")
    assert median[0, 0] > 1200


@pytest.mark.parametrize("model_id", [1, 2])
def test_forecast_tracks_level_shift_but_ignores_campaign_week(spark, model_id):
    days = np.arange(70)
    factors = [np.where(days >= 49, 2, 1), np.where(abs(days - 58) <= 3, 3, 1)]
    series = [
        (1000 + noise) * factor
        for factor in factors
        for noise in NOISE_PATTERNS.values()
    ]
    _, _, median, _ = predict(spark, series, model_id)
    assert median[:, 0] == pytest.approx([2000] * 4 + [1000] * 4, rel=0.05)


def test_fit_recovers_scale_and_coefficient_under_heavy_tails():
    rng = np.random.default_rng(2)
    dau = rng.normal(100, 20, (60, 200))
    values = 500 + 3 * dau + 10 * rng.standard_t(heavy_tails.FREEDOM, dau.shape)
    model = heavy_tails.fit(values, np.zeros(60, bool), dau)
    assert model["noise_sd"].mean() == pytest.approx(10, rel=0.05)
    assert model["coefficients"].mean() == pytest.approx(3, rel=0.02)
    assert model["is_extreme"].mean() == pytest.approx(0.01, abs=0.005)


@pytest.mark.parametrize("days", [1, 2, 3, 7, 70])
def test_fit_handles_constant_sparse_and_short_series(days):
    rng = np.random.default_rng(3)
    sparse = rng.poisson(np.linspace(0.01, 1, 40)[:, None], (40, days))
    values = np.vstack(
        [sparse, np.zeros(days), np.full(days, 7), 10**9 * np.eye(days)[-1]]
    )
    model = heavy_tails.fit(values, np.arange(len(values)) % 2 == 0)
    assert all(np.isfinite(field).all() for field in model.values())
    assert model["is_extreme"].mean(axis=1).max() < 0.25


def test_sample_forecast_is_within_bounds_and_flags_few_outliers(spark, sample):
    result = to_pandas(
        plans.forecast_outlier_resistant(spark, sample), "city_id", "event_date"
    )
    sql = f"""WITH {LOG_CTES} SELECT city_id, event_date, count(action) + count(receiver_id) AS activity
              FROM log WHERE city_id IS NOT NULL GROUP BY ALL"""
    daily = to_pandas(query_duckdb(sample, sql), "city_id", "event_date")
    expected = daily.activity.reindex(result.index).fillna(0).unstack().to_numpy()
    actual, flags, lower, median, upper = (
        result[name].unstack().to_numpy(float) for name in result
    )

    assert (actual[:, :70] == expected[:, :70]).all() and 0 < flags[
        :, :70
    ].mean() < 0.25
    assert (
        np.isnan([actual[:, 70:], flags[:, 70:]]).all()
        and np.isnan(median[:, :70]).all()
    )
    assert ((lower <= median) & (median <= upper))[:, 70:].all() and median.shape[
        1
    ] == 100
    assert ((lower <= expected) & (expected <= upper))[:, 70:77].mean() > 0.6
    baseline_error = abs(
        expected[:, 70:77] - expected[:, 63:70].mean(axis=1, keepdims=True)
    ).sum()
    assert abs(expected - median)[:, 70:77].sum() < 1.5 * baseline_error


def test_job_writes_results_and_rejects_unknown_trend(spark, tables, target):
    source = tables(feed_actions=make_daily_views([9] * 6 + [180] + [9] * 7))
    period = (LAUNCH, LAUNCH + timedelta(13))
    assert (
        forecast_despite_outliers(spark, source, target, *period, 2, "linear").count()
        == 16
    )
    outliers_df = spark.read.parquet(f"{target}/training_days").where("is_extreme")
    assert rows(outliers_df) == [(DAYS[6], 180, True)]
    stored = to_pandas(spark.read.parquet(f"{target}/forecast"))
    assert list(stored.prediction) == pytest.approx([9, 9], rel=0.01)
    with pytest.raises(ValueError, match="not cubic"):
        forecast_despite_outliers(spark, source, target, *period, global_trend="cubic")


def test_model_selection_with_student_errors_is_robust_to_spike(spark, tables, target):
    source = tables(feed_actions=make_daily_views([9] * 66 + [180] + [9] * 3))
    period = FORECAST_TRAINING_PERIOD
    forecast_df = forecast_activity(
        spark, source, target, *period, CONTEST_FLAG_PERIOD, errors="student"
    )
    assert list(to_pandas(forecast_df).prediction) == pytest.approx([9] * 30, rel=0.01)


def test_horizon_check_folds_use_their_own_training_windows(spark, tables, target):
    source = tables(feed_actions=make_daily_views(ACTIVITY, DAU))
    period = FORECAST_TRAINING_PERIOD
    scores = check_forecast_horizon(
        spark, source, target, *period, CONTEST_FLAG_PERIOD, by=CITY_KEY
    )
    stored_df = spark.read.parquet(f"{target}/forecasts")
    models_df = forecasting.fit_models(
        make_history(spark, [ACTIVITY[:42]]), CITY_KEY, [6]
    )
    columns = ["forecast_date", *forecasting.PREDICTION_COLUMNS]
    expected_df = forecasting.forecast(
        models_df, CITY_KEY, 28, CONTEST_FLAG_PERIOD
    ).select(columns)
    assert_same_rows(stored_df.where("train_days = 42").select(columns), expected_df)
    flagged, unflagged = to_pandas(expected_df, "forecast_date").prediction.iloc[[6, 7]]
    assert flagged > unflagged + 20

    forecasts = to_pandas(stored_df, "lead_days", "train_days")
    assert len(scores := to_pandas(scores, "lead_days")) == 30
    for lead, score in scores.iterrows():
        cutoffs = np.array([n for n in range(7, 70, 7) if lead <= min(n, 70 - n)])
        actual = ACTIVITY[cutoffs + lead - 1]
        forecast = forecasts.loc[lead]
        assert list(score[1:]) == pytest.approx(
            [
                len(cutoffs),
                actual.sum(),
                abs(actual - forecast.prediction).mean(),
                abs(actual - ACTIVITY[cutoffs - 1]).mean(),
                (
                    (forecast.prediction_5 <= actual)
                    & (actual <= forecast.prediction_95)
                ).mean(),
            ]
        )


def test_sample_backtest_error_is_comparable_to_naive_baseline(spark, sample):
    scores = to_pandas(plans.forecast_horizon_check(spark, sample))
    assert (
        scores.mae.sum() < 2 * scores.baseline_mae.sum()
        and scores.coverage.mean() > 0.4
    )


@pytest.mark.parametrize(
    "query", [plans.forecast_outlier_resistant, plans.forecast_horizon_check]
)
def test_forecasts_handle_edge_case_and_empty_logs(spark, awkward, silent, query):
    values = to_pandas(query(spark, awkward)).filter(regex="prediction|mae|coverage")
    assert np.isfinite(values).all(axis=1).sum() == 7 * 30
    assert query(spark, silent).count() == 0
