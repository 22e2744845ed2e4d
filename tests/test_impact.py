"""Tests for impact models using dense Gaussian references, simulation and injected effects."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metricloom.jobs.impact import check_training_fits, estimate_campaign_impact
from metricloom.operators import impact
from metricloom.operators.campaigns import build_campaign_series
from metricloom.operators.metrics import VIEWS
from metricloom.plans import campaigns as plans
from metricloom.plans.app_calendar import PRE_CONTEST_PERIOD, CONTEST_WEEK, LAUNCH
from metricloom.sources.readers import read_feed, read_table
from tests.made_up import make_daily_views, day, view
from tests.results import assert_same_rows, rows, to_pandas

CONTEST = [(1, "contest", LAUNCH, *CONTEST_WEEK)]
TRAINING, RUNNING = 41, 7
NOISY_SERIES = np.random.default_rng(4).poisson(30, TRAINING + RUNNING)
RISING_SERIES = 10 + 2 * np.arange(77)


def fitted(spark, series, training_days, **options):
    series_df = spark.createDataFrame(pa.table({"value": list(series)}))
    input_df = series_df.withColumn("training_days", F.lit(training_days))
    return input_df.withColumn("fit", impact.fit_counterfactual("value", **options))


def apply_uplift(views, factor):
    return np.r_[views[:TRAINING], views[TRAINING:] * factor]


def dense_level_model(values, ratio, noise_var=None):
    """Compute log-likelihood, final level and its variance from jointly normal differences."""
    diffs, n = np.diff(values), len(values) - 1
    base_cov = (2 + ratio) * np.eye(n) - np.eye(n, k=1) - np.eye(n, k=-1)
    precision = np.linalg.inv(base_cov)
    sum_sq = diffs @ precision @ diffs
    noise_var = noise_var or sum_sq / n
    deviance = (
        np.linalg.slogdet(2 * np.pi * noise_var * base_cov).logabsdet
        + sum_sq / noise_var
    )
    return (
        -deviance / 2,
        values[-1] - precision[-1] @ diffs,
        noise_var * (1 - precision[-1, -1]),
    )


def test_level_fit_maximizes_likelihood(spark, tables):
    walk = 60 + np.random.default_rng(5).integers(-4, 5, TRAINING).cumsum()
    series = [
        NOISY_SERIES[:TRAINING],
        walk,
        walk + NOISY_SERIES[:TRAINING],
        RISING_SERIES[:TRAINING],
    ]
    series += [np.r_[np.zeros(TRAINING - 1, int), 3], np.full(TRAINING, 2)]
    feed = [
        row
        for city, views in enumerate(series)
        for row in make_daily_views(views, city_id=city)
    ]
    *fits, constant_fit = sorted(
        plans.local_level_fit(spark, tables(feed_actions=feed)).collect()
    )

    for fit, views in zip(fits, series):
        expected = dense_level_model(views, fit.ratio, fit.noise_var)
        assert (fit.log_likelihood, fit.level, fit.level_var) == pytest.approx(
            expected, rel=1e-6
        )
        ratios = np.r_[0, np.geomspace(1e-7, 100, 600)]
        assert (
            fit.log_likelihood
            > max(dense_level_model(views, r)[0] for r in ratios) - 0.005
        )
        assert fit.total_views == views.sum() and 0 <= fit.ratio <= 100
    assert tuple(constant_fit)[1:] == (82, 0, None, None, 2, 0)


def test_trend_prediction_matches_dense_gaussian_conditioning(spark):
    rng = np.random.default_rng(8)
    slopes = rng.normal(0, 0.3, 40).cumsum()
    values = rng.normal(rng.normal(slopes).cumsum())
    missing, horizon = [0, 11, 29], np.arange(32, 39)
    values_with_nulls = [
        None if i in missing else value for i, value in enumerate(values)
    ]
    model = fitted(spark, [values_with_nulls], 30, trend=True, most_likely=True)
    (row,) = impact.with_effect(model, "value", F.lit(3), F.lit(9)).collect()
    assert row.fit.level_step_var > 0 and row.fit.slope_step_var > 0

    cumsum_op = np.tril(np.ones((40, 40)), -1)
    design_matrix = np.c_[np.ones(40), np.arange(40)]
    covariance = (
        1e6 * design_matrix @ design_matrix.T
        + row.fit.noise_var * np.eye(40)
        + row.fit.level_step_var * cumsum_op @ cumsum_op.T
        + row.fit.slope_step_var * (cumsum_op @ cumsum_op) @ (cumsum_op @ cumsum_op).T
    )
    observed = np.setdiff1d(np.arange(30), missing)
    cross_cov = covariance[np.ix_(observed, horizon)].sum(axis=1)
    weights = np.linalg.solve(covariance[np.ix_(observed, observed)], cross_cov)
    variance = covariance[np.ix_(horizon, horizon)].sum() - weights @ cross_cov
    assert row.predicted == pytest.approx(weights @ values[observed], rel=1e-4)
    assert row.high - row.predicted == pytest.approx(
        1.959964 * np.sqrt(variance), rel=1e-4
    )


@pytest.mark.parametrize("trend", [False, True], ids=["level", "trend"])
def test_false_positive_rate_is_about_five_percent(spark, trend):
    rng = np.random.default_rng(6)
    shape = (1_500, TRAINING + RUNNING)
    steps = (
        rng.normal(size=shape) * rng.choice([0, 0.3, 1], (shape[0], 1)) + 0.3 * trend
    )
    model = fitted(
        spark, rng.normal(size=shape) + steps.cumsum(axis=1), TRAINING, trend=trend
    )
    ((rate,),) = rows(
        impact.estimate_total_effect(model, "value").selectExpr("avg(int(significant))")
    )
    assert 0.025 < rate < 0.08


def test_injected_uplift_is_detected_and_trend_model_ignores_growth(spark, tables):
    series = [
        apply_uplift(NOISY_SERIES, 3),
        NOISY_SERIES,
        RISING_SERIES,
        apply_uplift(np.ones(48, int), 5) - 1,
    ]
    feed = [
        row
        for city, views in enumerate(series)
        for row in make_daily_views(views, city_id=city)
    ]
    source = tables(feed_actions=feed, campaigns=CONTEST)
    level, trend = (
        to_pandas(query(spark, source).where("metric = 'views'"), "city_id")
        for query in (plans.impact_local_level, plans.impact_local_trend)
    )
    assert level.significant.to_dict() == {0: True, 1: False, 2: True}
    assert trend.significant.to_dict() == {0: True, 1: False, 2: False}
    assert level.relative_effect[0] == pytest.approx(2, abs=0.4)
    assert level.predicted[0] == level.predicted[1]
    assert trend.predicted[2] == pytest.approx(RISING_SERIES[41:48].sum())


def test_effect_excludes_uplift_explained_by_covariate(spark, tables):
    posts = NOISY_SERIES // 3
    feed = [
        *make_daily_views(
            4 * apply_uplift(posts, 2), posts=apply_uplift(posts, 2), city_id=0
        ),
        *make_daily_views(
            4 * apply_uplift(posts, 3), posts=apply_uplift(posts, 2), city_id=1
        ),
        *make_daily_views(
            NOISY_SERIES, posts=apply_uplift(np.ones(48, int), 9), city_id=2
        ),
    ]
    source = tables(feed_actions=feed, campaigns=CONTEST)
    result = to_pandas(plans.impact_with_covariates(spark, source), "city_id")
    assert list(result.coefficient) == pytest.approx([4, 4, 0])
    assert (
        result.predicted[0]
        == result.predicted[1]
        == pytest.approx(4 * result.regressor_total[0])
    )
    assert list(result.significant) == [False, True, False]


def test_daily_effects_sum_to_total(spark, awkward):
    keys = ["campaign_id", "city_id"]
    daily = to_pandas(plans.impact_pointwise(spark, awkward), *keys, "event_date")
    total = to_pandas(
        plans.impact_local_level(spark, awkward).where("metric = 'views'"), *keys
    )
    assert set(total.index.get_level_values("campaign_id")) == {1, 2, 6}

    for series_key, group in daily.groupby(keys):
        width = group.high - group.low
        cum_width = group.cumulative_high - group.cumulative_low
        assert group.predicted.nunique() == 1 and width.is_monotonic_increasing
        assert cum_width.between(
            np.sqrt((width**2).cumsum()) - 1e-9, width.cumsum() + 1e-9
        ).all()
        np.testing.assert_allclose(
            group.cumulative_effect, group.effect.cumsum(), atol=1e-9
        )
        assert group.cumulative_effect.iloc[-1] == pytest.approx(
            total.effect[series_key]
        )
        assert cum_width.iloc[-1] == pytest.approx(
            total.high[series_key] - total.low[series_key]
        )


def test_long_term_fit_excludes_outliers_and_post_training_days(spark, tables):
    views = apply_uplift(RISING_SERIES, 2)
    views[[0, 40]] = 500, 0
    outliers = [(LAUNCH, "views", None), (day("2023-08-12"), "views", None)]
    source = tables(
        feed_actions=make_daily_views(views), campaigns=CONTEST, outlier_days=outliers
    )
    weekly = to_pandas(
        plans.impact_long_term(spark, source).where("metric = 'views'"), "week_after"
    )
    np.testing.assert_allclose(
        weekly.predicted, RISING_SERIES[48:76].reshape(4, 7).sum(axis=1), rtol=1e-6
    )
    np.testing.assert_allclose(weekly.actual, 2 * weekly.predicted, rtol=1e-6)
    assert (
        weekly.significant.all() and (weekly.high - weekly.low).is_monotonic_increasing
    )


def test_placebo_check_detects_level_model_bias_on_growing_metric(spark, tables):
    source = tables(
        feed_actions=make_daily_views(apply_uplift(RISING_SERIES, 5)), campaigns=CONTEST
    )
    result = to_pandas(
        plans.impact_placebo_check(spark, source).where("metric = 'views'"), "model"
    )
    assert result.significant_share.to_dict() == {"level": 1, "trend": 0}
    assert result.relative_bias["level"] == pytest.approx(84 / 76 - 1, abs=0.01)
    assert result.relative_bias["trend"] == pytest.approx(0, abs=1e-6)


def test_repairing_outlier_day_removes_spurious_effect(spark, tables, target):
    users = RISING_SERIES[:48].copy()
    users[40] = 20
    source = tables(
        feed_actions=make_daily_views(
            apply_uplift(NOISY_SERIES + 100, 3), users, NOISY_SERIES
        )
    )
    summary = estimate_campaign_impact(
        spark,
        source,
        target,
        PRE_CONTEST_PERIOD,
        CONTEST_WEEK,
        repair_days=[day("2023-08-12")],
    )
    result = to_pandas(summary, "metric", "model")
    assert result.relative_effect["dau", "trend"] > 0.1
    assert result.relative_effect["dau", "trend_repaired"] == pytest.approx(0, abs=1e-6)
    assert (
        result.significant["views"].all()
        and (result.tail_probability["views"] < 1e-6).all()
    )
    np.testing.assert_allclose(result.daily_actual * RUNNING, result.actual)
    assert spark.read.parquet(f"{target}/training_fit").count() == 11 * (TRAINING - 2)
    daily = spark.read.parquet(f"{target}/daily").groupBy("metric", "model")
    assert_same_rows(
        daily.agg(F.sum("predicted").alias("predicted")),
        summary.select("metric", "model", "predicted"),
    )


def test_days_between_training_and_campaign_are_skipped(spark, tables, target):
    source = tables(feed_actions=make_daily_views(RISING_SERIES))
    training = (LAUNCH, day("2023-08-01"))
    summary = estimate_campaign_impact(spark, source, target, training, CONTEST_WEEK)
    result = summary.where("metric = 'views' AND model = 'trend'")
    assert rows(result, "actual", "predicted") == [
        pytest.approx((RISING_SERIES[41:48].sum(),) * 2)
    ]
    with pytest.raises(ValueError, match="must end before"):
        estimate_campaign_impact(spark, source, target, CONTEST_WEEK, training)


@pytest.mark.parametrize("data", ["sample", "awkward", "silent"])
def test_report_always_has_eleven_estimates(spark, request, data):
    report = to_pandas(
        plans.campaign_impact_report(spark, request.getfixturevalue(data))
    )
    assert len(report) == 11 and report.drop(columns="relative_effect").notna().all(
        axis=None
    )
    assert report.predicted.between(report.low, report.high).all()
    assert (report.significant == (report.tail_probability < 0.025)).all()


def test_open_ended_campaign_is_aggregated_without_filling_every_day(spark, tables):
    open_ended_campaign = (1, None, LAUNCH, CONTEST_WEEK[0], day("9999-12-31"))
    feed = [*make_daily_views([2] * TRAINING + [0, 5]), view(1, "9999-12-31")]
    source = tables(feed_actions=feed, campaigns=[open_ended_campaign])
    num_days = (day("9999-12-31") - CONTEST_WEEK[0]).days + 1
    series_df = build_campaign_series(
        read_feed(spark, source),
        read_table(spark, source, "campaigns"),
        [],
        {"views": VIEWS},
    )
    assert rows(series_df, "views", "running_days") == [
        ([2] * TRAINING + [5, 1], num_days)
    ]
    for query in (
        plans.impact_local_level,
        plans.impact_local_trend,
        plans.impact_with_covariates,
    ):
        assert (6, 2 * num_days) in rows(query(spark, source), "actual", "predicted")


def test_campaign_days_without_events_count_as_zero(spark, tables):
    source = tables(
        feed_actions=make_daily_views([2] * TRAINING + [0, 5, 0, 0, 1]),
        campaigns=CONTEST,
    )
    daily = to_pandas(plans.impact_pointwise(spark, source), "event_date")
    assert (daily.index[0], daily.index[-1]) == CONTEST_WEEK
    assert list(daily.actual) == [0, 5, 0, 0, 1, 0, 0]
    assert list(daily.cumulative_effect) == [-2, 1, -1, -3, -4, -6, -8]


def test_in_sample_level_predictions_lag_growing_series(spark, tables, target):
    source = tables(feed_actions=make_daily_views(RISING_SERIES), campaigns=CONTEST)
    views = check_training_fits(spark, source, target).where("metric = 'views'")
    daily = to_pandas(views, "model", "event_date")
    assert list(daily.actual["trend"]) == list(RISING_SERIES[2:TRAINING])
    np.testing.assert_allclose(
        daily.predicted["trend"], RISING_SERIES[2:TRAINING], rtol=1e-5
    )
    assert (daily.predicted["level"] <= RISING_SERIES[1 : TRAINING - 1]).all()
    fits = to_pandas(spark.read.parquet(f"{target}/fits"), "metric", "model").loc[
        "views"
    ]
    assert list(fits.mean_residual) == pytest.approx([2, 0], abs=0.3)
    assert fits.outside_share["trend"] == 0


def test_fits_on_sample_data_stay_close_to_training_values(spark, sample):
    keys = ["campaign_id", "city_id", "metric"]
    in_sample = to_pandas(
        plans.impact_training_fit(spark, sample), "model", *keys, "event_date"
    )
    actual = in_sample.actual["level"].groupby(keys)
    diffs = actual.diff().dropna()
    for _, fit in in_sample.groupby("model"):
        assert 0.01 < fit.outside.mean() < 0.2
        assert fit.residual.abs().mean() < 1.5 * diffs.abs().mean()
        assert (fit.high - fit.low).mean() < 10 * diffs.abs().mean()

    daily = to_pandas(plans.impact_pointwise(spark, sample), *keys[:2], "event_date")
    width = (daily.high - daily.low).groupby(keys[:2]).first()
    rms_diff = np.sqrt((diffs**2).groupby(keys).mean()).xs("views", level="metric")
    assert (width / rms_diff).between(1.5, 8).all()

    total = to_pandas(plans.impact_local_level(spark, sample), *keys)
    predicted_per_day = total.predicted / daily.groupby(keys[:2]).size()
    last_week_mean = actual.tail(7).groupby(keys).mean()
    assert (
        0
        < (predicted_per_day - last_week_mean).abs().sum()
        < 0.35 * last_week_mean.sum()
    )
