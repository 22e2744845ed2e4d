"""Evaluate forecasts on out-of-sample data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.arrays import array_sum
from metricloom.operators.forecasting import (
    HORIZON_DAYS,
    PREDICTION_COLUMNS,
    REGRESSORS,
    fit_models,
    fit_activity_model,
    forecast,
    with_candidates,
    with_prediction,
)
from metricloom.operators.series import unpivot_metrics

WINDOW_TYPES = ("expanding", "rolling")
ERROR_METRICS = {
    "mae": "avg(abs(error))",
    "mse": "avg(error * error)",
    "mape": "avg(try_divide(abs(error), abs(actual)))",
    "smape": "avg(try_divide(2 * abs(error), abs(actual) + abs(prediction)))",
    "wmape": "try_divide(sum(abs(error)), sum(abs(actual)))",
    "rmsse": "sqrt(try_divide(avg(error * error) * sum(train_steps), sum(train_step_squares)))",
}

_TEST_DAY_COLUMNS = (
    "window_type",
    "fold",
    "event_date",
    "actual",
    "prediction",
    "train_steps",
    "train_step_squares",
)


@dataclass(frozen=True)
class FoldConfig:
    """Cross-validation settings: minimum training length, step between folds and test length."""

    min_train: int = 7
    step: int = 7
    horizon: int = 7


WEEKLY_FOLDS = FoldConfig()


def split_folds(
    packed: DataFrame, array_columns: Sequence[str], folds: FoldConfig = WEEKLY_FOLDS
) -> DataFrame:
    """Explode each series into one row per ``window_type`` and ``fold`` with a full test window.

    Each of ``array_columns`` is sliced to the fold's training window, and its test window goes in
    a ``test_``-prefixed column. An 'expanding' fold trains on all points before its test window,
    a 'rolling' fold on the last ``min_train`` of them.
    """
    extra_points = f"size({array_columns[0]}) - {folds.min_train + folds.horizon}"
    train_end = f"({folds.min_train} + fold * {folds.step})"
    train_length = f"if(window_type = 'rolling', {folds.min_train}, {train_end})"
    slices = {
        f"test_{name}": f"slice({name}, {train_end} + 1, {folds.horizon})"
        for name in array_columns
    }
    slices |= {
        name: f"slice({name}, {train_end} - {train_length} + 1, {train_length})"
        for name in array_columns
    }
    return (
        packed.filter(f"{extra_points} >= 0")
        .withColumn("window_type", F.explode(F.lit(list(WINDOW_TYPES))))
        .selectExpr(
            "*", f"explode(sequence(0, int(({extra_points}) div {folds.step}))) AS fold"
        )
        .withColumns({name: F.expr(sql) for name, sql in slices.items()})
    )


def backtest_models(
    history: DataFrame,
    keys: Sequence[str],
    folds: FoldConfig = WEEKLY_FOLDS,
    errors: str = "normal",
) -> DataFrame:
    """Refit every candidate model on every fold and predict its test days.

    Test days use actual regressor values, so this evaluates only the activity model. Results
    are optimistic for candidates that would need a DAU forecast in practice.
    """
    splits = split_folds(history, ["activity", "event_date", *REGRESSORS], folds)
    fitted = with_candidates(splits).withColumn("model", fit_activity_model(errors))
    test_regressors = {
        name: F.element_at(f"test_{name}", F.col("ahead")) for name in REGRESSORS
    }
    predictions = with_prediction(
        _explode_test_days(fitted).withColumns(test_regressors)
    )
    return predictions.select(*keys, "model_id", *_TEST_DAY_COLUMNS)


def backtest_baselines(
    history: DataFrame, keys: Sequence[str], folds: FoldConfig = WEEKLY_FOLDS
) -> DataFrame:
    """Predict every fold's test days with the 'last_value' and 'train_mean' baselines."""
    baselines = F.create_map(
        F.lit("last_value"),
        F.element_at("activity", -1).cast("double"),
        F.lit("train_mean"),
        array_sum("activity") / F.size("activity"),
    )
    splits = split_folds(history, ["activity", "event_date"], folds)
    predictions = splits.select(
        "*", F.explode(baselines).alias("baseline", "prediction")
    )
    return _explode_test_days(predictions).selectExpr(
        *keys, "baseline", *_TEST_DAY_COLUMNS
    )


def backtest_chained_forecast(
    history: DataFrame,
    keys: Sequence[str],
    model_id: int,
    flagged_period: tuple[date, date],
    horizon: int = HORIZON_DAYS,
    step: int = WEEKLY_FOLDS.step,
    errors: str = "normal",
) -> DataFrame:
    """Run a walk-forward forecast every ``step`` days and pair it with the ``actual`` activity.

    Unlike ``backtest_models``, this also forecasts DAU; only ``flagged_period`` is known in
    advance. A fold's test length is capped by ``horizon``, its ``train_days`` and the remaining
    history. ``last_value`` is the activity on its last training day.
    """
    array_columns = ("event_date", "activity", *REGRESSORS)
    cutoffs = f"explode(sequence({step}, size(activity) - 1, {step})) AS train_days"
    folds = history.filter(f"size(activity) > {step}").selectExpr("*", cutoffs)
    splits = folds.selectExpr(
        *keys,
        "train_days",
        "activity[train_days - 1] AS last_value",
        f"slice(activity, train_days + 1, least({horizon}, train_days)) AS actuals",
        *(f"slice({name}, 1, train_days) AS {name}" for name in array_columns),
    )
    fold_keys = [*keys, "train_days", "last_value"]
    models = fit_models(splits, [*fold_keys, "actuals"], [model_id], errors)
    forecasts = forecast(
        models, [*fold_keys, "actuals", "ahead"], horizon, flagged_period
    )
    return forecasts.filter("ahead <= size(actuals)").selectExpr(
        *fold_keys,
        "ahead AS lead_days",
        "forecast_date",
        "actuals[ahead - 1] AS actual",
        *PREDICTION_COLUMNS,
    )


def score_by_lead_time(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score ``backtest_chained_forecast`` by lead time: MAE, coverage and ``last_value`` MAE."""
    return forecasts.groupBy(*keys, "lead_days").agg(
        F.expr("int(count(*)) AS folds"),
        F.expr("sum(actual) AS actual_total"),
        F.expr("avg(abs(actual - prediction)) AS mae"),
        F.expr("avg(abs(actual - last_value)) AS baseline_mae"),
        F.expr("avg(int(actual BETWEEN prediction_5 AND prediction_95)) AS coverage"),
    )


def score_predictions(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``ERROR_METRICS`` and ``actual_total`` per key over the test days of all folds."""
    errors = predictions.selectExpr("*", "actual - prediction AS error").groupBy(*keys)
    metrics = (F.expr(sql).alias(name) for name, sql in ERROR_METRICS.items())
    return errors.agg(F.sum("actual").alias("actual_total"), *metrics)


def score_holdout(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score past forecasts against the ``actual`` activity observed on their forecast dates.

    Positive ``bias`` indicates overforecasting, and ``coverage`` should be near 0.9.
    """
    errors = forecasts.selectExpr("*", "actual - prediction AS error").groupBy(*keys)
    return errors.agg(
        F.sum("actual").alias("actual_total"),
        *(F.expr(ERROR_METRICS[name]).alias(name) for name in ("mae", "wmape")),
        F.expr("avg(prediction - actual) AS bias"),
        F.expr("avg(int(actual BETWEEN prediction_5 AND prediction_95)) AS coverage"),
    )


def rank_models(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score and rank models per window type and error metric, breaking ties by lowest model ID."""
    model_keys = [*keys, "window_type", "model_id"]
    scores = unpivot_metrics(
        score_predictions(predictions, model_keys),
        [*model_keys, "actual_total"],
        list(ERROR_METRICS),
        "score",
    )
    rank_window = Window.partitionBy(*keys, "window_type", "metric")
    rank = F.row_number().over(
        rank_window.orderBy(F.asc_nulls_last("score"), "model_id")
    )
    return scores.withColumn("place", rank).selectExpr(
        *keys,
        "window_type",
        "metric",
        "model_id",
        "actual_total",
        "score",
        "place",
        "place = 1 AND score IS NOT NULL AS is_best",
    )


def select_best_model(ranking: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select each series' ``model_id`` with the best mean rank across window types and metrics."""
    rank_sum = F.expr("sum(if(score IS NULL, 0, place)) AS standing")
    totals = ranking.groupBy(*keys, "model_id").agg(rank_sum)
    return totals.groupBy(*keys).agg(
        F.expr("min(struct(standing, model_id)).model_id AS model_id")
    )


def _explode_test_days(splits: DataFrame) -> DataFrame:
    """Return one row per test day, with the training first-difference totals that scale RMSSE."""
    num_diffs = "size(activity) - 1"
    diffs = f"zip_with(slice(activity, 1, {num_diffs}), slice(activity, 2, {num_diffs}), (a, b) -> b - a)"
    with_scale = splits.selectExpr(
        "* EXCEPT (event_date)",
        f"{num_diffs} AS train_steps",
        f"aggregate({diffs}, 0D, (total, step) -> total + pow(step, 2)) AS train_step_squares",
    )
    return with_scale.selectExpr(
        "*", "posexplode(test_activity) AS (place, actual)"
    ).selectExpr(
        "* EXCEPT (place)", "place + 1 AS ahead", "test_event_date[place] AS event_date"
    )
