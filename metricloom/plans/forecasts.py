"""Queries that fit, evaluate and apply per-city activity forecasting models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.arrays import array_sum
from metricloom.functions.clock import DAY, period_flag
from metricloom.functions.ratios import snap_to_zero
from metricloom.jobs.forecast import (
    check_forecast_horizon,
    forecast_activity,
    forecast_despite_outliers,
    plan_capacity,
)
from metricloom.operators import backtesting, forecasting
from metricloom.operators.filters import filter_date_range, filter_known_city
from metricloom.operators.forecasting import HORIZON_DAYS, PREDICTION_COLUMNS
from metricloom.operators.metrics import (
    ACTIVITY,
    FEED_ACTIVITY,
    FEED_USERS,
    MESSAGE_ACTIVITY,
    MESSAGES,
    aggregate_metrics,
)
from metricloom.operators.series import build_daily_series, with_future_days
from metricloom.plans.app_calendar import (
    CONTEST_FLAG_PERIOD,
    FORECAST_TRAINING_PERIOD,
    NEXT_CAMPAIGN_WEEK,
    YESTERDAY,
)
from metricloom.sources.folders import materialize, create_work_folder
from metricloom.sources.readers import Source, read_events

_CITY = ["city_id"]


def activity_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast 30 days of app-wide activity using the model with the best backtest score.

    Activity measures server load as the number of feed rows with an action plus messages with a
    receiver.
    """
    output_path = create_work_folder(spark, "forecast").path
    return forecast_activity(
        spark, source, output_path, *FORECAST_TRAINING_PERIOD, CONTEST_FLAG_PERIOD
    )


def capacity_scenarios(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast 30 days of activity per city, with and without the planned campaign week.

    The regressors are DAU, a campaign flag and a weekend flag. The 'baseline' scenario holds DAU at
    the last training week's mean; 'campaign' raises it by 20% and sets the flag for one week.
    """
    events = filter_known_city(read_events(spark, source))
    train_end = FORECAST_TRAINING_PERIOD[1]
    event_date = F.col("event_date")
    weekend_flag = F.expr("int(weekday(event_date) >= 5)")
    daily_users = materialize(
        build_daily_series(
            events, _CITY, {"dau": FEED_USERS}, *FORECAST_TRAINING_PERIOD
        )
    )
    past_regressors = daily_users.withColumns(
        {"flag": period_flag(event_date, *CONTEST_FLAG_PERIOD), "weekend": weekend_flag}
    )

    is_campaign_day = (F.col("scenario") == "campaign") & event_date.between(
        *NEXT_CAMPAIGN_WEEK
    )
    future_regressors = (
        daily_users.filter(event_date > train_end - 7 * DAY)
        .groupBy(*_CITY)
        .agg(F.avg("dau").alias("dau"))
        .withColumn("scenario", F.explode(F.lit(["baseline", "campaign"])))
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS))))
        .withColumn("event_date", F.date_add(F.lit(train_end), "ahead"))
        .withColumns({"flag": is_campaign_day.cast("int"), "weekend": weekend_flag})
        .withColumn("dau", F.expr("if(flag = 1, 1.2D * dau, dau)"))
    )
    coefficient_signs = {"dau": "positive", "flag": "positive", "weekend": "free"}
    output_path = create_work_folder(spark, "capacity").path
    load_forecast = plan_capacity(
        spark,
        source,
        output_path,
        *FORECAST_TRAINING_PERIOD,
        coefficient_signs,
        past_regressors,
        future_regressors,
        by=_CITY,
    )
    return load_forecast.selectExpr(
        *_CITY,
        "scenario",
        "forecast_date",
        "planned.dau AS planned_dau",
        "int(planned.flag) AS flag",
        "int(planned.weekend) AS weekend",
        *(f"coefficients.{name} AS {name}_coefficient" for name in coefficient_signs),
        "trend",
        *PREDICTION_COLUMNS,
    )


def forecast_outlier_resistant(spark: SparkSession, source: Source) -> DataFrame:
    """Return each city's training days with outliers flagged, followed by a robust 30-day forecast.

    The model detects outliers such as spam bursts or outages without manual labels.
    """
    output_path = create_work_folder(spark, "forecast").path
    return forecast_despite_outliers(
        spark, source, output_path, *FORECAST_TRAINING_PERIOD, by=_CITY
    )


def forecast_horizon_check(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the error and coverage of each city's chained forecast at horizons of 1 to 30 days.

    Where ``mae`` exceeds ``baseline_mae``, the model is worse than a naive last-value forecast.
    """
    output_path = create_work_folder(spark, "horizon").path
    return check_forecast_horizon(
        spark,
        source,
        output_path,
        *FORECAST_TRAINING_PERIOD,
        CONTEST_FLAG_PERIOD,
        by=_CITY,
    )


def forecast_input_frame(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate per-city metrics on days with events in both services and append 30 future days."""
    events = filter_date_range(
        filter_known_city(read_events(spark, source)), None, FORECAST_TRAINING_PERIOD[1]
    )
    metrics = {
        "dau": FEED_USERS,
        "feed_activity": FEED_ACTIVITY,
        "message_activity": MESSAGE_ACTIVITY,
        "total_activity": ACTIVITY,
        "messages": MESSAGES,
    }
    daily_metrics = aggregate_metrics(events, [*_CITY, "event_date"], metrics).filter(
        "dau > 0 AND messages > 0"
    )
    event_flag = F.when(F.col("is_future"), 0).otherwise(
        period_flag(F.col("event_date"), *CONTEST_FLAG_PERIOD)
    )
    return with_future_days(
        daily_metrics.drop("messages"), _CITY, HORIZON_DAYS
    ).withColumn("event_flag", event_flag)


def damped_trend_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return each city's best smoothing parameters, linear trend and final state."""
    models = forecasting.tune_smoothing(_load_city_activity(spark, source), _CITY)
    snapped_columns = {
        name: snap_to_zero(F.col(name)) for name in models.columns if name not in _CITY
    }
    return create_work_folder(spark, "smoothing-models").write(
        models.withColumns(snapped_columns)
    )


def forecast_damped_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast 30 days per city without regressors, for both global trend types."""
    models = forecasting.fit_models(
        _load_city_activity(spark, source), _CITY, model_ids=[1, 2]
    )
    predictions = forecasting.forecast(models, _CITY)
    return predictions.select(
        *_CITY, "global_trend", "forecast_date", *PREDICTION_COLUMNS
    )


def forecast_chained_regressor(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast 30 days per city from predicted DAU, with trend and regression components."""
    component_columns = ("dau_forecast", "dau_coefficient", "trend", "regression")
    models = forecasting.fit_models(
        _load_city_activity_with_regressors(spark, source), _CITY, model_ids=[6]
    )
    return forecasting.forecast(models, _CITY).select(
        *_CITY, "forecast_date", *component_columns, *PREDICTION_COLUMNS
    )


def forecast_model_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Fit and store all six candidate models per city, then forecast 30 days with each.

    The global trend is linear for odd model ids and log-linear for even ones. Models 3 to 6 use
    DAU as a regressor, and models 5 and 6 add the contest flag.
    """
    models = forecasting.fit_models(
        _load_city_activity_with_regressors(spark, source), _CITY
    )
    predictions = forecasting.forecast(
        create_work_folder(spark, "models").write(models), _CITY
    )
    return predictions.select(*_CITY, "model_id", "forecast_date", *PREDICTION_COLUMNS)


def forecast_holdout_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each city's six forecasts on the holdout period after training.

    Unlike a backtest, this does not use actual DAU for the test days, so it evaluates the chained
    forecast end to end.
    """
    train_end = FORECAST_TRAINING_PERIOD[1]
    models = forecasting.fit_models(
        _load_city_activity_with_regressors(spark, source), _CITY
    )
    predictions = forecasting.forecast(
        models, _CITY, horizon=(YESTERDAY - train_end).days
    )
    holdout_events = filter_date_range(
        read_events(spark, source), train_end + DAY, YESTERDAY
    )
    join_keys = [*_CITY, "forecast_date"]
    actuals = aggregate_metrics(
        holdout_events.withColumn("forecast_date", holdout_events.event_date),
        join_keys,
        {"actual": ACTIVITY},
    )
    predictions_with_actuals = predictions.join(actuals, join_keys, "left").fillna(
        0, ["actual"]
    )
    return backtesting.score_holdout(predictions_with_actuals, [*_CITY, "model_id"])


def forecast_coefficients(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the activity added per daily active user and per campaign day, by city and model."""
    models = forecasting.fit_models(
        _load_city_activity_with_regressors(spark, source),
        _CITY,
        model_ids=[3, 4, 5, 6],
    )
    return forecasting.coefficients(models, _CITY)


def forecast_wbic(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each city's six candidate models by WBIC on the full training history."""
    return forecasting.rank_by_wbic(
        forecasting.with_candidates(_load_city_activity_with_regressors(spark, source)),
        _CITY,
    )


def forecast_parameter_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize parameter uncertainty for each city's best model, as selected by backtesting."""
    history = materialize(_load_city_activity_with_regressors(spark, source))
    ranking = backtesting.rank_models(
        backtesting.backtest_models(history, _CITY), _CITY
    )
    best_models = backtesting.select_best_model(ranking, _CITY)
    selected_candidates = forecasting.with_candidates(history).join(
        best_models, [*_CITY, "model_id"]
    )
    return forecasting.summarize_parameters(selected_candidates, _CITY)


def backtest_splits(spark: SparkSession, source: Source) -> DataFrame:
    """Split each city's active days into rolling and expanding folds.

    Each test window has seven active days. Cities with a shorter history have fewer folds, or none.
    """
    active_days = _load_city_activity(spark, source).selectExpr(
        *_CITY,
        "filter(event_date, (day, place) -> activity[place] > 0) AS days",
        "filter(activity, value -> value > 0) AS activity",
    )
    return backtesting.split_folds(active_days, ["days", "activity"]).select(
        *_CITY,
        "window_type",
        "fold",
        F.array_min("days").alias("train_start"),
        F.array_max("days").alias("train_end"),
        F.array_min("test_days").alias("test_start"),
        F.array_max("test_days").alias("test_end"),
        F.size("days").alias("train_days"),
        array_sum("activity", "bigint").alias("train_activity"),
        array_sum("test_activity", "bigint").alias("test_activity"),
    )


def backtest_predict(spark: SparkSession, source: Source) -> DataFrame:
    """Return each candidate model's predictions for the held-out week, per city and fold."""
    predictions = backtesting.backtest_models(
        _load_city_activity_with_regressors(spark, source), _CITY
    )
    return predictions.drop("train_steps", "train_step_squares")


def backtest_baseline_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score two naive forecasts on each city's folds as baselines for the candidate models."""
    predictions = backtesting.backtest_baselines(
        _load_city_activity(spark, source), _CITY
    )
    return backtesting.score_predictions(
        predictions, [*_CITY, "baseline", "window_type"]
    ).drop("actual_total")


def best_model_per_metric(spark: SparkSession, source: Source) -> DataFrame:
    """Score each candidate from stored backtest predictions and flag the best models.

    One model is flagged per city, window type and error metric. Ties go to the lowest model id.
    """
    predictions = backtesting.backtest_models(
        _load_city_activity_with_regressors(spark, source), _CITY
    )
    stored_predictions = create_work_folder(spark, "backtests").write(predictions)
    return backtesting.rank_models(stored_predictions, _CITY).drop("place")


def _load_city_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Load each city's training history without regressors."""
    events = filter_known_city(read_events(spark, source))
    return forecasting.build_activity_history(events, _CITY, *FORECAST_TRAINING_PERIOD)


def _load_city_activity_with_regressors(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Load each city's training history with DAU and the contest flag as regressors."""
    events = filter_known_city(read_events(spark, source))
    return forecasting.build_activity_history(
        events, _CITY, *FORECAST_TRAINING_PERIOD, CONTEST_FLAG_PERIOD
    )
