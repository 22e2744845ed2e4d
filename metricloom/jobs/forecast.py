"""Forecast activity for capacity planning."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.operators import backtesting, forecasting
from metricloom.operators.layout import join_lookup
from metricloom.operators.series import pack_series
from metricloom.sources.folders import Folder, materialize
from metricloom.sources.readers import Source, read_events
from metricloom.sources.results import write_results


def forecast_activity(
    spark: SparkSession,
    source: Source,
    target: str,
    first_day: date,
    last_day: date,
    flagged: tuple[date, date],
    horizon: int = forecasting.HORIZON_DAYS,
    by: Sequence[str] = (),
    errors: str = "normal",
) -> DataFrame:
    """Fit six daily activity models, select the best by backtesting, and forecast with it.

    Models are trained on ``first_day`` to ``last_day``; ``flagged`` is the campaign period. ``by``
    lists event columns to group by, such as ``city_id``; models are fitted and selected per group.
    With ``errors='student'``, outlier days are downweighted everywhere except in the WBIC.

    Writes ``models``, ``scores``, ``best_models``, ``wbic``, the selected model's ``coefficients``
    and ``forecast``. Returns ``forecast``.
    """
    min_days = backtesting.WEEKLY_FOLDS.min_train + backtesting.WEEKLY_FOLDS.horizon
    if (last_day - first_day).days + 1 < min_days:
        raise ValueError(
            f"choosing a model by backtest takes at least {min_days} days of history"
        )
    events = _read_valid_events(spark, source, by)
    history = materialize(
        forecasting.build_activity_history(events, by, first_day, last_day, flagged)
    )

    folder = Folder(spark, target)
    backtests = backtesting.backtest_models(history, by, errors=errors)
    candidate_tables = {
        "models": forecasting.fit_models(history, by, errors=errors),
        "scores": backtesting.rank_models(backtests, by),
        "wbic": forecasting.rank_by_wbic(forecasting.with_candidates(history), by),
    }
    models, scores, _ = write_results(folder, candidate_tables).values()

    best_models = models.join(
        backtesting.select_best_model(scores, by), [*by, "model_id"]
    )
    tables = {
        "best_models": scores.filter("is_best").drop("place", "is_best"),
        "coefficients": forecasting.coefficients(best_models, by),
        "forecast": forecasting.forecast(best_models, by, horizon).selectExpr(
            *by,
            "forecast_date",
            "model_id",
            *forecasting.PREDICTION_COLUMNS,
            "trend",
            "regression",
        ),
    }
    return write_results(folder, tables)["forecast"]


def forecast_despite_outliers(
    spark: SparkSession,
    source: Source,
    target: str,
    first_day: date,
    last_day: date,
    horizon: int = forecasting.HORIZON_DAYS,
    global_trend: str = "loglinear",
    by: Sequence[str] = (),
) -> DataFrame:
    """Detect outliers in daily activity and produce a forecast that is robust to them.

    The model uses Student-t errors and a 'linear' or 'loglinear' global trend. A change lasting ten
    days is treated as a level shift, not an outlier. Writes ``training_days``, with ``actual``
    activity and an ``is_extreme`` flag, and ``forecast``. Returns the union of both tables.
    """
    _validate_forecast_window(first_day, last_day, horizon)
    spec = forecasting.ModelSpec(global_trend, [])
    model_ids = [
        model_id
        for model_id, candidate in forecasting.CANDIDATES.items()
        if candidate == spec
    ]
    if not model_ids:
        raise ValueError(f"the global trend is linear or loglinear, not {global_trend}")
    history = forecasting.build_activity_history(
        _read_valid_events(spark, source, by), by, first_day, last_day
    )
    passthrough_cols = [*by, "event_date", "activity"]
    models = materialize(
        forecasting.fit_models(history, passthrough_cols, model_ids, errors="student")
    )

    days_sql = "arrays_zip(event_date, activity, model.is_extreme)"
    tables = {
        "training_days": models.selectExpr(
            *by, f"inline({days_sql}) (event_date, actual, is_extreme)"
        ),
        "forecast": forecasting.forecast(models, by, horizon).selectExpr(
            *by, "forecast_date AS event_date", *forecasting.PREDICTION_COLUMNS
        ),
    }
    training_df, forecast_df = write_results(Folder(spark, target), tables).values()
    return training_df.unionByName(forecast_df, allowMissingColumns=True)


def check_forecast_horizon(
    spark: SparkSession,
    source: Source,
    target: str,
    first_day: date,
    last_day: date,
    flagged: tuple[date, date],
    horizon: int = forecasting.HORIZON_DAYS,
    by: Sequence[str] = (),
    model_id: int = max(forecasting.CANDIDATES),
    errors: str = "normal",
) -> DataFrame:
    """Evaluate error and interval coverage by lead time to assess the usable forecast horizon.

    Refits the model and its DAU model on an expanding window after each week of history. Writes
    all ``forecasts``, with bounds and actuals, and ``scores``. Returns ``scores``.
    """
    _validate_forecast_window(first_day, last_day, horizon)
    if model_id not in forecasting.CANDIDATES:
        raise ValueError(
            f"the models are {list(forecasting.CANDIDATES)}, not {model_id}"
        )
    folder = Folder(spark, target)
    events = _read_valid_events(spark, source, by)
    history = forecasting.build_activity_history(
        events, by, first_day, last_day, flagged
    )
    backtests = backtesting.backtest_chained_forecast(
        history, by, model_id, flagged, horizon, errors=errors
    )
    forecasts = (folder / "forecasts").write(backtests)
    return (folder / "scores").write(backtesting.score_by_lead_time(forecasts, by))


def plan_capacity(
    spark: SparkSession,
    source: Source,
    target: str,
    first_day: date,
    last_day: date,
    signs: Mapping[str, str],
    regressors: str | DataFrame,
    scenarios: str | DataFrame,
    horizon: int = forecasting.HORIZON_DAYS,
    by: Sequence[str] = (),
    errors: str = "normal",
) -> DataFrame:
    """Forecast daily activity for each scenario using user-supplied regressors.

    ``signs`` maps each regressor to a sign constraint: 'positive', 'negative' or 'free'.
    ``regressors`` holds the values for each training ``event_date``, and ``scenarios`` holds the
    planned values for each ``scenario`` and forecast date. Each is a DataFrame or Parquet path, and
    applies to all series unless it includes the ``by`` columns. Missing or duplicate values raise
    ``ValueError``. With ``errors='student'``, outlier days are downweighted.

    Writes ``coefficients`` and ``forecast``. Returns ``forecast``, whose ``planned`` and
    ``coefficients`` map columns are keyed by regressor name.
    """
    _validate_forecast_window(first_day, last_day, horizon)
    signs = dict(signs)
    scenario_keys = [*by, "scenario", "event_date"]
    if conflicts := sorted(signs.keys() & scenario_keys):
        raise ValueError(
            f"{', '.join(conflicts)} says which row it is, and cannot be a regressor"
        )
    regressors, scenarios = (
        spark.read.parquet(table) if isinstance(table, str) else table
        for table in (regressors, scenarios)
    )
    activity = forecasting.build_activity_history(
        _read_valid_events(spark, source, by), by, first_day, last_day
    )
    daily_df = activity.select(*by, F.inline(F.arrays_zip("event_date", "activity")))
    history = pack_series(
        _attach_regressors(daily_df, regressors, [*by, "event_date"], list(signs)), by
    )
    models = materialize(
        forecasting.fit_regression(history, by, list(signs.values()), errors)
    )

    # Scenarios are written by hand, so there are few enough names to collect to the driver.
    (scenario_names,) = scenarios.agg(F.collect_set("scenario")).first()
    scenario_col = F.explode(F.lit(scenario_names).cast("array<string>"))
    future_df = models.withColumn("scenario", scenario_col).selectExpr(
        "*", f"explode(sequence(last_day + 1, last_day + {horizon})) AS event_date"
    )
    inputs = _attach_regressors(future_df, scenarios, scenario_keys, list(signs))
    terms = models.select(
        "*", F.posexplode(F.lit(list(signs))).alias("place", "regressor")
    )
    tables = {
        "coefficients": terms.selectExpr(
            *by, "regressor", "model.coefficients[place] coefficient"
        ),
        "forecast": forecasting.forecast_with_regressors(
            inputs, [*by, "scenario"], list(signs)
        ),
    }
    return write_results(Folder(spark, target), tables)["forecast"]


def _read_valid_events(
    spark: SparkSession, source: Source, by: Sequence[str]
) -> DataFrame:
    return read_events(spark, source).dropna(subset=["time", *by])


def _validate_forecast_window(first_day: date, last_day: date, horizon: int) -> None:
    if first_day > last_day or horizon < 1:
        raise ValueError("a forecast takes at least one training day and one day ahead")


def _attach_regressors(
    daily_df: DataFrame,
    regressors: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
) -> DataFrame:
    """Join a ``regressors`` array to each day, requiring exactly one finite value per regressor."""
    if missing_cols := [
        name for name in ("event_date", *names) if name not in regressors.columns
    ]:
        raise ValueError(f"the regressors' table lacks {', '.join(missing_cols)}")
    # Rename columns by position to avoid quoting and collisions with internal column names.
    cols_by_name = {
        name: F.col(f"_{index}") for index, name in enumerate(regressors.columns)
    }
    renamed_df = regressors.toDF(
        *(f"_{index}" for index in range(len(regressors.columns)))
    )
    keys = [key for key in keys if key in cols_by_name]
    regressor_array = F.array(
        *(F.max(cols_by_name[name].cast("double")) for name in names)
    )
    lookup_df = renamed_df.groupBy(*(cols_by_name[key].alias(key) for key in keys)).agg(
        F.when(F.count("*") == 1, regressor_array).alias("regressors")
    )
    joined = materialize(
        join_lookup(daily_df, lookup_df, keys, regressors.count(), "left")
    )

    is_finite_sql = (
        "transform(regressors, value -> (abs(value) < double('inf')) IS TRUE)"
    )
    checks = joined.selectExpr(
        *keys, f"coalesce(array_position({is_finite_sql}, false), 1) AS lacking"
    )
    if invalid_row := checks.filter("lacking > 0").first():
        row_key = ", ".join(f"{key} {invalid_row[key]}" for key in keys)
        raise ValueError(
            f"{names[invalid_row.lacking - 1]} needs exactly one value for {row_key}"
        )
    return joined
