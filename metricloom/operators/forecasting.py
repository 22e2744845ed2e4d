"""Forecast daily activity with damped local trend models.

A *history* DataFrame has one row per series, with daily values in array columns: ``event_date``,
``activity`` and the regressors. Spark explodes it into rows for candidates, folds and future days.
Only fitting runs outside the JVM: a fitted model is a struct of parameters, and predictions are
native column expressions.
"""

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.arrays import array_sum, dot, explode_options
from metricloom.functions.clock import period_flag
from metricloom.operators.kernels import batches, damped_trend, heavy_tails, posterior
from metricloom.operators.kernels.damped_trend import DAMPING
from metricloom.operators.layout import repartition_by_keys
from metricloom.operators.metrics import ACTIVITY, FEED_USERS
from metricloom.operators.series import build_daily_series, pack_series


class ModelSpec(NamedTuple):
    """A model's global trend type and regressors."""

    global_trend: str
    regressors: list[str]


REGRESSORS = ["dau", "event_flag"]
CANDIDATES = {
    1: ModelSpec("linear", []),
    2: ModelSpec("loglinear", []),
    3: ModelSpec("linear", ["dau"]),
    4: ModelSpec("loglinear", ["dau"]),
    5: ModelSpec("linear", ["dau", "event_flag"]),
    6: ModelSpec("loglinear", ["dau", "event_flag"]),
}
ALL_MODEL_IDS = tuple(CANDIDATES)
COEFFICIENT_SIGNS = {"positive": 1, "negative": -1, "free": 0}
# Supported error distributions. With 'student', outlier days get almost no weight.
ERROR_DISTRIBUTIONS = ("normal", "student")
HORIZON_DAYS = 30
PREDICTION_COLUMNS = ("prediction_5", "prediction", "prediction_95")
SMOOTHING_RATES = (0.1, 0.3, 0.5, 0.7, 0.9)
POSTERIOR_DRAWS = 2_000

_QUANTILE_95 = (
    f"if(errors = 'student', {heavy_tails.QUANTILE_95}D, {NormalDist().inv_cdf(0.95)}D)"
)
_MODEL_INPUTS = ("activity", "is_loglinear", *REGRESSORS)
_MODEL_SCHEMA = """
    alpha double, beta double, global_level double, global_slope double,
    coefficients array<double>, local_level double, local_slope double, noise_sd double,
    slope_sd double, response_mean double, response_sd double,
    regressor_means array<double>, regressor_sds array<double>, days int, loglinear boolean"""


def build_activity_history(
    events: DataFrame,
    keys: Sequence[str],
    start_date: date,
    end_date: date,
    campaign_period: tuple[date, date] | None = None,
) -> DataFrame:
    """Build the history of each key active in the date range, or of the whole app if no keys.

    If ``campaign_period`` is given, the ``dau`` and ``event_flag`` regressors are included.
    Omit it when no model needs them, because DAU requires a shuffle by user.
    """
    if campaign_period is None:
        daily = build_daily_series(
            events, keys, {"activity": ACTIVITY}, start_date, end_date
        )
    else:
        daily = build_daily_series(
            events,
            keys,
            {"activity": ACTIVITY, "dau": FEED_USERS},
            start_date,
            end_date,
        )
        daily = daily.withColumn(
            "event_flag", period_flag(F.col("event_date"), *campaign_period)
        )
    history = pack_series(daily, keys)
    return history.filter(F.array_max("activity") > 0) if keys else history


def with_candidates(
    history: DataFrame, model_ids: Sequence[int] = ALL_MODEL_IDS
) -> DataFrame:
    """Explode to one row per candidate model, zeroing unused regressors so they have no effect."""
    options = ((model_id, *CANDIDATES[model_id]) for model_id in model_ids)
    schema = "model_id int, global_trend string, regressors array<string>"
    masked = {
        name: F.when(F.array_contains("regressors", name), values).otherwise(
            _zero_array()
        )
        for name, values in _regressor_columns(model_ids).items()
    }
    return history.select("*", explode_options(options, schema)).withColumns(
        {"is_loglinear": F.col("global_trend") == "loglinear", **masked}
    )


def fit_activity_model(errors: str = "normal") -> Column:
    """Return a column that fits the activity model for each row of ``with_candidates``."""
    return _apply_fit_udf(*_MODEL_INPUTS, errors=errors)


def fit_models(
    history: DataFrame,
    keys: Sequence[str],
    model_ids: Sequence[int] = ALL_MODEL_IDS,
    errors: str = "normal",
) -> DataFrame:
    """Fit each candidate and its DAU model, returning the model table used by ``forecast``.

    With 'student' ``errors``, each model also flags outlier training days in ``is_extreme``.
    """
    uses_dau = any("dau" in CANDIDATES[model_id].regressors for model_id in model_ids)
    dau = _regressor_columns(model_ids)["dau"]
    dau_errors = errors if uses_dau else "normal"
    with_dau = history.withColumn(
        "dau_model", _apply_fit_udf(dau, F.lit(False), errors=dau_errors)
    )
    return with_candidates(with_dau, model_ids).select(
        *keys,
        "model_id",
        "global_trend",
        "regressors",
        F.lit(errors).alias("errors"),
        F.array_max("event_date").alias("last_day"),
        fit_activity_model(errors).alias("model"),
        "dau_model",
    )


def with_prediction(df: DataFrame) -> DataFrame:
    """Add ``prediction`` = ``trend`` + ``regression`` for each ``model`` at horizon ``ahead``.

    ``dau`` and ``event_flag`` must hold the forecast day's values. The regression component is
    relative to a baseline of mean DAU and no campaign. Activity cannot be negative, so the trend
    is clipped to keep the sum non-negative.
    """
    return _with_trend_forecast(df, "model").selectExpr(
        "*",
        """model.coefficients[0] * (dau - model.regressor_means[0])
           + model.coefficients[1] * event_flag AS regression""",
        """greatest(model_trend - model.coefficients[1] * model.regressor_means[1], 0 - regression)
           AS trend""",
        "trend + regression AS prediction",
    )


def forecast(
    models: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON_DAYS,
    campaign_period: tuple[date, date] | None = None,
) -> DataFrame:
    """Forecast ``horizon`` days for each model, with 5th and 95th percentiles.

    Days in ``campaign_period`` are flagged as campaign days. Future DAU is itself forecast, and
    its uncertainty widens the prediction intervals of models that use it.
    """
    horizon_df = models.selectExpr("*", f"explode(sequence(1, {horizon}, 1)) AS ahead")
    future_df = _with_trend_forecast(horizon_df, "dau_model").selectExpr(
        "*",
        "greatest(dau_model_trend, 0) AS dau",
        "date_add(last_day, ahead) AS forecast_date",
        "model.coefficients[0] AS dau_coefficient",
    )
    event_flag = (
        period_flag(F.col("forecast_date"), *campaign_period)
        if campaign_period
        else F.lit(0)
    )
    margin = f"{_QUANTILE_95} * sqrt(model_variance + pow(dau_coefficient, 2) * dau_model_variance)"
    return with_prediction(future_df.withColumn("event_flag", event_flag)).selectExpr(
        *keys,
        "model_id",
        "global_trend",
        "forecast_date",
        "dau AS dau_forecast",
        "dau_coefficient",
        "trend",
        "regression",
        f"greatest(prediction - {margin}, 0) AS prediction_5",
        "prediction",
        f"prediction + {margin} AS prediction_95",
    )


def coefficients(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the raw (activity per unit) and standardized coefficients of each model."""
    terms = models.select(
        "*", F.posexplode(F.lit(REGRESSORS)).alias("place", "regressor")
    )
    return terms.filter("array_contains(regressors, regressor)").selectExpr(
        *keys,
        "model_id",
        "regressor",
        "model.regressor_sds[place] AS regressor_sd",
        "model.response_sd AS activity_sd",
        "model.coefficients[place] AS coefficient",
        "try_divide(coefficient * regressor_sd, activity_sd) AS standardized",
    )


def fit_regression(
    history: DataFrame,
    keys: Sequence[str],
    signs: Sequence[str],
    errors: str = "normal",
) -> DataFrame:
    """Fit each series with a log-linear global trend and any number of regressors.

    The ``regressors`` column holds one array of values per day, matched by position, not name.
    ``signs`` constrains each coefficient to be 'positive', 'negative' or 'free'. A regressor that
    is constant in training gets a coefficient of 0.
    """
    if not signs or not set(signs) <= set(COEFFICIENT_SIGNS):
        raise ValueError(
            f"name at least one regressor, each with a sign of {', '.join(COEFFICIENT_SIGNS)}"
        )
    regressors = (
        F.expr(f"transform(regressors, day -> day[{i}])") for i in range(len(signs))
    )
    model = _apply_fit_udf(
        "activity",
        F.lit(True),
        *regressors,
        signs=[*map(COEFFICIENT_SIGNS.get, signs)],
        errors=errors,
    )
    last_day = F.array_max("event_date").alias("last_day")
    return history.select(
        *keys, F.lit(errors).alias("errors"), last_day, model.alias("model")
    )


def forecast_with_regressors(
    future_df: DataFrame, keys: Sequence[str], regressor_names: Sequence[str]
) -> DataFrame:
    """Forecast rows that have a ``fit_regression`` model, an ``event_date`` and ``regressors``.

    ``planned`` and ``coefficients`` map each regressor's name to its value and its effect per unit.
    The prediction is ``trend`` plus their dot product and is not clipped at 0. The prediction
    interval assumes that the planned values are known exactly.
    """
    weights = F.col("model.coefficients")
    prediction = F.col("prediction")
    margin = F.expr(f"{_QUANTILE_95} * sqrt(model_variance)")
    horizon_df = future_df.withColumn("ahead", F.datediff("event_date", "last_day"))
    return (
        _with_trend_forecast(horizon_df, "model")
        .withColumn(
            "trend", F.col("model_trend") - dot(weights, F.col("model.regressor_means"))
        )
        .withColumn("prediction", F.col("trend") + dot(weights, F.col("regressors")))
        .select(
            *keys,
            F.col("event_date").alias("forecast_date"),
            F.map_from_arrays(F.lit(list(regressor_names)), "regressors").alias(
                "planned"
            ),
            F.map_from_arrays(F.lit(list(regressor_names)), weights).alias(
                "coefficients"
            ),
            "trend",
            (prediction - margin).alias("prediction_5"),
            prediction,
            (prediction + margin).alias("prediction_95"),
        )
    )


def rank_by_wbic(
    candidates: DataFrame,
    keys: Sequence[str],
    draws: int = POSTERIOR_DRAWS,
    seed: int = 0,
) -> DataFrame:
    """Rank each series' candidates by WBIC (Watanabe 2013); lower is better.

    WBIC is the mean deviance under the posterior at temperature ln(days). It is null for a
    constant series, which every model fits perfectly. ``delta`` is the difference from the best
    model, and a low ``effective_draws`` indicates an imprecise estimate.
    """
    kernel = batches.fit_in_chunks(posterior.wbic, draws=draws, seed=seed)
    wbic_udf = F.arrow_udf(kernel, "wbic double, effective_draws double")
    scored = candidates.withColumn("score", wbic_udf(*_MODEL_INPUTS))
    rank_window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last("wbic"), "model_id"
    )
    return scored.select(*keys, "model_id", "score.*").withColumns(
        {
            "delta": F.col("wbic") - F.first("wbic").over(rank_window),
            "place": F.row_number().over(rank_window),
        }
    )


def summarize_parameters(
    candidates: DataFrame,
    keys: Sequence[str],
    draws: int = POSTERIOR_DRAWS,
    seed: int = 0,
) -> DataFrame:
    """Compute the posterior mean, standard deviation and percentiles of each model parameter."""
    statistics = ("mean", "sd", "q05", "median", "q95")
    common_params = ["noise_sd", "global_level", "global_slope"]
    schema = (
        "".join(f"{name} array<double>, " for name in statistics)
        + "effective_draws double"
    )
    kernel = batches.fit_in_chunks(posterior.summarize, draws=draws, seed=seed)
    summarized = repartition_by_keys(candidates, [*keys, "model_id"]).withColumn(
        "summary", F.arrow_udf(kernel, schema)(*_MODEL_INPUTS)
    )
    return (
        summarized.select(
            "*",
            F.posexplode(F.lit(common_params + REGRESSORS)).alias("place", "parameter"),
        )
        .filter(
            F.col("parameter").isin(common_params)
            | F.array_contains("regressors", F.col("parameter"))
        )
        .selectExpr(
            *keys,
            "model_id",
            "parameter",
            *(f"summary.{name}[place] AS {name}" for name in statistics),
            "summary.effective_draws",
        )
    )


def tune_smoothing(
    history: DataFrame, keys: Sequence[str], rates: Sequence[float] = SMOOTHING_RATES
) -> DataFrame:
    """Fit a linear trend, then grid-search damped smoothing of its residuals to minimize ``sse``.

    Every pair of ``rates`` is tried as (alpha, beta); near ties go to the smallest pair. This is
    a simple two-step estimate, without priors or regressors.
    """

    def make_state(level: Column, slope: Column, sse: Column) -> Column:
        return F.struct(
            level.alias("local_level"), slope.alias("local_slope"), sse.alias("sse")
        )

    def update_state(state: Column, residual: Column) -> Column:
        slope = DAMPING * state["local_slope"]
        level = state["local_level"] + slope
        error = residual - level
        step = F.col("alpha") * error
        return make_state(
            level + step, slope + F.col("beta") * step, state["sse"] + error * error
        )

    rate_grid = F.explode(F.lit(list(rates)))
    zero = F.lit(0.0)
    trials = (
        _with_linear_trend(history)
        .withColumn("alpha", rate_grid)
        .withColumn("beta", rate_grid)
        .withColumn(
            "final",
            F.aggregate("remainders", make_state(zero, zero, zero), update_state),
        )
        .select(*keys, "alpha", "beta", "global_level", "global_slope", "final.*")
    )
    window = Window.partitionBy(*keys)
    near_best = trials.withColumn("least", F.min("sse").over(window)).filter(
        "sse - least <= 1e-9 * (1 + least)"
    )
    ranked = near_best.withColumn(
        "place", F.row_number().over(window.orderBy("alpha", "beta"))
    )
    return ranked.filter("place = 1").drop("least", "place")


def _with_linear_trend(history: DataFrame) -> DataFrame:
    """Add the least-squares linear trend of the activity, with its residuals in ``remainders``."""
    num_days = F.size("activity")
    level = F.col("global_level")
    slope = F.col("global_slope")
    midpoint = (num_days - 1) / 2
    moment = array_sum(
        F.transform("activity", lambda value, day: value * (day - midpoint))
    )
    residuals = F.transform("activity", lambda value, day: value - level - slope * day)
    return (
        history.withColumn(
            "global_slope", F.try_divide(12 * moment, num_days**3 - num_days)
        )
        .withColumn("global_level", array_sum("activity") / num_days - slope * midpoint)
        .withColumn("remainders", residuals)
    )


def _apply_fit_udf(
    *inputs: Column | str, signs: Sequence[int] | None = None, errors: str = "normal"
) -> Column:
    if errors not in ERROR_DISTRIBUTIONS:
        raise ValueError(
            f"the errors are {' or '.join(ERROR_DISTRIBUTIONS)}, not {errors}"
        )
    kernel, schema = damped_trend.fit, _MODEL_SCHEMA
    if errors == "student":
        kernel = heavy_tails.fit
        schema = f"{_MODEL_SCHEMA}, is_extreme array<boolean>"
    return F.arrow_udf(batches.fit_in_chunks(kernel, signs=signs), schema)(*inputs)


def _regressor_columns(model_ids: Sequence[int]) -> dict[str, Column]:
    """Map regressors to array columns. Unused ones are zeros and need not be in the history."""
    used = {name for model_id in model_ids for name in CANDIDATES[model_id].regressors}
    return {name: F.col(name) if name in used else _zero_array() for name in REGRESSORS}


def _zero_array() -> Column:
    return F.expr("array_repeat(0, size(activity))")


def _with_trend_forecast(df: DataFrame, model_col: str) -> DataFrame:
    """Add ``<model_col>_trend`` and ``<model_col>_variance`` for a model at horizon ``ahead``.

    The variance combines the forecast day's noise, uncertainty in the global slope, and errors
    propagated from intervening days, weighted by ``lasting - fading * damping^j`` after j days.
    """
    terms = df.selectExpr("*", f"{model_col}.*", f"{DAMPING}D AS damping").selectExpr(
        "*",
        "if(loglinear, ln(days), days - 1) AS last_clock",
        "if(loglinear, ln(days + ahead), days + ahead - 1) AS clock",
        "alpha * beta * damping / (1 - damping) AS fading",
        "alpha + fading AS lasting",
        """(ahead - 1) * pow(lasting, 2)
           - 2 * lasting * fading * (damping - pow(damping, ahead)) / (1 - damping)
           + pow(fading, 2) * (pow(damping, 2) - pow(damping, 2 * ahead)) / (1 - pow(damping, 2))
           AS carried""",
    )
    return terms.selectExpr(
        *df.columns,
        f"""global_level + global_slope * clock + local_level
            + local_slope * damping * (1 - pow(damping, ahead)) / (1 - damping) AS {model_col}_trend""",
        f"""pow(noise_sd, 2) * (1 + carried) + pow(slope_sd * (clock - last_clock), 2)
            AS {model_col}_variance""",
    )
