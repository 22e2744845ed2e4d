"""Estimate the causal impact of an event using a counterfactual model fitted to the pre-period.

Follows Brodersen et al. (2015), *Inferring causal impact using Bayesian structural time-series
models*, with a grid of variances in place of their sampler. The input has one row per series,
with arrays of daily values whose first ``training_days`` elements precede the event. Post-period
days are numbered from 1.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.arrays import array_sum, dot
from metricloom.functions.tails import normal_tail
from metricloom.operators.kernels import batches, state_space

CONFIDENCE = 0.95

_FIT_SCHEMA = """
    noise_var double, level_step_var double, slope_step_var double, log_likelihood double,
    state array<double>, covariance array<array<double>>"""
_TRACED_FIT_SCHEMA = (
    f"{_FIT_SCHEMA}, expected array<double>, expected_var array<double>"
)


def fit_counterfactual(
    values: str,
    trend: bool,
    covariates: Sequence[str] = (),
    most_likely: bool = False,
    traced: bool = False,
) -> Column:
    """Fit a local level model, or a local linear ``trend`` model, to the training days only.

    Nulls are treated as missing days. ``state`` holds the level, the slope and one coefficient per
    covariate after the last training day, and ``covariance`` is their covariance matrix. A few
    weeks of data cannot identify the variances, so by default the fit averages over all plausible
    values; the single ``most_likely`` model gives intervals that are too narrow. A ``traced`` fit
    also stores the one-step-ahead prediction for each training day.
    """
    options = {"trend": trend, "most_likely": most_likely, "traced": traced}
    kernel = batches.fit_in_chunks(state_space.fit, **options)
    training_cols = (
        F.slice(name, 1, "training_days") for name in (values, *covariates)
    )
    return F.arrow_udf(kernel, _TRACED_FIT_SCHEMA if traced else _FIT_SCHEMA)(
        *training_cols
    )


def with_effect(
    fitted: DataFrame,
    values: str,
    first: Column,
    last: Column,
    covariates: Sequence[str] = (),
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Compare the total over days ``first`` to ``last`` with the prediction from ``fit``.

    Adds ``actual``, ``predicted`` with its standard ``deviation`` and its interval
    ``low``..``high``, ``effect``, ``relative_effect`` and ``significant``.
    """

    def sum_period(name: str) -> Column:
        return array_sum(
            F.slice(name, F.col("training_days") + first, last - first + 1)
        )

    return _compare(
        fitted, list(map(sum_period, (values, *covariates))), first, last, confidence
    )


def estimate_total_effect(
    fitted: DataFrame,
    values: str,
    covariates: Sequence[str] = (),
    first: int = 1,
    last: str | None = None,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Apply ``with_effect`` from day ``first`` to the day in column ``last`` (default: series end).

    If the range covers the whole post-period, zero-valued days may be omitted from the arrays.
    """
    day_range = F.lit(first), _last_day_index(values, last)
    return with_effect(fitted, values, *day_range, covariates, confidence)


def estimate_daily_effects(
    fitted: DataFrame,
    keys: Sequence[str],
    values: str,
    covariates: Sequence[str] = (),
    first: int = 1,
    last: str | None = None,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return the pointwise and cumulative effect for each day of ``estimate_total_effect``."""
    series_cols = [values, *covariates]
    day = F.col("day")
    daily_df = _explode_post_period(
        fitted, keys, series_cols, _last_day_index(values, last)
    )
    window = Window.partitionBy(*keys).orderBy("day")
    running_totals = {
        f"{name}_so_far": F.sum(name).over(window) for name in series_cols
    }
    totals_df = daily_df.filter(day >= first).withColumns(running_totals)
    cumulative_df = _compare(
        totals_df, list(map(F.col, running_totals)), F.lit(first), day, confidence
    ).selectExpr(
        *daily_df.columns,
        "actual AS cumulative_actual",
        "effect AS cumulative_effect",
        "actual - high AS cumulative_low",
        "actual - low AS cumulative_high",
    )
    return _compare(
        cumulative_df, list(map(F.col, series_cols)), day, day, confidence
    ).select(
        *keys,
        "event_date",
        "actual",
        "cumulative_actual",
        "predicted",
        "low",
        "high",
        "effect",
        "cumulative_effect",
        "cumulative_low",
        "cumulative_high",
    )


def get_in_sample_predictions(
    fitted: DataFrame, keys: Sequence[str], values: str, confidence: float = CONFIDENCE
) -> DataFrame:
    """Return each training day's actual value and one-step-ahead prediction from a ``traced`` fit.

    The first two days only initialize the model and are excluded.
    """
    zipped = f"arrays_zip(event_date, {values}, fit.expected, fit.expected_var)"
    z_critical = NormalDist().inv_cdf((1 + confidence) / 2)
    return fitted.selectExpr(
        *keys,
        f"inline(slice({zipped}, 3, greatest(training_days - 2, 0)))"
        " AS (event_date, actual, predicted, variance)",
    ).selectExpr(
        *keys,
        "event_date",
        "actual",
        "predicted",
        f"predicted - {z_critical}D * sqrt(variance) AS low",
        f"predicted + {z_critical}D * sqrt(variance) AS high",
        "actual - predicted AS residual",
        "actual < low OR actual > high AS outside",
    )


def summarize_fit(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each model's bias and interval miss rate from ``get_in_sample_predictions``.

    A well-calibrated model has a bias near 0 and a miss rate near 5%.
    """
    return predictions.groupBy(*keys).agg(
        F.expr("avg(residual) AS mean_residual"),
        F.expr("avg(int(outside)) AS outside_share"),
    )


def tail_probability() -> Column:
    """Return the one-sided p-value of the observed effect under the null of no effect."""
    abs_effect = F.abs("effect")
    zero_variance_p = F.when(abs_effect > 0, 0.0).otherwise(0.5)
    return F.coalesce(
        normal_tail(F.try_divide(abs_effect, "deviation")), zero_variance_p
    )


def apply_kalman_filter(
    series_df: DataFrame,
    keys: Sequence[str],
    values: str,
    noise_var: float = 1.0,
    level_step_var: float = 0.1,
    slope_step_var: float = 0.001,
) -> DataFrame:
    """Estimate each series' daily level and slope from the observations up to that day.

    Runs a Kalman filter for a local linear trend with known variances. The initial level is the
    first value and the initial slope is 0, both with variance 1.
    """
    fields = ("predicted", "level", "slope", "level_var", "covariance", "slope_var")

    def make_state(*columns: Column) -> Column:
        schema = ", ".join(f"{name} double" for name in fields)
        return F.struct(*columns).cast(f"struct<{schema}>")

    def append_next_state(states: Column, value: Column) -> Column:
        previous = F.element_at(states, -1)
        level, slope, level_var, covariance, slope_var = (
            previous[name] for name in fields[1:]
        )
        predicted = level + slope
        level_var += 2 * covariance + slope_var + level_step_var
        covariance += slope_var
        innovation_var = level_var + noise_var
        level_gain = level_var / innovation_var
        slope_gain = covariance / innovation_var
        updated = make_state(
            predicted,
            predicted + level_gain * (value - predicted),
            slope + slope_gain * (value - predicted),
            level_gain * noise_var,
            slope_gain * noise_var,
            slope_var + slope_step_var - slope_gain * covariance,
        )
        return F.concat(states, F.array(updated))

    initial = make_state(
        F.lit(None), F.col(values)[0], F.lit(0), F.lit(1), F.lit(0), F.lit(1)
    )
    states = F.aggregate(
        F.slice(values, 2, F.size(values)), F.array(initial), append_next_state
    )
    daily_df = series_df.withColumn("state", states).select(
        *keys, F.inline(F.arrays_zip("event_date", values, "state"))
    )
    return daily_df.select(*keys, "event_date", values, "state.*").drop(
        "covariance", "slope_var"
    )


def _compare(
    fitted: DataFrame,
    totals: Sequence[Column],
    first: Column,
    last: Column,
    confidence: float,
) -> DataFrame:
    """Compute the ``with_effect`` columns from the totals of the values and of each covariate."""
    fit, (actual, *covariates) = F.col("fit"), totals
    first = first.cast("double")
    last = last.cast("double")
    num_days = last - first + 1
    # Weights of the level, the slope and each coefficient in the predicted total.
    loadings = F.array(num_days, (first + last) / 2 * num_days, *covariates)
    state_var = dot(
        loadings, F.transform(fit["covariance"], lambda row: dot(row, loadings))
    )
    variance = (
        F.abs(state_var)
        + fit["noise_var"] * num_days
        + _drift_variance(fit, first, last)
    )
    estimates = {
        "actual": actual.cast("double"),
        "predicted": dot(loadings, fit["state"]),
        "deviation": F.sqrt(variance),
    }
    z_critical = NormalDist().inv_cdf((1 + confidence) / 2)
    return fitted.withColumns(estimates).selectExpr(
        "*",
        f"predicted - {z_critical}D * deviation AS low",
        f"predicted + {z_critical}D * deviation AS high",
        "actual - predicted AS effect",
        "try_divide(effect, predicted) AS relative_effect",
        "actual < low OR actual > high AS significant",
    )


def _drift_variance(fit: Column, first: Column, last: Column) -> Column:
    """Return the variance that future level and slope shocks add to a predicted total.

    A shock affects every later day, so daily errors are correlated and their variances cannot
    simply be summed. Each factor has one term for shocks before the first day, which affect
    every day in the range, and one for shocks within the range.
    """
    offset, num_days = first - 1, last - first + 1
    level_factor = (
        offset * num_days**2 + num_days * (num_days + 1) * (2 * num_days + 1) / 6
    )
    slope_factor = offset * num_days**2 * (3 * last**2 + offset**2 - 1) / 12
    slope_factor += (num_days**3 - num_days) * (3 * num_days**2 - 2) / 60
    return fit["level_step_var"] * level_factor + fit["slope_step_var"] * slope_factor


def _explode_post_period(
    fitted: DataFrame, keys: Sequence[str], series_cols: Sequence[str], last: Column
) -> DataFrame:
    """Explode to one row per ``day`` from 0 to ``last``, zero-filling days not in the arrays."""
    post_period = f"slice(arrays_zip(event_date, {', '.join(series_cols)}), training_days, size(event_date))"
    observations = fitted.select(
        *keys,
        "fit",
        last.alias("last"),
        F.element_at("event_date", F.col("training_days")).alias("trained"),
        F.expr(f"inline({post_period})").alias("seen_on", *series_cols),
    ).withColumn("seen", F.datediff("seen_on", "trained"))
    next_observed_day = F.lead("seen").over(Window.partitionBy(*keys).orderBy("seen"))
    day_ranges = observations.withColumn(
        "until", F.coalesce(next_observed_day - 1, "last")
    )
    return day_ranges.selectExpr(
        "*", "explode(sequence(seen, until)) AS day"
    ).selectExpr(
        *keys,
        "fit",
        "day",
        "date_add(trained, day) AS event_date",
        *(f"if(day = seen, {name}, 0) AS {name}" for name in series_cols),
    )


def _last_day_index(values: str, last_day_col: str | None) -> Column:
    return (
        F.col(last_day_col) if last_day_col else F.size(values) - F.col("training_days")
    )
