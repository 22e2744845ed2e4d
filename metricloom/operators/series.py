"""Reshape, gap-fill and compare time series.

A series has one point per day or bucket, so its length is bounded by the time range rather than
the event count. Each window partition or array holds at most one series.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.clock import (
    EPOCH,
    QUARTER_HOUR,
    bucket_start_from_number,
    bucket_number,
)
from metricloom.operators.filters import filter_date_range
from metricloom.operators.layout import fill_missing_rows, repartition_by_keys
from metricloom.operators.metrics import Metrics, aggregate_metrics


def unpivot_metrics(
    df: DataFrame,
    id_cols: Sequence[str],
    metric_cols: Sequence[str],
    value: str = "value",
) -> DataFrame:
    """Unpivot metric columns into ``metric`` and ``value``, using their widest common type.

    Unlike ``DataFrame.unpivot``, this preserves partitioning and avoids a downstream shuffle.
    """
    structs_sql = ", ".join(
        f"struct('{name}' AS metric, {name} AS {value})" for name in metric_cols
    )
    return df.selectExpr(*id_cols, f"inline(array({structs_sql}))")


def build_daily_series(
    events: DataFrame,
    keys: Sequence[str],
    metrics: Metrics,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Aggregate zero-filled daily metrics for each key with events in the inclusive date range."""
    daily = aggregate_metrics(
        filter_date_range(events, first_day, last_day), [*keys, "event_date"], metrics
    )
    return fill_missing_days(daily, keys, first_day, last_day)


def fill_missing_days(
    daily: DataFrame,
    keys: Sequence[str],
    first_day: date | Column,
    last_day: date | Column,
) -> DataFrame:
    """Zero-fill the missing days of each series from ``first_day`` to ``last_day``, inclusive.

    Input rows must be within the range. If keys are given, the bounds may be columns derived from
    them, and a series with a row in the range may also have later rows, which are left unchanged.
    """
    indexed = daily.withColumn("slot", F.unix_date("event_date")).drop("event_date")
    filled = _fill_missing_slots(
        indexed, keys, F.unix_date(F.lit(first_day)), F.unix_date(F.lit(last_day))
    )
    return filled.withColumn("slot", F.date_from_unix_date("slot")).withColumnRenamed(
        "slot", "event_date"
    )


def fill_missing_buckets(
    buckets: DataFrame,
    keys: Sequence[str],
    start: datetime,
    end: datetime,
    width: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Zero-fill the missing time buckets of each series in the range ``[start, end)``."""
    if start >= end:
        raise ValueError(f"there is no bucket from {start} until {end}")
    indexed = buckets.withColumn("slot", bucket_number("bucket_start", width)).drop(
        "bucket_start"
    )
    first_slot = (start - EPOCH) // width
    last_slot = (end - EPOCH) // width - 1
    filled = _fill_missing_slots(
        indexed, keys, F.lit(first_slot).cast("bigint"), F.lit(last_slot).cast("bigint")
    )
    return filled.withColumn(
        "slot", bucket_start_from_number(F.col("slot"), width)
    ).withColumnRenamed("slot", "bucket_start")


def _fill_missing_slots(
    points: DataFrame, keys: Sequence[str], first_slot: Column, last_slot: Column
) -> DataFrame:
    value_cols = [name for name in points.columns if name not in (*keys, "slot")]
    if not keys:
        spine = points.sparkSession.tvf.explode(
            F.sequence(first_slot, last_slot, F.lit(1))
        ).toDF("slot")
        return fill_missing_rows(points, spine, value_cols)

    # Each point generates the rows for the gap after it (the first also fills the leading gap),
    # which avoids building and joining a spine of all series.
    series_window = Window.partitionBy(*keys).orderBy("slot")
    fill_ranges = repartition_by_keys(points, keys).withColumns(
        {
            "since": F.when(
                F.lag("slot").over(series_window).isNull(), first_slot
            ).otherwise(F.col("slot")),
            "until": F.greatest(
                "slot", F.least(F.lead("slot").over(series_window) - 1, last_slot)
            ),
        }
    )
    return fill_ranges.selectExpr(
        "*", "explode(sequence(since, until)) AS filled"
    ).selectExpr(
        *keys,
        "filled AS slot",
        *(f"if(filled = slot, {name}, 0) AS {name}" for name in value_cols),
    )


def pack_series(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series into one row, with non-key columns as arrays sorted by ``event_date``."""
    columns = [
        "event_date",
        *(c for c in daily.columns if c not in (*keys, "event_date")),
    ]
    points = F.sort_array(F.collect_list(F.struct(*columns))).alias("points")
    packed = daily.groupBy(*keys).agg(points)
    return packed.selectExpr(*keys, *(f"points.{name} AS {name}" for name in columns))


def value_at_day_offset(
    value: Column | str, keys: Sequence[str], offset: int
) -> Column:
    """Return the value exactly ``offset`` calendar days later, or null if that day has no row."""
    date_window = Window.partitionBy(*keys).orderBy(F.unix_date("event_date"))
    return F.first(value).over(date_window.rangeBetween(offset, offset))


def neighbour_mean(keys: Sequence[str]) -> Column:
    """Average ``value`` over the previous and next day, falling back to whichever is present."""
    prev_value, next_value = (
        value_at_day_offset("value", keys, offset) for offset in (-1, 1)
    )
    return F.coalesce((prev_value + next_value) / 2, prev_value, next_value)


def get_latest_points(
    series: DataFrame, keys: Sequence[str], time_col: str, count: int
) -> DataFrame:
    """Return the latest ``count`` points of each series.

    Adds ``place`` (1 for the latest point) and ``previous`` (the preceding point's value).
    """
    recency_window = Window.partitionBy(*keys).orderBy(F.desc(time_col))
    # Rank in a separate step so Spark can drop older points before the shuffle. Keep one extra
    # point to supply the previous value.
    ranked = series.withColumn("place", F.row_number().over(recency_window))
    recent = ranked.filter(F.col("place") <= count + 1)
    with_previous = recent.withColumn("previous", F.lead("value").over(recency_window))
    return with_previous.filter(F.col("place") <= count)


def with_future_days(daily: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """Append ``horizon`` days to each series, with null values and ``is_future`` set to true."""
    value_cols = [name for name in daily.columns if name not in (*keys, "event_date")]
    is_last = F.col("event_date") == F.max("event_date").over(Window.partitionBy(*keys))
    with_horizon = daily.withColumn("reach", F.when(is_last, horizon).otherwise(0))
    return with_horizon.selectExpr(
        "*", "explode(sequence(0, reach)) AS ahead"
    ).selectExpr(
        *keys,
        "date_add(event_date, ahead) AS event_date",
        "ahead > 0 AS is_future",
        *(f"if(ahead = 0, {name}, NULL) AS {name}" for name in value_cols),
    )


def impute_outliers(
    series: DataFrame, outliers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``is_outlier`` and ``repaired``, which replaces outliers with the mean of adjacent days.

    ``outliers`` lists the ``outlier_date`` and ``metric`` to impute in every long-format series.
    """
    with_replacement = series.withColumn("stand_in", neighbour_mean([*keys, "metric"]))
    return with_outlier_flag(with_replacement, outliers).selectExpr(
        *series.columns, "is_outlier", "if(is_outlier, stand_in, value) AS repaired"
    )


def with_outlier_flag(series: DataFrame, outliers: DataFrame) -> DataFrame:
    """Add ``is_outlier``, true if the row's date and metric have an exact match in ``outliers``."""
    flags = outliers.selectExpr(
        "outlier_date AS event_date", "metric", "true AS is_outlier"
    )
    joined = series.join(flags.distinct(), ["event_date", "metric"], "left")
    return joined.fillna(False, ["is_outlier"])


def fit_scaling(training: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean and the sample and population standard deviations of each series.

    Both standard deviations are exactly 0 for a constant series.
    """
    has_variance = F.min("value") < F.max("value")
    return training.groupBy(*keys).agg(
        F.avg("value").alias("train_mean"),
        F.when(has_variance, F.stddev_samp("value")).otherwise(0).alias("train_sd"),
        F.when(has_variance, F.stddev_pop("value")).otherwise(0).alias("population_sd"),
    )


def standardized(value: Column, stddev_col: str = "train_sd") -> Column:
    """Return the z-score for rows joined to ``fit_scaling`` output; null for a constant series."""
    return F.try_divide(value - F.col("train_mean"), F.col(stddev_col))


def unstandardize(z_score: Column, stddev_col: str = "train_sd") -> Column:
    """Convert a z-score, such as a prediction or its bounds, back to the original scale."""
    return z_score * F.col(stddev_col) + F.col("train_mean")
