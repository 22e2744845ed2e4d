"""Detect anomalous time buckets using rolling interquartile range (IQR) bands."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from metricloom.functions.clock import (
    QUARTER_HOUR,
    bucket_start_from_number,
    bucket_number,
    bucket_start,
)
from metricloom.functions.ratios import change_pct, change_direction
from metricloom.operators.arrivals import first_poll_index
from metricloom.operators.filters import filter_time_range
from metricloom.operators.layout import join_lookup, repartition_by_keys
from metricloom.operators.metrics import (
    MONITORED,
    Metric,
    Metrics,
    aggregate_metrics,
    sum_by,
)
from metricloom.operators.series import fill_missing_buckets, unpivot_metrics
from metricloom.operators.slices import unpivot_dimensions

IQR_FACTOR = 4.0
LOOKBACK = 5

_FRAME_LENGTH = 2**40


def memory(lookback: int = LOOKBACK) -> int:
    """Return the number of preceding buckets needed to evaluate a bucket."""
    return lookback + lookback // 2


def aggregate_by_bucket(
    events: DataFrame,
    keys: Sequence[str] = (),
    metrics: Metrics = MONITORED,
    width: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Aggregate metrics per key and non-empty time bucket."""
    bucketed = events.withColumn("bucket_start", bucket_start("time", width))
    return aggregate_metrics(bucketed, [*keys, "bucket_start"], metrics)


def build_monitored_series(
    events: DataFrame,
    start: datetime,
    end: datetime,
    keys: Sequence[str] = (),
    width: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Build one series per key and monitored metric, zero-filling gaps so outages can alert."""
    buckets = aggregate_by_bucket(
        filter_time_range(events, start, end), keys, MONITORED, width
    )
    filled = fill_missing_buckets(buckets, keys, start, end, width)
    return unpivot_metrics(filled, [*keys, "bucket_start"], list(MONITORED))


def with_anomaly_bands(
    series: DataFrame,
    keys: Sequence[str] = ("metric",),
    factor: float | Column = IQR_FACTOR,
    lookback: int | Column = LOOKBACK,
) -> DataFrame:
    """Add anomaly bands and an alert flag to every bucket of gap-free series.

    ``factor`` and ``lookback`` may be columns, with one value per series.
    ``q25`` and ``q75`` are the quartiles of the preceding ``lookback`` values, and the raw
    bounds lie ``factor`` IQRs beyond them. ``low`` and ``up`` average the raw bounds over the
    current and ``lookback // 2`` preceding buckets, and ``is_alert`` flags values strictly
    outside them. There is no lookahead, so later buckets never change a result.
    ``previous``, ``change_pct`` and ``direction`` compare with the previous bucket.
    """
    time_window = Window.partitionBy(*keys).orderBy("bucket_start")
    value, previous, q25, q75 = map(F.col, ("value", "previous", "q25", "q75"))
    if isinstance(lookback, int):
        if lookback < 1:
            raise ValueError(
                f"the lookback must be at least one bucket, not {lookback}"
            )
        recent = F.array(
            *(F.lag(value, 1 + offset).over(time_window) for offset in range(lookback))
        )
        smoothing_window = time_window.rowsBetween(-(lookback // 2), 0)
    else:
        # A series no longer than its lookback is never evaluated, so it needs no window frame.
        has_enough_rows = lookback < F.count("*").over(Window.partitionBy(*keys))
        series = series.withColumns(
            {
                "position": F.row_number().over(time_window),
                "reach": lookback * has_enough_rows.cast("int"),
            }
        )
        recent = F.collect_list(value).over(
            _variable_lookback_window(keys, F.col("reach"), through=-1)
        )
        smoothing_window = _variable_lookback_window(
            keys, F.floor(F.col("reach") / 2), through=0
        )

    lag_columns = {
        "recent": F.sort_array(recent),
        "previous": F.lag(value).over(time_window),
    }
    quartiles = {
        f"q{pct}": _quantile("recent", lookback, pct / 100) for pct in (25, 75)
    }
    margin = (q75 - q25) * factor
    band = {
        "low": F.avg("raw_low").over(smoothing_window),
        "up": F.avg("raw_up").over(smoothing_window),
    }
    alert_columns = {
        "is_alert": F.expr("coalesce(value < low OR value > up, false)"),
        "change_pct": change_pct(value, previous),
        "direction": change_direction(value, previous),
    }
    return (
        series.withColumns(lag_columns)
        .withColumns(quartiles)
        .withColumns({"raw_low": q25 - margin, "raw_up": q75 + margin})
        .withColumns(band)
        .withColumns(alert_columns)
        .drop("recent", "position", "reach")
    )


def with_chart_bands(
    banded: DataFrame, keys: Sequence[str] = ("metric",), lookback: int = LOOKBACK
) -> DataFrame:
    """Add ``chart_low`` and ``chart_up``: centred moving averages for display, not alerting."""
    time_window = Window.partitionBy(*keys).orderBy("bucket_start")
    centred_window = time_window.rowsBetween(-(lookback // 2), (lookback - 1) // 2)
    return banded.withColumns(
        {
            "chart_low": F.avg("raw_low").over(centred_window),
            "chart_up": F.avg("raw_up").over(centred_window),
        }
    )


def group_alerts_into_incidents(
    alerts: DataFrame, keys: Sequence[str], width: timedelta
) -> DataFrame:
    """Merge each key's alerts in consecutive buckets into one incident, across all metrics."""
    session_window = F.session_window(
        "bucket_start", f"{width.total_seconds():.0f} seconds"
    ).alias("span")
    incidents = alerts.groupBy(*keys, session_window).agg(
        F.expr("count_if(value > up) AS alerts_above"),
        F.expr("count_if(value < low) AS alerts_below"),
        F.expr("array_join(sort_array(collect_set(metric)), ', ') AS metrics"),
    )
    bounds = {"incident_start": F.col("span.start"), "incident_end": F.col("span.end")}
    return incidents.withColumns(bounds).select(
        *keys, *bounds, "alerts_above", "alerts_below", "metrics"
    )


def drill_down(
    events: DataFrame,
    alerts: DataFrame,
    dimensions: Sequence[str],
    lookback: int = LOOKBACK,
) -> DataFrame:
    """Break down each alert by the events' ``dimensions``. ``alerts`` must be materialized.

    A segment's ``baseline`` is its mean over the preceding ``lookback`` buckets, and ``place`` is
    its rank by absolute ``excess`` within the dimension; ties share a rank. All-zero segments are
    excluded. Only events in an alert's bucket or lookback window are shuffled.
    """
    max_rows = alerts.count() * (lookback + 1)
    offset = F.explode(F.lit(list(range(lookback + 1))))
    alert_buckets = alerts.select(
        "metric", "bucket_start", offset.alias("back")
    ).withColumn("bucket", bucket_number("bucket_start") - F.col("back"))
    bucketed = events.withColumn("bucket", bucket_number("time"))
    matched_events = join_lookup(
        bucketed, alert_buckets.select("bucket").distinct(), ["bucket"], max_rows
    )
    segment_keys = ["dimension", "dimension_value"]
    segment_events = unpivot_dimensions(
        matched_events, ["bucket", "service", "user_id", "action"], dimensions
    )
    counts = aggregate_metrics(segment_events, ["bucket", *segment_keys], MONITORED)
    values = unpivot_metrics(counts, ["bucket", *segment_keys], list(MONITORED)).filter(
        "value > 0"
    )

    segment_totals = (
        join_lookup(values, alert_buckets, ["metric", "bucket"], max_rows)
        .groupBy("metric", "bucket_start", *segment_keys)
        .agg(
            F.expr("sum(if(back = 0, value, 0)) AS value"),
            F.expr("sum(value) AS total"),
        )
        .selectExpr("*", "total - value AS before")
    )
    # Rank on integers so that floating-point rounding cannot break a tie.
    excess_desc = F.expr(f"abs({lookback} * value - before)").desc()
    rank_window = Window.partitionBy("metric", "bucket_start", "dimension").orderBy(
        excess_desc
    )
    return segment_totals.withColumn("place", F.rank().over(rank_window)).selectExpr(
        "metric",
        "bucket_start",
        *segment_keys,
        "value",
        f"before / {lookback} AS baseline",
        "value - baseline AS excess",
        "place",
    )


def replay_rules(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Run anomaly detection with each rule's metric and settings, skipping invalid rules."""
    settings = rules.selectExpr(
        "rule_id",
        "metric",
        f"coalesce(iqr_factor, {IQR_FACTOR}D) AS iqr_factor",
        f"coalesce(lookback, {LOOKBACK}) AS lookback",
    ).filter("lookback >= 1 AND iqr_factor >= 0 AND iqr_factor < double('inf')")
    rule_series = repartition_by_keys(series.join(settings, "metric"), ["rule_id"])
    return with_anomaly_bands(
        rule_series, ["rule_id"], F.col("iqr_factor"), F.col("lookback")
    )


def audit_late_data(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Compare alerts on the data loaded by each bucket's end with alerts on the final data.

    Returns buckets that alert in either case, labelled 'confirmed', 'false_alarm' or 'missed'. A
    poll reads its own bucket at age 0, the previous one at age 1, and so on up to ``memory()``.
    Each bucket is therefore aggregated once per age, in a single pass over the events.
    """
    ages = range(memory() + 1)
    metrics = {
        name: metric for name, metric in MONITORED.items() if not metric.distinct
    }
    metrics_by_age = {
        f"{name}_{age}": Metric(f"({metric.where}) AND delay <= {age}")
        for name, metric in metrics.items()
        for age in ages
    }
    delay = first_poll_index() - bucket_number("time")
    events_with_delay = filter_time_range(events, start, end).withColumn("delay", delay)
    buckets = fill_missing_buckets(
        aggregate_by_bucket(events_with_delay, [], metrics | metrics_by_age),
        [],
        start,
        end,
    )

    stack_rows = [f"'{name}', int(NULL), {name}" for name in metrics]
    stack_rows += [f"'{name}', {age}, {name}_{age}" for name in metrics for age in ages]
    snapshots = buckets.selectExpr(
        "bucket_start",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (metric, age, value)",
    ).withColumn("poll", bucket_number("bucket_start") + F.col("age"))
    # Rows with a null poll form the final series; each poll has its own short series.
    evaluated = with_anomaly_bands(snapshots, ["metric", "poll"]).filter(
        "age = 0 OR age IS NULL"
    )
    comparison = evaluated.groupBy("metric", "bucket_start").agg(
        F.expr("max(value) FILTER (WHERE age = 0) AS polled_value"),
        F.expr("max(value) FILTER (WHERE age IS NULL) AS final_value"),
        F.expr("bool_or(is_alert) FILTER (WHERE age = 0) AS polled"),
        F.expr("bool_or(is_alert) FILTER (WHERE age IS NULL) AS final"),
    )
    return comparison.filter("polled OR final").selectExpr(
        "* EXCEPT (polled, final)",
        "CASE WHEN NOT final THEN 'false_alarm' WHEN polled THEN 'confirmed' ELSE 'missed' END"
        " AS verdict",
    )


def evaluate_polls(
    increments: DataFrame,
    polls: range,
    first_bucket: int,
    factor: float = IQR_FACTOR,
    lookback: int = LOOKBACK,
) -> DataFrame:
    """Evaluate each poll's own bucket for anomalies, using the data available as of that poll.

    Polls and buckets are bucket numbers, and the series start at ``first_bucket``. Each row of
    ``increments`` holds the increase in a ``bucket``'s monitored metrics, visible from ``poll`` on.
    """
    history_length = memory(lookback)
    metric_names = list(MONITORED)
    visible_increments = increments.withColumn(
        "poll", F.expr(f"explode(sequence(poll, bucket + {history_length}))")
    )
    poll_grid = increments.sparkSession.range(polls.start, polls.stop).selectExpr(
        "id AS poll", f"explode(sequence(id - {history_length}, id)) AS bucket"
    )
    in_range = (
        f"poll >= {polls.start} AND poll < {polls.stop} AND bucket >= {first_bucket}"
    )
    filled = (
        visible_increments.unionByName(poll_grid, allowMissingColumns=True)
        .fillna(0, metric_names)
        .filter(in_range)
    )
    buckets = sum_by(filled, ["poll", "bucket"], metric_names)
    series = unpivot_metrics(buckets, ["poll", "bucket"], metric_names)
    timestamped = series.withColumn(
        "bucket_start", bucket_start_from_number(F.col("bucket"))
    )
    return with_anomaly_bands(timestamped, ["metric", "poll"], factor, lookback).filter(
        "bucket = poll"
    )


def _variable_lookback_window(
    keys: Sequence[str], num_rows: Column, through: int
) -> WindowSpec:
    """Build a window whose number of preceding rows varies by series.

    Spark requires constant frame bounds, so this uses a fixed-length range frame and scales each
    series' ordering key so that exactly ``num_rows`` preceding rows fall within it.
    """
    spacing = F.floor(_FRAME_LENGTH / (num_rows + 0.5))
    scaled_window = Window.partitionBy(*keys).orderBy(F.col("position") * spacing)
    return scaled_window.rangeBetween(-_FRAME_LENGTH, through)


def _quantile(sorted_array: str, length: int | Column, probability: float) -> Column:
    """Interpolate a quantile of a sorted array; null unless it has ``length`` non-null values."""
    position = F.lit((length - 1) * probability)
    lower, upper = (
        F.get(sorted_array, round_fn(position).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    is_full = (F.size(sorted_array) == length) & F.isnotnull(F.get(sorted_array, 0))
    return F.when(is_full, lower + (upper - lower) * (position % 1))
