"""Anomaly alerting jobs for the five monitored metrics."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.clock import (
    DAY,
    QUARTER_HOUR,
    start_of_day,
    current_bucket_start,
)
from metricloom.operators import anomalies, wording
from metricloom.operators.filters import filter_time_range
from metricloom.operators.slices import PROFILE
from metricloom.sources.folders import Folder, materialize
from metricloom.sources.outbox import Outbox
from metricloom.sources.readers import Source, read_events, read_table
from metricloom.sources.results import run_concurrently
from metricloom.sources.tables import replace_partitions


def check_last_bucket(
    spark: SparkSession,
    source: Source,
    target: str,
    now: datetime,
    channel: str | None = None,
    iqr_factor: float = anomalies.IQR_FACTOR,
    lookback: int = anomalies.LOOKBACK,
    dashboard: str | None = None,
) -> DataFrame:
    """Check the last closed 15-minute bucket and queue a message and a chart for each anomaly.

    Each series starts at midnight UTC on the previous day. Messages end with the ``dashboard``
    link, if provided. Returns the check result for every metric.
    """
    end = current_bucket_start(now)
    last_closed_bucket = end - QUARTER_HOUR
    series = anomalies.build_monitored_series(
        read_events(spark, source), start_of_day(end.date() - DAY), end
    )
    bands = anomalies.with_anomaly_bands(series, factor=iqr_factor, lookback=lookback)
    bands = materialize(
        anomalies.with_chart_bands(bands, lookback=lookback).withColumn(
            "is_charted",
            F.max_by("is_alert", "bucket_start").over(Window.partitionBy("metric")),
        )
    )
    check_results = bands.filter(F.col("bucket_start") == last_closed_bucket)
    routed_alerts = wording.route_to_channel(check_results.filter("is_alert"), channel)
    messages = wording.build_alert_messages(routed_alerts, dashboard)
    partition_col = F.lit(f"{last_closed_bucket:%Y%m%dT%H%M}").alias("judged")
    charts = bands.filter("is_charted").select(
        partition_col,
        "metric",
        "bucket_start",
        "value",
        "low",
        "up",
        "chart_low",
        "chart_up",
    )

    folder = Folder(spark, target)
    run_concurrently(
        spark,
        lambda: Outbox(folder / "outbox").add(messages, last_closed_bucket),
        lambda: replace_partitions(charts, folder / "alert_charts", "judged"),
    )
    return check_results.selectExpr(
        "metric",
        "bucket_start",
        "value",
        "low",
        "up",
        "is_alert",
        "change_pct",
        "direction",
    )


def queue_alerts(
    spark: SparkSession,
    source: Source,
    target: str,
    first_day: date,
    last_day: date,
    dashboard: str | None = None,
) -> DataFrame:
    """Queue all alerts in a date range for the channels in ``alert_rules``.

    Messages already in the outbox are skipped. Returns the outbox contents.
    """
    start = start_of_day(first_day)
    end = start_of_day(last_day + DAY)
    series = anomalies.build_monitored_series(read_events(spark, source), start, end)
    alerts = anomalies.with_anomaly_bands(series).filter("is_alert")
    routed_alerts = wording.route_by_rules(
        alerts, read_table(spark, source, "alert_rules")
    )
    outbox = Outbox(Folder(spark, target) / "outbox")
    outbox.add(wording.build_alert_messages(routed_alerts, dashboard), start)
    return outbox.read()


def explain_alerts(
    spark: SparkSession,
    source: Source,
    target: str,
    first_day: date,
    last_day: date,
    dimensions: Sequence[str] = (*PROFILE, "city_id"),
    channel: str | None = None,
    dashboard: str | None = None,
) -> DataFrame:
    """Break down each alert in a date range by contributing segment.

    Idempotently queues one message per alert, listing the top contributor in each dimension and
    ending with the ``dashboard`` link, if provided. Writes and returns ``breakdown``.
    """
    start = start_of_day(first_day)
    end = start_of_day(last_day + DAY)
    folder = Folder(spark, target)
    events = filter_time_range(read_events(spark, source), start, end)
    if not dimensions or not set(dimensions) <= set(events.columns):
        raise ValueError(f"dimensions must be among {', '.join(events.columns)}")
    series = anomalies.build_monitored_series(events, start, end)
    alerts = materialize(anomalies.with_anomaly_bands(series).filter("is_alert"))
    partition = folder / f"breakdown/days={first_day}_{last_day}"
    breakdown = partition.write(
        anomalies.drill_down(events, alerts, list(dict.fromkeys(dimensions)))
    )
    messages = wording.build_drilldown_messages(
        wording.route_to_channel(alerts, channel), breakdown, dashboard
    )
    Outbox(folder / "outbox").add(messages, start)
    return breakdown
