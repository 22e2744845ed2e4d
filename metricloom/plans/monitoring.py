"""Queries that monitor 15-minute metrics for outages and spikes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.clock import HOUR, QUARTER_HOUR, utc_day
from metricloom.functions.ratios import change_pct, change_direction
from metricloom.functions.text import hour_minute
from metricloom.jobs import alerts
from metricloom.operators import anomalies, arrivals, kpis
from metricloom.operators.filters import filter_closed_buckets, filter_known_city
from metricloom.operators.metrics import MONITORED, ROWS
from metricloom.operators.series import get_latest_points
from metricloom.plans.app_calendar import HISTORY_DATE_RANGE, HISTORY_TIME_RANGE, NOW
from metricloom.sources.folders import create_work_folder
from metricloom.sources.readers import Source, read_events, read_table


def anomaly_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the alert status of each monitored metric for the last closed 15-minute bucket.

    A value triggers an alert if it is more than four interquartile ranges outside the quartiles of
    the preceding buckets. Empty buckets count as 0, so outages also trigger alerts.
    """
    return alerts.check_last_bucket(
        spark, source, create_work_folder(spark, "alerts").path, NOW
    )


def notification_outbox(spark: SparkSession, source: Source) -> DataFrame:
    """Return the queued messages for all historical alerts, one row per alert and channel.

    Metrics without a rule and rules without a channel are routed to the default channel.
    """
    outbox = alerts.queue_alerts(
        spark, source, create_work_folder(spark, "alerts").path, *HISTORY_DATE_RANGE
    )
    return outbox.withColumnsRenamed(
        {"period_start": "bucket_start", "subject": "metric"}
    )


def alert_drilldown(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each alert by gender, age, OS and city, compared with the previous five buckets.

    ``place`` ranks the segments within a dimension, with 1 for the largest absolute change.
    """
    return alerts.explain_alerts(
        spark, source, create_work_folder(spark, "drilldown").path, *HISTORY_DATE_RANGE
    )


def bucket_metrics_15m(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monitored metrics for each closed 15-minute bucket with both services active."""
    buckets = anomalies.aggregate_by_bucket(
        filter_closed_buckets(read_events(spark, source), NOW)
    )
    return buckets.filter("feed_users > 0 AND messages > 0").select(
        "bucket_start",
        utc_day("bucket_start").alias("event_date"),
        hour_minute("bucket_start").alias("hour_minute"),
        *MONITORED,
    )


def anomaly_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Return quartiles, alert thresholds, chart bands and alert status per 15-minute bucket.

    ``low`` and ``up`` use preceding buckets only. The chart bands also use following buckets and
    do not affect alerting.
    """
    series = anomalies.build_monitored_series(
        read_events(spark, source), *HISTORY_TIME_RANGE
    )
    band_columns = ("q25", "q75", "low", "up", "chart_low", "chart_up")
    return anomalies.with_chart_bands(anomalies.with_anomaly_bands(series)).selectExpr(
        "metric", "bucket_start", "value", *band_columns, "is_alert", "change_pct"
    )


def city_anomaly_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return hourly anomalies per city and metric, which app-wide totals can mask."""
    return _detect_city_alerts(spark, source).selectExpr(
        "city_id",
        "metric",
        "bucket_start AS hour_start",
        "value",
        "low",
        "up",
        "if(value > up, 'above', 'below') AS side",
    )


def city_alert_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Group each city's consecutive alert hours into incidents, so an outage is triaged once."""
    return anomalies.group_alerts_into_incidents(
        _detect_city_alerts(spark, source), ["city_id"], HOUR
    )


def latest_points_per_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return the two latest non-empty 15-minute buckets per city and service, with change and age.

    A large ``age_minutes`` indicates that a city's events have stopped arriving.
    """
    events = filter_closed_buckets(filter_known_city(read_events(spark, source)), NOW)
    keys = ["city_id", "service"]
    value = F.col("value")
    previous = F.col("previous")
    buckets = anomalies.aggregate_by_bucket(events, keys, {"value": ROWS})
    age_seconds = F.unix_seconds(F.lit(NOW - QUARTER_HOUR)) - F.unix_seconds(
        "bucket_start"
    )
    return get_latest_points(buckets, keys, "bucket_start", count=2).select(
        *keys,
        "place",
        "bucket_start",
        value,
        change_pct(value, previous).alias("change_pct"),
        change_direction(value, previous).alias("direction"),
        F.floor(age_seconds / 60).alias("age_minutes"),
    )


def alert_rule_replay(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest each configured rule and count its alerts per day, to help tune its settings.

    Rules with an unknown metric, a lookback below 1, or a negative or non-finite IQR factor are
    skipped.
    """
    series = anomalies.build_monitored_series(
        read_events(spark, source), *HISTORY_TIME_RANGE
    )
    rule_results = anomalies.replay_rules(
        series, read_table(spark, source, "alert_rules")
    )
    return rule_results.groupBy(
        "rule_id", utc_day("bucket_start").alias("event_date")
    ).agg(
        F.expr("count(low) AS judged"),
        F.expr("count_if(value > up) AS alerts_above"),
        F.expr("count_if(value < low) AS alerts_below"),
    )


def alert_late_data_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Classify alerts as confirmed, false alarms or missed once late-arriving rows are included.

    Each bucket is evaluated twice: on the rows loaded by its end time, as in live polling, and on
    all rows.
    """
    return anomalies.audit_late_data(read_events(spark, source), *HISTORY_TIME_RANGE)


def arrival_delay_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per service and day that arrived too late for alerting or the nightly load."""
    return arrivals.summarize_arrival_delays(
        read_events(spark, source), ["service", "event_date"]
    )


def daily_peak_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's three busiest 15-minute buckets, to derive peak load from a daily forecast."""
    return kpis.find_peak_load(read_events(spark, source))


def _detect_city_alerts(spark: SparkSession, source: Source) -> DataFrame:
    events = filter_known_city(read_events(spark, source))
    series = anomalies.build_monitored_series(
        events, *HISTORY_TIME_RANGE, keys=["city_id"], width=HOUR
    )
    return anomalies.with_anomaly_bands(series, ["city_id", "metric"]).filter(
        "is_alert"
    )
