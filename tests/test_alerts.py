"""Test the anomaly detector against pandas, and the jobs that send its alerts."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from metricloom.functions.text import ARROW_DOWN
from metricloom.jobs import alerts
from metricloom.operators import anomalies
from tests.made_up import utc_timestamp, day, make_message, view
from tests.results import rows, to_pandas

NOW = utc_timestamp("2023-09-18 11:07")
BUCKET_STARTS = [
    utc_timestamp("2023-09-18 08:00") + timedelta(minutes=15 * n) for n in range(12)
]


def make_series(spark, values):
    points = spark.tvf.posexplode(F.lit([int(value) for value in values]))
    return points.selectExpr("'views' AS metric", "pos AS bucket_start", "col AS value")


def test_alerts_on_spike_but_not_during_warm_up(spark):
    bands_df = anomalies.with_anomaly_bands(
        make_series(spark, [10, 12, 11, 13, 12, 11, 40, 12, 12])
    )
    actual = to_pandas(anomalies.with_chart_bands(bands_df), "bucket_start")
    assert list(actual.index[actual.is_alert]) == [6]
    assert actual.low[:5].isna().all()
    assert list(actual.up[5:]) == pytest.approx([16, 16, 53 / 3, 18])
    assert list(actual.chart_up[5:]) == pytest.approx([53 / 3, 17.5, 17.5, 18])


@pytest.mark.parametrize("as_setting", [int, F.lit], ids=["constant", "column"])
@pytest.mark.parametrize("lookback", [1, 4, 7])
def test_bands_match_rolling_quartiles_in_pandas(spark, lookback, as_setting):
    values = pd.Series(np.random.default_rng(lookback).poisson(20, 40))
    q25, q75 = (values.shift().rolling(lookback).quantile(q) for q in (0.25, 0.75))
    expected = (
        (q25 - 1.5 * (q75 - q25)).rolling(lookback // 2 + 1, min_periods=1).mean()
    )
    bands_df = anomalies.with_anomaly_bands(
        make_series(spark, values), ["metric"], 1.5, as_setting(lookback)
    )
    np.testing.assert_allclose(to_pandas(bands_df, "bucket_start").low, expected)


def test_rejects_zero_lookback(spark):
    with pytest.raises(ValueError, match="lookback"):
        anomalies.with_anomaly_bands(make_series(spark, [1]), lookback=0)


def test_outage_alerts_once_and_writes_chart_data(spark, tables, target):
    source = tables(
        feed_actions=[view(1, time) for time in BUCKET_STARTS] + [view(2, NOW)] * 50,
        message_actions=[make_message(1, 2, time) for time in BUCKET_STARTS[:-1]] * 2,
    )
    for _ in range(2):
        result = alerts.check_last_bucket(spark, source, target, NOW, channel="duty")

    outage_metrics = [("messages",), ("messenger_users",)]
    assert rows(result.where("is_alert"), "metric") == outage_metrics
    assert rows(spark.read.parquet(f"{target}/outbox"), "channel", "body") == [
        ("duty", f"10:45 - 11:00\n\n{metric}: 0\n\nperiod ago: -100.00% {ARROW_DOWN}")
        for (metric,) in outage_metrics
    ]
    chart_counts = (
        spark.read.parquet(f"{target}/alert_charts").groupBy("metric").count()
    )
    assert rows(chart_counts) == [(metric, 96 + 44) for (metric,) in outage_metrics]


def test_rerun_queues_only_new_alerts(spark, tables, target):
    feed = [view(1, "2023-09-17 12:00")]
    date = day("2023-09-17")
    rules = [(1, "views", None, None, "duty")]
    alerts.queue_alerts(
        spark, tables(feed_actions=feed, alert_rules=rules), target, date, date
    )
    rules += [(2, "views", 9.0, 9, "duty"), (3, "views", None, None, "editors")]
    source = tables(feed_actions=feed, alert_rules=rules)
    assert rows(
        alerts.queue_alerts(spark, source, target, date, date), "subject", "channel"
    ) == [
        ("feed_users", "default"),
        ("views", "duty"),
        ("views", "editors"),
    ]


@pytest.mark.parametrize("lookback", range(1, 9))
def test_chart_bands_are_centred_rolling_means(spark, lookback):
    series = make_series(spark, np.random.default_rng(3).poisson(20, 30))
    bands_df = anomalies.with_anomaly_bands(series, lookback=lookback)
    actual = to_pandas(
        anomalies.with_chart_bands(bands_df, lookback=lookback), "bucket_start"
    )
    expected = (
        actual[["raw_low", "raw_up"]]
        .rolling(lookback, center=True, min_periods=1)
        .mean()
    )
    np.testing.assert_allclose(actual[["chart_low", "chart_up"]], expected, atol=1e-9)


@pytest.mark.parametrize("link", [None, "https://charts.example/feed"])
def test_drill_down_reports_contributing_segments_once(spark, tables, target, link):
    bucket_starts = [
        utc_timestamp("2023-08-01") + timedelta(minutes=15 * n) for n in range(96)
    ]
    baseline = [
        view(1, time, os="iOS" if time < bucket_starts[95] else "web")
        for time in bucket_starts
    ]
    source = tables(
        feed_actions=baseline + [view(1, bucket_starts[95], os=None, city_id=7)] * 4
    )
    for _ in range(2):
        actual = alerts.explain_alerts(
            spark,
            source,
            target,
            *[day("2023-08-01")] * 2,
            ["os", "city_id"],
            "on-call",
            link,
        )
    assert set(rows(actual, "metric", "bucket_start")) == {("views", bucket_starts[95])}
    assert rows(actual.drop("metric", "bucket_start")) == [
        ("city_id", "1", 1, 1, 0, 2),
        ("city_id", "7", 4, 0, 4, 1),
        ("os", "iOS", 0, 1, -1, 2),
        ("os", "unknown", 4, 0, 4, 1),
        ("os", "web", 1, 0, 1, 2),
    ]
    ((channel, body),) = rows(spark.read.parquet(f"{target}/outbox"), "channel", "body")
    expected_suffix = "city_id: 7 (+4.0)\nos: unknown (+4.0)" + (
        f"\n\n{link}" if link else ""
    )
    assert channel == "on-call" and body.endswith(expected_suffix)
