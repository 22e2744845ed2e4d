"""Tests that each 15-minute bucket is evaluated once and late rows update later baselines."""

from datetime import timedelta

import pytest

from metricloom.plans import monitoring, streams
from metricloom.sources.tables import Bookmark
from metricloom.streaming.alerting import send_heartbeat
from metricloom.streaming.polling import poll_for_anomalies
from tests.made_up import utc_timestamp, day, make_message, view
from tests.results import assert_same_rows, rows

DAY = day("2023-08-01")
QUARTERS = [utc_timestamp(DAY) + timedelta(minutes=15 * n) for n in range(200)]
MINUTE = timedelta(minutes=1)


@pytest.fixture
def poll(spark, land, target):
    """Write a view and a message to each given bucket, poll, and return the feed_users results."""

    def land_and_poll(bucket_indices, extra_events=(), **options):
        times = [QUARTERS[i] + MINUTE for i in bucket_indices]
        feed = [*(view(1, time) for time in times), *extra_events]
        source = land(
            feed_actions=feed,
            message_actions=[make_message(1, 2, time) for time in times],
        )
        results_df = poll_for_anomalies(
            spark, source, target, DAY, **{"lookback": 1} | options
        )
        feed_users_df = results_df.filter("metric = 'feed_users'")
        return [
            row[1:]
            for row in rows(feed_users_df, "bucket_start", "value", "up", "is_alert")
        ]

    return land_and_poll


def test_late_user_is_counted_once_in_baseline_after_crash(spark, target, poll, crash):
    boundary_event = view(2, QUARTERS[0], loaded_at=QUARTERS[1])
    assert poll([0], [boundary_event]) == []
    assert poll([1]) == [(2, None, False)]
    # User 1 was counted before the restart, user 3 is new, and user 4 arrives after the next poll.
    late = [
        view(user, QUARTERS[0], loaded_at=QUARTERS[1] + 2 * MINUTE)
        for user in (1, 3, 3)
    ]
    with crash(Bookmark, "advance"):
        poll([2], [*late, view(4, QUARTERS[0], loaded_at=QUARTERS[2] + MINUTE)])
    assert poll([3]) == [(2, None, False), (1, 3, True), (1, 1, False)]
    outbox = spark.read.parquet(f"{target}/outbox")
    assert rows(outbox, "period_start", "subject") == [
        (QUARTERS[1], "feed_users"),
        (QUARTERS[1], "views"),
    ]
    with pytest.raises(ValueError, match="began with lookback 1"):
        poll([], lookback=2)


def test_bad_timestamps_do_not_close_buckets_and_out_of_order_files_are_counted(
    land, poll
):
    land(message_actions=[make_message(1, 2, DAY, loaded_at="2099-01-01")])
    future_event = view(5, QUARTERS[2], loaded_at=QUARTERS[0] + MINUTE)
    assert poll([0, 1], [view(9, DAY, loaded_at="2099-01-01"), future_event]) == [
        (1, None, False)
    ]
    assert poll([2, 3], [view(2, QUARTERS[0] + MINUTE)])[1:] == [
        (1, 2, True),
        (2, 1, True),
    ]


def test_timeouts_detect_outage_and_evict_state(spark, target, poll):
    poll([0, 1])
    send_heartbeat(spark, target, complete_through=QUARTERS[100] + MINUTE)
    assert poll([]) == [
        (1, None, False),
        (1, 1, False),
        (0, 1, True),
        *[(0, 0, False)] * 97,
    ]
    state = spark.read.format("statestore").load(f"{target}/_progress/verdicts")
    assert rows(state, "key.day") == [
        ((QUARTERS[100] - utc_timestamp("1970-01-01")).days,)
    ]


def test_streaming_alerts_match_polled_alerts_in_audit(spark, sample):
    polled_df = monitoring.alert_late_data_audit(spark, sample).filter(
        "verdict != 'missed'"
    )
    results_df = streams.stream_polled_alerts(spark, sample)
    alerts_df = results_df.filter("is_alert AND metric NOT LIKE '%users'")
    assert polled_df.count() > 100
    assert_same_rows(
        alerts_df.select("metric", "bucket_start", "value"),
        polled_df.selectExpr("metric", "bucket_start", "polled_value AS value"),
    )
