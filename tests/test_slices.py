"""Test the nightly load, backfill, restatement, and the state tables that avoid history scans."""

import pytest
from pyspark.sql import functions as F

from metricloom.jobs import sightings
from metricloom.jobs import slices as jobs
from metricloom.operators import slices
from metricloom.sources.tables import DatePartitionedTable
from tests.made_up import utc_timestamp, day, make_like, make_message, view
from tests.results import list_data_files, rows

DAY = "2023-09-17 12:00"
RUN_DATE = day("2023-09-18")
ANDROID = {"os": "Android", "age": 41}
# User 3 has a profile only from an earlier day, and user 9 has no profile.
FEED = [
    view(3, "2023-08-01", **ANDROID),
    *[view(1, DAY)] * 3,
    make_like(1, DAY),
    *[view(2, DAY, **ANDROID)] * 2,
]
MESSAGES = [
    *(make_message(1, receiver, DAY) for receiver in (2, 2, 3, None)),
    *(make_message(2, receiver, DAY, **ANDROID) for receiver in (3, 9)),
]
OS_SLICES = [
    ("Android", 2, 0, 4, 2, 3, 2),
    ("iOS", 3, 1, 0, 3, 0, 2),
    ("unknown", 0, 0, 1, 0, 1, 0),
]


def read_os_slices(spark, target, *columns):
    stored_df = jobs.slice_table(spark, target).read().filter("dimension = 'os'")
    return rows(stored_df, *columns or ("dimension_value", *slices.COUNTERS))


def test_nightly_load_produces_expected_counts(spark, tables, target):
    source = tables(feed_actions=FEED, message_actions=MESSAGES)
    jobs.load_daily_slices(spark, source, target, RUN_DATE)
    assert read_os_slices(spark, target) == OS_SLICES


def test_rerun_overwrites_only_its_own_partition(spark, tables, target):
    for run_date, feed in (
        (day("2023-08-02"), FEED),
        (RUN_DATE, FEED),
        (RUN_DATE, FEED[1:2]),
    ):
        jobs.load_daily_slices(spark, tables(feed_actions=feed), target, run_date)
    assert read_os_slices(spark, target, "event_date", "views") == [
        (day("2023-08-01"), 1),
        (day("2023-09-17"), 1),
    ]


def test_stored_profiles_replace_history_scan_even_when_stale(
    spark, tables, target, tmp_path
):
    profiles_path = str(tmp_path / "profiles")
    sightings.update_profiles(spark, tables(feed_actions=FEED[:1]), profiles_path)
    recent_source = tables(feed_actions=FEED[1:], message_actions=MESSAGES)
    jobs.load_daily_slices(spark, recent_source, target, RUN_DATE, profiles_path)
    assert read_os_slices(spark, target) == OS_SLICES


def test_interrupted_backfill_preserves_completed_partitions(
    spark, tables, target, crash
):
    days = [day("1970-01-01"), day("2023-08-01"), day("2023-08-02"), day("2099-01-01")]
    source = tables(feed_actions=[view(1, date) for date in days])
    with crash(DatePartitionedTable, "replace_days", on_call=2):
        jobs.backfill_slices(spark, source, target, days_per_step=2)
    assert jobs.slice_table(spark, target).days() == set(days[:2])
    completed_files = list_data_files(target)
    jobs.backfill_slices(spark, source, target, days_per_step=2)
    assert read_os_slices(spark, target, "event_date", "views") == [
        (date, 1) for date in days
    ]
    assert completed_files < list_data_files(target)


def test_backfill_fills_gap_between_existing_partitions(spark, tables, target):
    feed = [view(1, "2023-08-01"), view(1, "2099-01-01")]
    jobs.backfill_slices(spark, tables(feed_actions=feed), target)
    jobs.backfill_slices(
        spark, tables(feed_actions=[*feed, *feed, view(1, DAY)]), target
    )
    assert read_os_slices(spark, target, "views") == [(1,)] * 3


def test_backfill_rejects_inconsistent_dimension_totals(
    spark, tables, target, monkeypatch
):
    original = slices.daily_slices
    bad_views = F.expr("if(dimension = 'age', views + 1, views)")
    monkeypatch.setattr(
        slices, "daily_slices", lambda *a: original(*a).withColumn("views", bad_views)
    )
    with pytest.raises(jobs.UnbalancedSlicesError, match="2023-08-01"):
        jobs.backfill_slices(spark, tables(feed_actions=FEED[:1]), target)
    assert not jobs.slice_table(spark, target).days()


def test_late_arriving_rows_are_merged_exactly_once(spark, tables, target):
    feed = [
        view(1, "2023-07-31"),
        view(1, "2023-08-01", loaded_at="2023-08-02 03:00:00"),
        view(1, "2023-08-01", loaded_at="2023-08-02 03:00:01"),
        view(2, "2023-08-01", loaded_at="2023-08-04", **ANDROID),
    ]
    source = tables(feed_actions=feed)
    jobs.load_on_time_slices(spark, source, target, utc_timestamp("2023-08-05"))
    files_before = list_data_files(f"{target}/event_date=2023-07-31")
    for cutoff in ("2023-08-03", "2023-08-05", "2023-08-05", "2023-08-03"):
        jobs.merge_late_slices(spark, source, target, utc_timestamp(cutoff))

    stored_df = jobs.read_restated_slices(spark, target).filter("dimension = 'os'")
    assert rows(
        stored_df, "event_date", "dimension_value", "views", "late_rows", "outcome"
    ) == [
        (day("2023-07-31"), "iOS", 1, 0, "unchanged"),
        (day("2023-08-01"), "Android", 1, 1, "inserted"),
        (day("2023-08-01"), "iOS", 2, 1, "updated"),
    ]
    assert list_data_files(f"{target}/event_date=2023-07-31") == files_before


def test_late_event_backdates_first_seen_without_rescanning_history(
    spark, tables, target
):
    sightings.update_first_seen(
        spark, tables(feed_actions=[view(1, "2023-08-05")]), target
    )
    late_event = view(1, "2023-08-01", loaded_at="2023-08-06", post_id=None)
    stored_df = sightings.update_first_seen(
        spark, tables(feed_actions=[late_event]), target
    )
    assert rows(stored_df) == [
        ("feed_user", 1, utc_timestamp("2023-08-01"), utc_timestamp("2023-08-05"), 2),
        ("post", 1, utc_timestamp("2023-08-05"), utc_timestamp("2023-08-05"), 1),
    ]
