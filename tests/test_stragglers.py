"""Test that late-event recovery is exact and avoids full-log shuffles and excess small files."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metricloom.jobs import ingest
from metricloom.plans.app_calendar import LAUNCH
from metricloom.sources import manifest
from metricloom.sources.readers import read_feed
from metricloom.sources.schemas import FEED, SCHEMAS
from tests.made_up import utc_timestamp, view
from tests.results import assert_same_rows, list_data_files, rows

# One event every ten minutes for a full day.
PROCESSED_EVENTS = [
    view(n, utc_timestamp("2023-08-05") + timedelta(minutes=10 * n)) for n in range(144)
]


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE partition coalescing to simulate the shuffle partitions of a large log."""
    spark.conf.set(
        config_key := "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    yield
    spark.conf.unset(config_key)


def test_recovery_compares_only_rows_near_late_events_and_adds_one_file_per_partition(
    spark, tables, target, monkeypatch, unmerged_partitions
):
    def run_ingest(feed):
        ingest.ingest_feed(
            spark, {FEED: read_feed(spark, tables(**{FEED: feed}))}, target, LAUNCH
        )

    dataframe_cls = type(spark.range(0))
    compared_counts = []
    original_except_all = dataframe_cls.exceptAll

    def except_all_spy(left_df, right_df):
        compared_counts.append(left_df.count() + right_df.count())
        return original_except_all(left_df, right_df)

    late_events = [
        view(200 + n, "2023-08-03", loaded_at="2023-08-05 09:00") for n in range(20)
    ]
    run_ingest(PROCESSED_EVENTS)
    monkeypatch.setattr(dataframe_cls, "exceptAll", except_all_spy)
    run_ingest(all_events := [*PROCESSED_EVENTS, *late_events, PROCESSED_EVENTS[7]])

    stored = rows(ingest.read_ingested_log(spark, target, FEED), "user_id")
    assert stored == sorted((row["user_id"],) for row in all_events)
    new_file_counts = Counter(
        Path(f).parent
        for f in list_data_files(f"{target}/{FEED}")
        if "increment=2" in f
    )
    assert (max(compared_counts), list(new_file_counts.values())) == (
        len(late_events) + 3,
        [1, 1],
    )


@pytest.mark.parametrize("days", [1, 10_000], ids=["short spans", "long spans"])
def test_finds_late_events_across_a_day_including_duplicates(spark, tables, days):
    with_nulls = [
        PROCESSED_EVENTS[0] | {name: None} for name in ("time", "post_id", "os")
    ]
    late_events = [
        *PROCESSED_EVENTS[::2],
        *PROCESSED_EVENTS[::3],
        *(row | {"user_id": 999} for row in PROCESSED_EVENTS),
        *with_nulls,
    ]
    source_df, stored_df, expected_df = (
        read_feed(spark, tables(feed_actions=feed))
        for feed in (
            [*PROCESSED_EVENTS, *with_nulls, *late_events],
            [*PROCESSED_EVENTS, *with_nulls],
            late_events,
        )
    )
    assert_same_rows(
        manifest.find_unstored_events(source_df, stored_df, days), expected_df
    )


def test_checksum_sums_row_hashes_without_overflow(spark, tables):
    feed_df = read_feed(
        spark, tables(feed_actions=PROCESSED_EVENTS + PROCESSED_EVENTS[:1] * 500)
    )
    row_hashes = [
        value
        for (value,) in feed_df.select(F.xxhash64(*sorted(SCHEMAS[FEED]))).collect()
    ]
    totals_df = feed_df.agg(*manifest.build_count_and_checksum(feed_df))
    assert abs(sum(row_hashes)) > 2**63
    assert tuple(totals_df.first()) == (len(row_hashes), sum(row_hashes))
    assert dict(totals_df.dtypes)["checksum"] == manifest.SCHEMA["checksum"]
