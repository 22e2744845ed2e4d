"""Tests that ingestion writes each row exactly once, to the target table or to quarantine."""

from pathlib import Path

from metricloom.jobs import ingest
from metricloom.plans.app_calendar import LAUNCH
from metricloom.sources.readers import read_messages, read_table
from metricloom.sources.schemas import FEED, MESSAGES, SCHEMAS
from metricloom.sources.tables import Bookmark
from tests.made_up import (
    make_action,
    utc_timestamp,
    day,
    make_message,
    view,
    write_table,
)
from tests.results import assert_same_rows, list_data_files, rows


def test_feed_ingest_preserves_rows_and_is_idempotent(spark, awkward, target):
    for _ in range(2):
        ingest.ingest_feed(spark, awkward, target, LAUNCH)
    ingested_df = ingest.read_ingested_log(spark, target, FEED)
    assert_same_rows(
        ingested_df.select(*SCHEMAS[FEED]), read_table(spark, awkward, FEED)
    )


def test_reading_target_as_source_returns_only_valid_rows(spark, tables, target):
    feed = [
        view(1, "2023-07-03"),
        view(2, "2023-07-02 23:59:59"),
        make_action(3, None, "2023-08-01 10:00", loaded_at="2023-08-01 09:00"),
        make_action(4, "View", "2023-08-01", post_id=None),
        view(5, "2023-08-01", post_id=None),
    ]
    ingest.ingest_feed(spark, tables(feed_actions=feed), target, LAUNCH)
    statuses = rows(ingest.read_ingested_log(spark, target, FEED), "user_id", "status")
    assert dict(statuses) == {
        1: "ok",
        2: "bad_time",
        3: "bad_time",
        4: "bad_action",
        5: "no_post",
    }
    assert rows(read_table(spark, target, FEED), "user_id") == [(1,)]


def test_retry_does_not_duplicate_uncommitted_month(spark, tables, target, crash):
    source = tables(
        message_actions=[
            make_message(1, 2, f"2023-{month:02}-10") for month in (7, 8, 9)
        ]
    )
    # The bookmark advances when each month starts and commits, so call 4 is August's commit.
    with crash(Bookmark, "advance", on_call=4):
        ingest.ingest_messages(spark, source, target, LAUNCH)
    july_files = {name for name in list_data_files(target) if "2023-07" in name}
    ingest.ingest_messages(spark, source, target, LAUNCH)
    assert_same_rows(
        read_table(spark, target, MESSAGES), read_table(spark, source, MESSAGES)
    )
    assert july_files and july_files < list_data_files(target)


def test_older_month_arriving_before_retry_creates_no_duplicates(
    spark, land, target, crash
):
    source = land(
        message_actions=[
            make_message(1, 2, "2023-08-10"),
            make_message(1, None, "2023-08-10"),
        ]
    )
    with crash(Bookmark, "advance", on_call=2):
        ingest.ingest_messages(spark, source, target, LAUNCH)
    land(
        message_actions=[
            make_message(2, 1, "2023-07-10"),
            make_message(3, 1, "2023-09-10"),
        ]
    )
    ingest.ingest_messages(spark, source, target, LAUNCH)
    assert rows(ingest.read_ingested_log(spark, target, MESSAGES), "user_id") == [
        (1,),
        (1,),
        (2,),
        (3,),
    ]


def test_audit_detects_missing_and_modified_rows(spark, tables, target):
    feed = [view(1, f"2023-08-0{n}") for n in (1, 2, 3)] + [
        view(1, "2023-08-01", post_id=None)
    ]
    ingest.ingest_feed(spark, tables(feed_actions=feed), target, LAUNCH)
    for date, replacement_rows in (
        ("2023-08-02", []),
        ("2023-08-03", [view(2, "2023-08-03")]),
    ):
        partition_dir = Path(
            target, FEED, f"event_date={date}", f"load_date={date}", "increment=1"
        )
        write_table(Path(target, date), FEED, replacement_rows)
        spark.read.parquet(f"{target}/{date}").write.mode("overwrite").parquet(
            str(partition_dir)
        )
    assert rows(ingest.audit_ingest(spark, target).drop("service")) == [
        (day("2023-08-01"), 2, 1, 1, True),
        (day("2023-08-02"), 1, 0, 0, False),
        (day("2023-08-03"), 1, 1, 0, False),
    ]


def test_late_rows_are_appended_without_rewriting_partition(spark, tables, target):
    messages, files = [], set()
    for loaded_at in ("2023-07-30 12:00", "2023-07-31", "2023-08-01"):
        messages.append(make_message(1, 2, "2023-07-30", loaded_at=loaded_at))
        ingest.ingest_messages(spark, tables(message_actions=messages), target, LAUNCH)
        assert files < (
            files := list_data_files(f"{target}/{MESSAGES}/event_date=2023-07-30")
        )
    assert (
        rows(read_messages(spark, target), "event_date") == [(day("2023-07-30"),)] * 3
    )


def test_retry_ingests_rows_that_arrived_after_crash(spark, tables, target, crash):
    feed = [
        view(1, "2023-08-01"),
        view(2, "2023-08-01", post_id=None),
        view(3, "2023-08-01 09:00"),
    ]
    with crash(Bookmark, "advance"):
        ingest.ingest_feed(spark, tables(feed_actions=feed[:2]), target, LAUNCH)
    ingest.ingest_feed(spark, tables(feed_actions=feed), target, LAUNCH)
    assert rows(ingest.read_ingested_log(spark, target, FEED), "user_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_parsed_lines_are_partitioned_by_zone(spark, tables, target):
    # Synthetic test data, including the truncated line.
    lines = [
        (1, "a.tsv", "feed", "007\t\\N\tview \t2023-08-01 10:00:00"),
        (2, "b.tsv", "messenger", "1\t2\t2023-08-01 10:00:01"),
        (3, "b.tsv", "messenger", "1\t2\t2023-08-"),
    ]
    ingest.parse_exports(spark, tables(export_lines=lines), target)
    feed, messenger, quarantine = (
        spark.read.parquet(f"{target}/parsed_lines/zone={zone}")
        for zone in ("feed", "messenger", "quarantine")
    )
    assert rows(feed, "user_id", "post_id", "action") == [(7, None, "view ")]
    assert rows(messenger, "receiver_id", "event_time") == [
        (2, utc_timestamp("2023-08-01 10:00:01"))
    ]
    assert rows(quarantine, "file_name", "line", "status") == [
        ("b.tsv", lines[2][3], "bad_value")
    ]
