"""Tests for the output and idempotency of the daily reports."""

from pathlib import Path

from metricloom.jobs import adhoc, reports, sightings
from tests.made_up import day, make_like, make_message, view
from tests.results import assert_same_rows, rows

RUN_DATE = day("2023-09-18")
FEED = [
    view(1, "2023-08-01"),
    *[view(1, "2023-09-10")] * 4,
    *[view(1, "2023-09-16")] * 800,
    *[view(2, "2023-09-17", post_id=2)] * 1_200,
    *[make_like(1, "2023-09-17 23:59:59")] * 3,
    view(3, "2023-09-18"),
]


def test_feed_report_queues_one_message_per_channel(spark, tables, target):
    source = tables(feed_actions=FEED)
    for channel in (None, None, "editors"):
        reports.send_feed_report(spark, source, target, RUN_DATE, channel)

    body = (
        "Key feed metrics for Sun 17 Sep\n\nDAU: 2\nViews: 1 200\nLikes: 3\nCTR: 0.002"
    )
    outbox = spark.read.parquet(f"{target}/outbox")
    assert rows(outbox, "channel", "body") == [("default", body), ("editors", body)]
    charts = spark.read.parquet(f"{target}/feed_charts").groupBy("metric").count()
    assert rows(charts) == [("ctr", 7), ("dau", 7), ("likes", 7), ("views", 7)]


def test_app_report_exports_one_file_and_two_messages(spark, tables, target, tmp_path):
    source = tables(
        feed_actions=FEED, message_actions=[make_message(5, None, "2023-09-17")]
    )
    for _ in range(2):
        reports.send_app_report(
            spark, source, target, RUN_DATE, export_folder=str(tmp_path)
        )

    (csv_path,) = Path(tmp_path, f"run_date={RUN_DATE}").glob("*.csv")
    header, latest_line, *older_lines = csv_path.read_text().splitlines()
    assert header.startswith("event_date,dau_feed,dau_messenger,new_users_feed")
    assert latest_line == "2023-09-17,2,1,1,1,1200,3,0.002,2,1,1"
    assert [line[8:10] for line in older_lines] == [
        "16",
        "15",
        "14",
        "13",
        "12",
        "11",
        "10",
    ]

    (_, activity), (_, audience) = rows(
        spark.read.parquet(f"{target}/outbox"), "subject", "body"
    )
    assert activity.startswith(
        "Activity data for Sun 17 Sep\n\nViews: 1 200\nday ago: 50.00%\nweek ago: 29900.00%\n\n"
    )
    assert audience.endswith("New messenger users: 1\nday ago: n/a\nweek ago: n/a")


def test_app_report_with_first_seen_table_matches_full_history(
    spark, tables, target, tmp_path
):
    first_seen = str(tmp_path / "first-seen")
    sightings.update_first_seen(spark, tables(feed_actions=FEED[:1]), first_seen)
    recent = tables(feed_actions=FEED[1:])
    assert_same_rows(
        reports.send_app_report(
            spark, recent, f"{target}/a", RUN_DATE, first_seen=first_seen
        ),
        reports.send_app_report(
            spark, tables(feed_actions=FEED), f"{target}/b", RUN_DATE
        ),
    )


def test_sql_parameters_prevent_injection(spark, tables):
    source = tables(feed_actions=FEED)
    sql = "WITH kept AS (FROM feed_actions SELECT * WHERE action = :kind) SELECT count(*) FROM kept"
    assert rows(adhoc.run_sql(spark, source, sql, {"kind": "like"})) == [(3,)]
    # Simulate a SQL injection attempt.
    assert rows(adhoc.run_sql(spark, source, sql, {"kind": "like' OR '1' = '1"})) == [
        (0,)
    ]
