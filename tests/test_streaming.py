"""Streaming jobs match the batch results regardless of arrival order or crashes."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from metricloom.operators import layout
from metricloom.plans import streams_sql
from metricloom.sources.folders import Folder
from metricloom.sources.schemas import FEED, MESSAGES
from metricloom.sources.tables import Bookmark, DatePartitionedTable, SnapshotTable
from metricloom.streaming import alerting, closing, running
from metricloom.streaming.replay import replay
from tests import made_up
from tests.made_up import (
    make_action,
    utc_timestamp,
    make_group_clicks,
    day,
    make_message,
    view,
)
from tests.results import (
    query_duckdb,
    assert_same_rows,
    list_data_files,
    rows,
    get_downstream_operators,
)

DAY = day("2023-08-01")
BUCKET_STARTS = [utc_timestamp(DAY) + timedelta(minutes=15 * n) for n in range(20)]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (running.track_bucket_metrics, streams_sql.STREAM_BUCKET_METRICS),
        (running.track_daily_feed_kpis, streams_sql.STREAM_DAILY_FEED_KPIS),
        (running.track_new_users, streams_sql.STREAM_NEW_USERS),
        (running.track_experiments, streams_sql.STREAM_EXPERIMENT_MONITOR),
    ],
    ids=["buckets", "kpis", "new users", "experiments"],
)
def test_out_of_order_rows_and_retried_batch_are_counted_once(
    spark, awkward, land, target, monkeypatch, job, sql
):
    if job is running.track_experiments:
        job = partial(job, source=awkward)
    logs = made_up.make_edge_case_tables()
    first, second = (
        {table: logs[table][n::2] for table in (FEED, MESSAGES)} for n in range(2)
    )
    sink = job(spark, land(**first), target)

    write_method = {DatePartitionedTable: "merge", SnapshotTable: "publish"}[type(sink)]
    original_write = getattr(type(sink), write_method)

    def fail_before_checkpoint(*args):
        original_write(*args)
        raise OSError("killed")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="killed"):
        patch.setattr(type(sink), write_method, fail_before_checkpoint)
        job(spark, land(**second), target)
    expected = query_duckdb(awkward, sql)
    assert_same_rows(
        job(spark, land(), target).read().select(expected.column_names), expected
    )


def test_retry_after_crash_before_merge_still_counts_new_ids(
    spark, land, target, crash
):
    running.track_bucket_metrics(spark, land(feed_actions=[view(1, DAY)]), target)
    with crash(DatePartitionedTable, "merge"):
        running.track_bucket_metrics(
            spark, land(feed_actions=[view(1, DAY), view(2, DAY)]), target
        )
    table = running.track_bucket_metrics(
        spark, land(feed_actions=[view(2, DAY)]), target
    )
    assert rows(table.read(), "feed_users", "views", "messenger_users") == [(2, 4, 0)]


def test_late_event_moves_user_to_earlier_first_seen_date(spark, land, target):
    for time in ("2023-08-05", "2023-08-01"):
        table = running.track_new_users(
            spark, land(feed_actions=[view(1, time)]), target
        )
        assert rows(table.read()) == [("feed", day(time), 1)]


def test_bucket_closes_by_ingestion_time_and_is_then_immutable(spark, land, target):
    def ingest_and_publish(*feed):
        buckets_df = closing.publish_closed_buckets(
            spark, land(feed_actions=feed), target
        )
        return rows(buckets_df, "bucket_start", "row_count", "feed_users")

    deadline = "2023-08-01 00:20:00"
    future_event = view(9, "2023-08-01 06:00", loaded_at=DAY)
    assert (
        ingest_and_publish(view(1, DAY), future_event, view(2, DAY, loaded_at=deadline))
        == []
    )
    late_event = view(3, DAY, loaded_at=f"{deadline}.000001")
    assert ingest_and_publish(view(1, DAY, loaded_at=deadline), late_event) == [
        (utc_timestamp(DAY), 3, 2)
    ]
    assert ingest_and_publish(view(4, DAY, loaded_at="2023-08-02")) == [
        (utc_timestamp(DAY), 3, 2),
        (utc_timestamp("2023-08-01 06:00"), 1, 1),
    ]
    assert rows(spark.read.parquet(f"{target}/late"), "user_id") == [(3,), (4,)]


def test_alerts_use_pre_crash_baseline_and_are_sent_once(spark, land, target, crash):
    def run_alerting(bucket_starts, extra_events=()):
        feed = [*(view(1, time) for time in bucket_starts), *extra_events]
        messages = [make_message(1, 2, time) for time in bucket_starts]
        landing_dir = land(feed_actions=feed, message_actions=messages)
        alerts_df = alerting.watch_for_anomalies(spark, landing_dir, target, DAY)
        return rows(alerts_df, "bucket_start", "metric", "value")

    assert run_alerting(BUCKET_STARTS[:9]) == []
    late_event = view(2, BUCKET_STARTS[9], loaded_at=BUCKET_STARTS[11])
    with crash(Bookmark, "advance"):
        run_alerting(
            BUCKET_STARTS[9:12],
            [view(1, BUCKET_STARTS[8], loaded_at=BUCKET_STARTS[9]), late_event],
        )

    # Both sources are idle, so only a heartbeat marking the data as complete can close a bucket.
    alerting.send_heartbeat(spark, target, complete_through=BUCKET_STARTS[14])
    alerts = run_alerting([])
    zero_metrics = ("feed_users", "messages", "messenger_users", "views")
    assert alerts == [
        (BUCKET_STARTS[8], "views", 2),
        *((BUCKET_STARTS[12], name, 0) for name in zero_metrics),
    ]
    outbox_df = spark.read.parquet(f"{target}/outbox")
    assert rows(outbox_df, "period_start", "subject") == [alert[:2] for alert in alerts]


def test_single_row_batch_writes_one_user_even_after_crash(spark, land, target, crash):
    running.track_new_users(
        spark, land(feed_actions=[view(n, DAY) for n in range(50)]), target
    )
    initial_files = list_data_files(f"{target}/_users")
    # Crash after the summary is published but before the user's new row is committed.
    with crash(Bookmark, "advance", on_call=2):
        running.track_new_users(
            spark, land(feed_actions=[view(7, "2023-07-01")]), target
        )
    table = running.track_new_users(spark, land(), target)
    assert rows(table.read(), "event_date", "new_users") == [
        (day("2023-07-01"), 1),
        (DAY, 49),
    ]
    assert rows(spark.read.parquet(f"{target}/_users/layer=1"), "user_id") == [(7,)]
    assert initial_files < list_data_files(f"{target}/_users")


def test_batch_scans_user_state_once(spark, land, target, monkeypatch, capsys):
    running.track_new_users(spark, land(feed_actions=[view(1, DAY)]), target)
    monkeypatch.setattr(
        SnapshotTable, "publish", lambda _, label, df: df.explain("formatted")
    )
    running.track_new_users(spark, land(feed_actions=[view(2, DAY)]), target)
    assert capsys.readouterr().out.count("/_users") == 1


def test_large_batch_shuffles_only_incoming_ids(
    spark, land, target, monkeypatch, capsys
):
    session = spark.newSession()
    original_write = Folder.write
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(layout, "BROADCAST_ROWS", 0)
    running.track_bucket_metrics(
        session, land(feed_actions=[view(1, DAY)]), target, buckets=3
    )

    def explain_and_write(folder, df):
        if folder.path.endswith("_batch/new"):
            df.explain()
        return original_write(folder, df)

    monkeypatch.setattr(Folder, "write", explain_and_write)
    landing_dir = land(feed_actions=[view(1, DAY), view(2, DAY)])
    table = running.track_bucket_metrics(session, landing_dir, target)
    assert rows(table.read(), "feed_users") == [(2,)]
    downstream_operators = get_downstream_operators(
        capsys.readouterr().out, "Bucketed: true"
    )
    assert "LeftAnti" in downstream_operators and "Exchange" not in downstream_operators


def test_seen_id_partitions_are_pruned_to_batch_dates(spark, land, target):
    running.track_bucket_metrics(spark, land(feed_actions=[view(1, DAY)]), target)
    (other_day_file,) = Path(target, "_seen").rglob("part-*")
    # Corrupt the file so that any attempt to read it fails.
    other_day_file.write_text("no longer Parquet")
    for _ in range(2):
        land(feed_actions=[view(1, "2023-08-02")])
    table = running.track_bucket_metrics(spark, land(), target, batch_bytes=1)
    assert rows(table.read(), "feed_users", "views") == [(1, 1), (1, 2)]
    assert int(table.last_merge()) == 2 and not list(Path(target).rglob("state"))


def test_added_or_updated_experiment_counts_all_events(spark, tables, land, target):
    feed = [
        *make_group_clicks(1, "2023-08-01", [(1, 3)] * 5),
        *make_group_clicks(2, "2023-08-02", [(0, 1), (1, 2)]),
    ]
    first = (1, None, "ab", DAY, DAY, 1, 2)
    second = (2, None, "ab", DAY, None, 1, 2)
    running.track_experiments(
        spark, land(feed_actions=feed), target, tables(experiments=[first])
    )
    updated_source = tables(experiments=[(1, *second[1:]), second])
    landing_dir = land(feed_actions=make_group_clicks(2, "2023-08-03", [(2, 1)]))
    arms_df = running.track_experiments(
        spark, landing_dir, target, updated_source
    ).read()
    expected = [("control", 5, 1 / 3, 0), ("test", 2, 0.75, 0.125**0.5)]
    for experiment_id in (1, 2):
        actual = rows(
            arms_df.filter(arms_df.experiment_id == experiment_id),
            "arm",
            "users",
            "mean_ctr",
            "sd_ctr",
        )
        assert actual == list(map(pytest.approx, expected))


@pytest.mark.parametrize(
    "job",
    [
        running.track_bucket_metrics,
        partial(alerting.watch_for_anomalies, first_day=DAY),
    ],
    ids=["running", "closing"],
)
def test_rejects_file_missing_required_column(spark, land, target, job):
    landing_dir = land(feed_actions=[view(1, DAY), make_action(2, None, DAY)])
    (valid_file,) = Path(landing_dir, FEED).iterdir()
    pq.write_table(
        pq.read_table(valid_file).drop_columns("action"),
        valid_file.with_name("cut.parquet"),
    )
    with pytest.raises(Exception, match="action is missing in .*cut.parquet"):
        job(spark, landing_dir, target)


@pytest.mark.parametrize("is_finished", [True, False], ids=["finished", "abandoned"])
def test_replay_removes_only_its_temp_files(spark, tables, is_finished):
    source = tables(feed_actions=[view(1, BUCKET_STARTS[0]), view(2, BUCKET_STARTS[2])])
    batches = replay(spark, source, {FEED: ["user_id"]}, [BUCKET_STARTS[1]])
    temp_dir = Path(next(batches)).parent
    assert rows(spark.read.parquet(f"{temp_dir}/landing/{FEED}/*")) == [(1,)]
    other_paths = {*temp_dir.parent.iterdir(), *Path(source).iterdir()} - {temp_dir}
    if is_finished:
        assert len(list(batches)) == 1
    batches.close()
    assert not temp_dir.exists() and all(path.exists() for path in other_paths)
