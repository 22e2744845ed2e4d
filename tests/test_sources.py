"""Test reader schema validation, and the idempotency and crash recovery of table writes."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from metricloom.operators.metrics import sum_by
from metricloom.sources.folders import Folder, materialize, create_work_folder
from metricloom.sources.outbox import Outbox
from metricloom.sources.readers import read_events, read_feed, read_table
from metricloom.sources.results import export_csv
from metricloom.sources.schemas import FEED, SCHEMAS, SchemaError
from metricloom.sources.tables import (
    RETAINED_VERSIONS,
    Bookmark,
    DatePartitionedTable,
    LayeredTable,
    SnapshotTable,
)
from tests.made_up import utc_timestamp, day, make_message, view
from tests.results import assert_same_rows, list_data_files, rows

SCHEMA = {"event_date": "date", "views": "bigint"}
FIRST = day("2023-08-01")
SECOND = day("2023-08-02")
THIRD = day("2023-08-03")
sum_views = partial(sum_by, keys=["event_date"], counters=["views"])


@pytest.fixture
def counts(spark):
    def make_counts_df(*pairs):
        values = ", ".join(f"(DATE '{date}', {views}L)" for date, views in pairs)
        return spark.sql(f"VALUES {values} AS counts(event_date, views)")

    return make_counts_df


def test_read_events_unions_feed_and_message_logs(spark, tables):
    source = tables(
        feed_actions=[view(1, "2023-08-01 23:59:59")],
        message_actions=[make_message(2, 3, SECOND)],
    )
    events_df = read_events(spark, source)
    assert rows(events_df, "service", "event_date", "action", "receiver_id") == [
        ("feed", FIRST, "view", None),
        ("messenger", SECOND, None, 3),
    ]


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, awkward):
    feed_df = read_table(spark, awkward, FEED)
    invalid_df = feed_df.drop("action").withColumn(
        "user_id", F.col("user_id").cast("string")
    )
    with pytest.raises(
        SchemaError, match="user_id is string, expected bigint; action is missing"
    ):
        read_feed(spark, {FEED: invalid_df})


def test_extra_columns_are_ignored(spark, awkward):
    extra_column_df = read_table(spark, awkward, FEED).withColumn(
        "referrer", F.lit("ad")
    )
    assert read_table(spark, {FEED: extra_column_df}, FEED).columns == list(
        SCHEMAS[FEED]
    )


def test_reads_from_catalog_source(spark, awkward):
    spark.sql("CREATE DATABASE IF NOT EXISTS app")
    spark.catalog.createTable(f"app.{FEED}", f"{awkward}/{FEED}.parquet")
    assert_same_rows(read_feed(spark, "catalog:app"), read_feed(spark, awkward))


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert create_work_folder(spark, "job").path.startswith(checkpoint_dir)
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3


def test_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_work_folder(SimpleNamespace(sparkContext=context, conf={}), "job")


def test_partition_overwrite_preserves_other_partitions_and_allows_empty_input(
    spark, target, counts
):
    table = DatePartitionedTable(Folder(spark, target), SCHEMA)
    assert rows(table.read()) == []
    table.replace_days(counts((FIRST, 1), (SECOND, 2), (THIRD, 3)))
    table.replace_day(SECOND, counts((SECOND, 5)))
    table.replace_day(THIRD, counts((THIRD, 0)).limit(0))
    assert rows(table.read()) == [(FIRST, 1), (SECOND, 5)]


def test_failed_overwrite_preserves_existing_partition(spark, target, counts):
    table = DatePartitionedTable(Folder(spark, target), SCHEMA)
    table.replace_day(FIRST, counts((FIRST, 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace_day(
            FIRST, table.read().selectExpr("event_date", "views div 0 AS views")
        )
    assert rows(table.read()) == [(FIRST, 1)]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, target, counts
):
    table = DatePartitionedTable(Folder(spark, target), SCHEMA)
    table.merge("1", counts((FIRST, 1), (SECOND, 2)), sum_views)
    files_before = list_data_files(f"{target}/event_date={FIRST}")
    for batch_id in ("2", "2", "1"):
        table.merge(batch_id, counts((SECOND, 10), (THIRD, 3)), sum_views)
    assert rows(table.read()) == [(FIRST, 1), (SECOND, 12), (THIRD, 3)]
    assert list_data_files(f"{target}/event_date={FIRST}") == files_before


@pytest.mark.parametrize(
    "point",
    [
        (Bookmark, "advance", 1),
        (DatePartitionedTable, "replace_days", 1),
        (Bookmark, "advance", 2),
    ],
    ids=["while staging", "before replacing", "after replacing"],
)
def test_interrupted_merge_is_applied_exactly_once_on_retry(
    spark, target, counts, crash, point
):
    table = DatePartitionedTable(Folder(spark, target), SCHEMA)
    table.merge("1", counts((FIRST, 1)), sum_views)
    with crash(*point):
        table.merge("2", counts((FIRST, 10)), sum_views)
    table.merge("2", counts((FIRST, 10)), sum_views)
    assert rows(table.read()) == [(FIRST, 11)]


def test_uncommitted_snapshot_is_never_read(spark, target, counts, crash):
    table = SnapshotTable(Folder(spark, target), SCHEMA)
    with crash(Bookmark, "advance"):
        table.publish("1", counts((FIRST, 99)))
    assert rows(table.read()) == []
    table.publish("1", counts((FIRST, 1)))
    with crash(Bookmark, "advance"):
        table.publish("2", counts((FIRST, 2)))
    assert (table.latest(), rows(table.read())) == ("1", [(FIRST, 1)])


def test_old_snapshots_expire_and_retained_versions_stay_readable(
    spark, target, counts
):
    table = SnapshotTable(Folder(spark, target), SCHEMA)
    snapshot_dfs = []
    for version in range(RETAINED_VERSIONS + 2):
        table.publish(str(version), counts((FIRST, version)))
        snapshot_dfs.append(table.read())
    assert len(list(Path(target).glob("version-*"))) == RETAINED_VERSIONS
    assert rows(snapshot_dfs[-RETAINED_VERSIONS]) == [(FIRST, 2)]


def test_externally_defined_date_columns_are_ignored(spark, awkward, target):
    local_date = F.date_add(F.to_date("loaded_at"), 1)
    feed_df = read_table(spark, awkward, FEED)
    dated_df = feed_df.withColumns({"event_date": local_date, "load_date": local_date})
    dated_df.write.parquet(f"{target}/{FEED}")
    for source in (target, {FEED: dated_df}):
        assert_same_rows(read_feed(spark, source), read_feed(spark, awkward))


def test_layers_are_compacted_and_applied_exactly_once(
    spark, target, counts, crash, monkeypatch
):
    monkeypatch.setattr("metricloom.sources.tables.LAYERS", 2)
    table = LayeredTable(Folder(spark, target), SCHEMA, sum_views)
    for batch_id in range(6):
        with crash(Bookmark, "advance"):
            table.add(str(batch_id), counts((FIRST, 99)))
        for _ in range(2):
            table.add(str(batch_id), counts((FIRST, 1)))
        assert rows(table.read()) == [(FIRST, batch_id + 1)]
    assert table.layers().count() == 2 and len(list(Path(target).glob("layer=*"))) == 4


def test_callback_receives_staged_delta_before_commit(
    spark, target, counts, monkeypatch
):
    monkeypatch.setattr("metricloom.sources.tables.LAYERS", 2)
    table = LayeredTable(Folder(spark, target), SCHEMA, sum_views)
    calls = []

    def record_call(delta_df):
        calls.append((rows(table.read(), "views"), rows(delta_df, "views")))

    for views in (1, 2, 2, 4):
        table.add(str(views), counts((FIRST, views)), first=record_call)
    assert calls == [([], [(1,)]), ([(1,)], [(2,)]), ([(3,)], [(4,)])]
    assert rows(table.read()) == [(FIRST, 7)]


@pytest.mark.parametrize("name", ["notes.txt", ".git", "part-0.json", "city=1"])
def test_folder_with_unrelated_files_is_never_overwritten(spark, target, counts, name):
    folder = Folder(spark, target).create()
    report_df = counts((FIRST, 1))
    Path(target, name).write_text("keep")
    for write in (
        folder.write,
        partial(export_csv, folder=folder, order=F.col("views")),
    ):
        with pytest.raises(ValueError, match=f"which holds {name}"):
            write(report_df)
    assert Path(target, name).read_text() == "keep"


def test_outbox_add_reads_only_the_matching_kind_partition(spark, target):
    def make_messages_df(kind: str):
        return spark.sql(
            f"""SELECT 'ops' AS channel, '{kind}' AS kind, 'views' AS subject, 'up' AS body,
                       TIMESTAMP '2023-08-02 00:00:00Z' AS period_start"""
        )

    outbox = Outbox(Folder(spark, target))
    outbox.add(make_messages_df("alert"), utc_timestamp(FIRST))
    (alert_file,) = Path(target).rglob("part-*")
    # Corrupt the file so that any attempt to read it fails.
    alert_file.write_text("no longer Parquet")
    for _ in range(2):
        outbox.add(make_messages_df("report"), utc_timestamp(FIRST))
    assert rows(outbox.read().filter("kind = 'report'"), "subject") == [("views",)]
