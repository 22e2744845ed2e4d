"""Tests for the slices catalog table: creation, reads by name and daily partition overwrites."""

from uuid import uuid4

import pytest

from metricloom.jobs.sightings import update_profiles
from metricloom.jobs.slices import publish_slices
from metricloom.sources.catalog import NamedTable
from metricloom.sources.schemas import SchemaError
from tests.made_up import day, make_message, view
from tests.results import list_data_files, rows

SCHEMA = {"event_date": "date", "views": "bigint", "likes": "bigint"}
DAYS = [day(f"2023-08-0{number}") for number in (1, 2, 3, 4)]


@pytest.fixture
def name(spark) -> str:
    spark.sql("CREATE DATABASE IF NOT EXISTS marts")
    return f"marts.slices_{uuid4().hex}"


def query_os_views(spark, name):
    return rows(
        spark.sql(f"SELECT event_date, views FROM {name} WHERE dimension = 'os'")
    )


def test_rerun_fully_overwrites_only_partitions_in_range(spark, tables, name, tmp_path):
    location = str(tmp_path / "it's a table")
    initial_source = tables(
        feed_actions=[view(1, date, os="Android") for date in DAYS[:3]]
    )
    publish_slices(spark, initial_source, name, location=location)
    assert query_os_views(spark, name) == [(date, 1) for date in DAYS[:3]]
    original_files = list_data_files(f"{location}/event_date={DAYS[0]}")

    updated_source = tables(feed_actions=[view(1, DAYS[i]) for i in (0, 1, 3)] * 2)
    for _ in range(2):
        publish_slices(spark, updated_source, name, first_day=DAYS[1])
        assert query_os_views(spark, name) == [(DAYS[0], 1), (DAYS[1], 2), (DAYS[3], 2)]
    assert (
        original_files
        and list_data_files(f"{location}/event_date={DAYS[0]}") == original_files
    )
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"

    # Recreating a table dropped from the catalog recovers its existing partitions.
    spark.sql(f"DROP TABLE {name}")
    publish_slices(spark, tables(), name, DAYS[3], DAYS[3], location=location)
    assert query_os_views(spark, name) == [(DAYS[0], 1), (DAYS[1], 2)]


def test_uses_stored_profiles_instead_of_event_history(spark, tables, name, target):
    update_profiles(
        spark, tables(feed_actions=[view(2, DAYS[0], os="Android")]), target
    )
    source = tables(message_actions=[make_message(1, 2, DAYS[1])])
    slices_df = publish_slices(spark, source, name, profiles=target).read()
    received_df = slices_df.filter("dimension = 'os' AND messages_received > 0")
    assert rows(received_df, "dimension_value") == [("Android",)]


@pytest.mark.parametrize(
    ("definition", "complaint"),
    [
        (
            "(views int, likes bigint, event_date date) PARTITIONED BY (event_date)",
            "views is int",
        ),
        (
            "(views bigint, shares bigint, event_date date) PARTITIONED BY (event_date)",
            "likes is",
        ),
        (
            "(views bigint, likes bigint, event_date date, ads int) PARTITIONED BY (ads)",
            "ads",
        ),
        ("(views bigint, likes bigint, event_date date)", "partition it by event_date"),
    ],
)
def test_schema_mismatch_raises_and_leaves_table_unchanged(
    spark, name, definition, complaint
):
    spark.sql(f"CREATE TABLE {name} {definition}")
    spark.sql(f"INSERT INTO {name} (views, event_date) VALUES (7, DATE '2023-08-01')")
    with pytest.raises(SchemaError, match=complaint):
        NamedTable.open(spark, name, SCHEMA)
    assert rows(spark.table(name), "views") == [(7,)]


def test_columns_resolve_by_name_and_failed_load_leaves_table_unchanged(spark, name):
    spark.sql(
        f"CREATE TABLE {name} (likes bigint, views bigint) PARTITIONED BY (event_date date)"
    )
    table = NamedTable.open(spark, name, SCHEMA)
    counts = spark.sql(
        "SELECT DATE '2023-08-01' AS event_date, 5L AS views, 2L AS likes"
    )
    table.replace_days(counts, None, None)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace_days(
            counts.selectExpr("event_date", "views", "1 div 0 AS likes"), None, None
        )
    assert rows(table.read()) == [(DAYS[0], 5, 2)]
