"""Test that lookups do not shuffle a bucketed table and that each key spans few files."""

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from metricloom.operators import layout
from metricloom.operators.metrics import sum_by
from metricloom.sources import buckets
from metricloom.sources.buckets import BucketedTable
from metricloom.sources.folders import Folder
from metricloom.sources.tables import Bookmark
from tests.results import list_data_files, rows, get_downstream_operators

SCHEMA = {"user_id": "bigint", "views": "bigint"}
sum_views = partial(sum_by, keys=["user_id"], counters=["views"])


def make_user_views(spark, *bounds: int):
    return spark.range(*bounds).selectExpr("id AS user_id", "1L AS views")


def open_table(spark, target: str, num_buckets: int | None = 4) -> BucketedTable:
    return BucketedTable(
        Folder(spark, target), SCHEMA, ["user_id"], num_buckets, sum_views
    )


def test_file_count_per_key_is_bounded(spark, target, monkeypatch):
    monkeypatch.setattr(buckets, "LAYERS", 3)
    table = open_table(spark, target)
    for batch in range(8):
        table.add(str(batch), make_user_views(spark, 100))
        with table.matching(make_user_views(spark, 7, 8)) as matched_df:
            assert rows(sum_views(matched_df)) == [(7, batch + 1)]
            (name,) = (
                entry.name for entry in spark.catalog.listTables(pattern="metricloom_*")
            )
            assert (
                spark.table(name).select("_metadata.file_path").distinct().count() <= 3
            )
    assert len(list_data_files(target)) == 2 * 3 * 4
    assert spark.catalog.listTables(pattern="metricloom_*") == []


def test_compacts_only_updated_buckets_without_shuffle(
    spark, target, monkeypatch, capsys
):
    monkeypatch.setattr(buckets, "LAYERS", 2)
    table = open_table(spark, target)
    original_insert = DataFrameWriter.insertInto
    table.add("0", make_user_views(spark, 100))
    first_layer_files = list_data_files(target)
    table.add("1", make_user_views(spark, 7, 8))

    def explain_and_insert(writer, *args, **kwargs):
        writer._df.explain()
        original_insert(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "insertInto", explain_and_insert)
    table.add("2", make_user_views(spark, 7, 8))
    assert "Exchange" not in get_downstream_operators(
        capsys.readouterr().out, "Bucketed: true"
    )
    assert len(list_data_files(target) - first_layer_files) == 3
    with table.matching(make_user_views(spark, 100)) as matched_df:
        assert rows(sum_views(matched_df)) == [
            (user, 3 if user == 7 else 1) for user in range(100)
        ]


@pytest.mark.parametrize("broadcast_rows", [0, 100], ids=["large probe", "small probe"])
def test_lookup_exchanges_only_probe_side(
    spark, target, monkeypatch, capsys, broadcast_rows
):
    monkeypatch.setattr(layout, "BROADCAST_ROWS", broadcast_rows)
    table = open_table(spark, target)
    table.add("0", make_user_views(spark, 1000))
    with table.matching(make_user_views(spark, 990, 1010)) as matched_df:
        assert rows(matched_df, "user_id") == [(user,) for user in range(990, 1000)]
        matched_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in get_downstream_operators(plan, "FileScan")
    assert ("BroadcastExchange" in plan) == bool(broadcast_rows)


def test_batch_is_applied_exactly_once_despite_failures(spark, target, crash):
    table = open_table(spark, target)
    for batch_id in "01":
        with crash(Bookmark, "advance"):
            table.add(batch_id, make_user_views(spark, 50))
        with pytest.raises(ZeroDivisionError):
            table.add(batch_id, make_user_views(spark, 50), meanwhile=lambda: 1 / 0)
        for _ in range(2):
            table.add(batch_id, make_user_views(spark, 1))
    with table.matching(make_user_views(spark, 50)) as matched_df:
        assert rows(sum_views(matched_df)) == [(0, 2)]


def test_changing_bucket_count_rebuckets_table(spark, target, crash):
    open_table(spark, target, 3).add("0", make_user_views(spark, 50))
    with crash(Bookmark, "advance"):
        open_table(spark, target, 2).add("1", make_user_views(spark, 50))
    for batch, num_buckets in enumerate([5, None], 1):
        open_table(spark, target, num_buckets).add(
            str(batch), make_user_views(spark, 50)
        )
    for probe_bounds in ([50], [7, 8]):
        with open_table(spark, target).matching(
            make_user_views(spark, *probe_bounds)
        ) as matched_df:
            assert rows(sum_views(matched_df)) == [
                (user, 3) for user in range(*probe_bounds)
            ]
    assert len(list_data_files(f"{target}/layer={buckets.LAYERS}")) == 3
