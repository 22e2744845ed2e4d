"""Test the physical plan properties that let queries scale to large event logs."""

import re

import pytest

from metricloom.jobs.ingest import ingest_feed
from metricloom.jobs.sightings import first_seen_table
from metricloom.jobs.slices import load_active_user_profiles
from metricloom.operators import audience, kpis, layout
from metricloom.operators.metrics import FEED_KPIS, aggregate_metrics
from metricloom.plans import QUERIES
from metricloom.plans.app_calendar import LAUNCH, RANKING_TEST_WEEK, TODAY
from metricloom.sources.readers import read_arrivals, read_feed
from tests.made_up import view
from tests.results import rows

SINGLE_PASS_QUERIES = (
    "aa_resample_pvalues",
    "ab_cuped_ttest",
    "alert_late_data_audit",
    "backtest_predict",
    "bucket_tests",
    "city_anomaly_flags",
    "describe_by_arm",
    "histogram_by_arm",
    "impact_pointwise",
    "kpi_changes_day_week",
    "linearized_ttest",
    "mann_whitney",
)


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""

    def explain(df, mode="simple") -> str:
        df.collect()
        df.explain(mode)
        plan = capsys.readouterr().out
        return plan.split("== Initial Plan ==")[0] if mode == "simple" else plan

    return explain


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_scans_once_without_cross_join_or_single_partition(
    spark, awkward, final_plan, name
):
    plan = final_plan(QUERIES[name](spark, awkward))
    assert len(re.findall(r"FileScan parquet \[[^\]]*action#", plan)) == 1
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )


def test_scan_pushes_down_date_filters_and_prunes_columns(spark, awkward, final_plan):
    plan = final_plan(
        kpis.compute_feed_kpis(read_feed(spark, awkward), *RANKING_TEST_WEEK),
        "formatted",
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(time,.*LessThanOrEqual\(time,", plan
    )
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp>" in plan


def test_ingested_log_scan_prunes_partitions(spark, tables, target, final_plan):
    ingest_feed(spark, tables(feed_actions=[view(1, "2023-08-01")]), target, LAUNCH)
    plan = final_plan(
        kpis.compute_feed_kpis(read_feed(spark, target), *RANKING_TEST_WEEK),
        "formatted",
    )
    assert re.search(r"PartitionFilters: .*>= 2023-07-30.*<= 2023-08-05", plan)


def test_events_are_aggregated_per_user_before_any_shuffle(spark, awkward, final_plan):
    plan = final_plan(
        aggregate_metrics(read_feed(spark, awkward), ["city_id"], FEED_KPIS)
    )
    first_shuffle = plan.rsplit("Exchange", 1)[1]
    assert re.match(r" hashpartitioning\(city_id#\w+, counted_id#", first_shuffle)
    assert "partial_count" in first_shuffle


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    users = session.range(8_000).selectExpr("id div 8000 AS arm", "id AS user_id")
    rates = session.range(1).selectExpr("id AS arm", "0.2 AS ctr")
    joined = layout.join_lookup(users, rates, ["arm"], layout.BROADCAST_ROWS + 1)
    partition_sizes = (
        joined.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == 8_000
    assert max(size for _, size in partition_sizes) < 8_000 / 3


def test_null_join_keys_spread_across_partitions_regardless_of_salt_count(
    spark, monkeypatch
):
    monkeypatch.setattr(layout, "SALTS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    users = session.range(8_000).selectExpr(
        "if(id < 10, 0L, NULL) AS arm", "id AS user_id"
    )
    rates = session.range(1).selectExpr("id AS arm", "0.2 AS ctr")
    joined = layout.join_lookup(
        users, rates, ["arm"], layout.BROADCAST_ROWS + 1, "left"
    )
    actual = joined.selectExpr("spark_partition_id() AS task", "ctr").toPandas()
    assert len(actual) == 8_000 and actual.ctr.count() == 10
    assert actual.task.value_counts().max() < 8_000 / 6


def test_user_and_post_ids_are_extracted_in_one_scan(spark, awkward, final_plan):
    counts = audience.id_sightings(read_feed(spark, awkward)).select(
        "entity", "row_count"
    )
    assert final_plan(counts).count("FileScan") == 1


def test_nightly_load_shuffles_only_active_user_profiles(spark, awkward, final_plan):
    downstream, upstream = final_plan(
        load_active_user_profiles(spark, awkward, TODAY)
    ).split("Exchange hash")
    assert (
        "LeftSemi" in upstream
        and "LeftSemi" not in downstream
        and upstream.count("FileScan") == 2
    )


def test_incremental_load_reads_only_new_partitions(spark, tables, tmp_path):
    log_path = str(tmp_path / "log")
    feed = [view(n, f"2023-08-0{n}") for n in (1, 2, 3)]
    table = first_seen_table(spark, str(tmp_path / "first-seen"))
    ingest_feed(spark, tables(feed_actions=feed[:2]), log_path, LAUNCH)
    table.catch_up(read_arrivals(spark, log_path, ["feed_actions"]))
    ingest_feed(spark, tables(feed_actions=feed), log_path, LAUNCH)
    events = read_arrivals(spark, log_path, ["feed_actions"])

    # Corrupt an old partition and the stored table so that reading either would fail.
    corrupt_files = [
        *tmp_path.rglob("load_date=2023-08-01/*/part-*"),
        *tmp_path.rglob("layer=0/part-*"),
    ]
    for file in corrupt_files:
        file.write_text("no longer Parquet")
    table.catch_up(events)
    added_df = spark.read.parquet(str(tmp_path / "first-seen/layer=1"))
    assert len(corrupt_files) > 1
    assert rows(added_df, "entity", "entity_id") == [("feed_user", 3), ("post", 1)]
