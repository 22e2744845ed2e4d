"""Check experiment metrics and significance tests against known and brute-force results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from metricloom.jobs import experiments as jobs
from metricloom.operators import distributions, layout, significance
from metricloom.plans import experiments as plans
from metricloom.plans import experiments_sql
from metricloom.plans.app_calendar import RANKING_TEST_WEEK
from tests.made_up import make_group_clicks
from tests.results import query_duckdb, assert_same_rows, rows, to_pandas

DAY = "2023-08-01"
EXPERIMENT = [(1, None, "ab", *RANKING_TEST_WEEK, 1, 2)]


def make_samples(spark, control, test):
    arms = ["control"] * len(control) + ["test"] * len(test)
    values = pa.array([*control, *test], pa.float64())
    table = pa.table({"id": [1] * len(arms), "arm": arms, "value": values})
    return spark.createDataFrame(table).repartition(5)


def test_welch_and_mann_whitney_match_reference_values(spark):
    samples_df = make_samples(spark, [2, 4, 6, 8, 10, None], [1, 2, 3, 4, 5])
    (welch,) = rows(
        significance.welch_test(samples_df, ["id"]), "t_stat", "df", "p_value"
    )
    (mann_whitney,) = rows(
        significance.mann_whitney_test(samples_df, ["id"]), "u_stat", "z", "p_value"
    )
    assert welch == pytest.approx((-1.897367, 5.882353, 0.107531), abs=1e-6)
    assert mann_whitney == pytest.approx((5, 1.471196, 0.141238), abs=1e-6)


@pytest.mark.parametrize(
    ("control", "test"),
    [([0.1] * 7, [0.1] * 11), ([], [1, 2]), ([None], [None])],
    ids=["all tied", "empty arm", "no values"],
)
def test_undefined_statistics_are_null(spark, control, test):
    results = significance.run_welch_and_mann_whitney(
        make_samples(spark, control, test), ["id"]
    )
    assert rows(results, "t_stat", "welch_p", "mann_whitney_p") == [(None, None, None)]


@pytest.mark.parametrize(("centre", "scale"), [(0, 1), (-50, 1e-3), (0, 1e9)])
def test_u_statistic_and_quartiles_match_brute_force(spark, centre, scale):
    control, test = centre + scale * np.random.default_rng(1).normal(
        size=(2, 300)
    ).round(2)
    samples_df = make_samples(spark, control, test)
    expected_u = (test[:, None] > control).sum() + (test[:, None] == control).sum() / 2
    assert rows(significance.mann_whitney_test(samples_df, ["id"]), "u_stat") == [
        (expected_u,)
    ]
    summary = to_pandas(distributions.describe(samples_df, ["arm"]), "arm")
    np.testing.assert_allclose(
        summary.loc["test"], pd.Series(test).describe(), rtol=1e-9
    )


def test_ratio_metrics_match_hand_computed_values(spark, tables):
    feed = make_group_clicks(1, DAY, [(1, 4), (3, 6)]) + make_group_clicks(
        2, DAY, [(2, 10), (0, 5)]
    )
    source = tables(feed_actions=feed, experiments=EXPERIMENT)
    smoothed = to_pandas(plans.smoothed_ctr(spark, source), "user_id").smoothed_ctr
    linearized = to_pandas(
        plans.linearized_likes(spark, source), "user_id"
    ).linearized_likes
    assert list(smoothed) == pytest.approx([1 / 3, 5 / 11, 8 / 45, 1 / 15])
    assert list(linearized) == pytest.approx([-0.6, 0.6, -2, -2])


def test_salted_join_fallback_gives_same_result(spark, awkward, monkeypatch):
    monkeypatch.setattr(layout, "BROADCAST_ROWS", 0)
    expected = query_duckdb(awkward, experiments_sql.HISTOGRAM_BY_ARM)
    assert_same_rows(plans.histogram_by_arm(spark, awkward), expected)


def test_ab_report_matches_individual_significance_tests(spark, awkward):
    report = to_pandas(plans.ab_test_report(spark, awkward), "metric", "method")
    welch, mann_whitney, bucket_tests, delta_method = (
        to_pandas(query_duckdb(awkward, sql)).query("experiment_id == 1")
        for sql in (
            experiments_sql.LINEARIZED_TTEST,
            experiments_sql.MANN_WHITNEY,
            experiments_sql.BUCKET_TESTS,
            experiments_sql.AB_DELTA_METHOD,
        )
    )
    expected = {}
    for method, results in (("welch", welch), ("mann_whitney", mann_whitney)):
        expected["bucket_ctr", method] = bucket_tests[f"{method}_p"].item()
        for metric in ("ctr", "smoothed_ctr"):
            expected[metric, method] = results.set_index("metric").p_value[metric]
    assert report.p_value.dropna().to_dict() == pytest.approx(expected)

    bootstrap = report.loc["global_ctr", "bootstrap"]
    assert bootstrap.n_test == delta_method.n_test.item()
    assert bootstrap.difference == pytest.approx(delta_method.difference.item())
    assert bootstrap.significant == (bootstrap.low > 0 or bootstrap.high < 0)


def test_ab_job_detects_simulated_ctr_drop_with_every_method(spark, tables, target):
    rng = np.random.default_rng(2)
    feed = []
    for group, ctr in ((1, 0.3), (2, 0.15)):
        views = rng.integers(1, 15, 300)
        feed += make_group_clicks(group, DAY, zip(rng.binomial(views, ctr), views))
    source = tables(feed_actions=feed)
    report = jobs.analyse_ab_test(spark, source, target, *RANKING_TEST_WEEK, 1, 2)
    assert (
        rows(report.selectExpr("significant", "difference < 0")) == [(True, True)] * 7
    )
    assert spark.read.parquet(f"{target}/summary").count() == 2 * 3
    assert (
        spark.read.parquet(f"{target}/histograms").count()
        == 2 * 3 * distributions.NUM_BINS
    )


def test_ab_report_has_all_rows_without_users(spark, silent):
    report = plans.ab_test_report(spark, silent)
    assert (
        rows(report, "n_control", "difference", "significant") == [(0, None, False)] * 7
    )


def test_linearized_job_writes_histograms_covering_all_users(spark, awkward, target):
    report = jobs.analyse_linearized(
        spark, awkward, target, *RANKING_TEST_WEEK, [(0, 3)]
    )
    test_arm_df = spark.read.parquet(f"{target}/histograms").where("arm = 'test'")
    assert rows(test_arm_df.groupBy("metric").sum("frequency")) == rows(
        report, "metric", "n_test"
    )
