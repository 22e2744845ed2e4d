"""Test the bootstrap and A/A check against brute-force user-level resampling."""

from itertools import combinations

import numpy as np
import pytest

from metricloom.jobs.experiments import bootstrap_experiments, check_split
from metricloom.operators import resampling
from metricloom.plans import experiments as plans
from metricloom.plans.app_calendar import AA_TEST_WEEK
from tests.made_up import make_group_clicks
from tests.results import assert_same_rows, rows, to_pandas

DAY = "2023-07-25"
EXPERIMENT = [(1, None, "aa", *AA_TEST_WEEK, 2, 3)]
# (likes, views) per user, including duplicate pairs, users without views, and one heavy outlier.
CONTROL = [
    (0, 1),
    (0, 1),
    (0, 1),
    (1, 2),
    (2, 4),
    (1, 0),
    (0, 0),
    (3, 7),
    (9, 60),
    (1, 1),
]
TEST = [(1, 3), (1, 3), (0, 2), (2, 2), (4, 5), (3, 8), (2, 9)]
FEED = make_group_clicks(2, DAY, CONTROL) + make_group_clicks(3, DAY, TEST)


@pytest.fixture
def source(tables):
    return tables(feed_actions=FEED, experiments=EXPERIMENT)


def ks_distance(actual, expected) -> float:
    """Return the two-sample Kolmogorov-Smirnov statistic, ignoring non-finite values."""
    samples = [
        np.sort(np.round(x[np.isfinite(x)], 9))
        for x in map(np.ravel, (actual, expected))
    ]
    points = np.concatenate(samples)
    actual_cdf, expected_cdf = (
        np.searchsorted(x, points, side="right") / len(x) for x in samples
    )
    return np.abs(actual_cdf - expected_cdf).max()


def resample_users(users, seed):
    likes, views = (
        np.random.default_rng(seed).poisson(1, (50_000, len(users))) @ users
    ).T
    return likes, views, likes / np.where(views > 0, views, np.nan)


def test_bootstrap_distribution_matches_per_user_poisson_weights(spark, source):
    replicates = to_pandas(plans.poisson_bootstrap(spark, source), "arm", "replicate")
    for arm, users in (("control", CONTROL), ("test", TEST)):
        assert list(replicates.loc[arm].index) == list(range(1, 2_001))
        for column, expected in zip(
            ("weighted_likes", "weighted_views", "ctr"), resample_users(users, 0)
        ):
            assert ks_distance(replicates.loc[arm, column], expected) < 0.05
    by_arm = replicates.weighted_views.unstack("arm")
    assert abs(by_arm.control.corr(by_arm.test)) < 0.08


def test_bootstrap_interval_matches_reference_percentiles(spark, source):
    (result,) = plans.bootstrap_difference(spark, source).collect()
    differences = resample_users(TEST, 1)[2] - resample_users(CONTROL, 2)[2]
    differences = differences[np.isfinite(differences)]
    assert result.difference == pytest.approx(13 / 32 - 17 / 77)
    assert (differences < result.low).mean() == pytest.approx(0.025, abs=0.015)
    assert (differences > result.high).mean() == pytest.approx(0.025, abs=0.015)
    assert result.share_positive == pytest.approx((differences > 0).mean(), abs=0.04)
    assert (result.verdict, result.arms_overlap) == ("unclear", True)


def test_bootstrap_skips_experiments_without_views_in_both_arms(spark, awkward):
    result = to_pandas(plans.bootstrap_difference(spark, awkward), "experiment_id")
    assert list(result.index) == [1, 2, 3, 4, 8]
    assert result.low[4] < result.difference[4] == 0 < result.high[4]
    assert (result.low[8], result.high[8], result.verdict[8]) == (0, 0, "unclear")


def test_subsample_distribution_matches_exhaustive_enumeration(spark, source):
    replicates = to_pandas(plans.aa_resample_pvalues(spark, source), "replicate")
    control, test = (
        np.array(
            list(combinations([likes / views for likes, views in users if views], 3))
        )
        for users in (CONTROL, TEST)
    )
    variances = control.var(axis=1, ddof=1)[:, None] / 3 + test.var(axis=1, ddof=1) / 3
    t_stats = (test.mean(axis=1) - control.mean(axis=1)[:, None]) / np.sqrt(variances)
    assert len(replicates) == 10_000 and set(replicates.sample_size) == {3}
    assert ks_distance(replicates.mean_control, control.mean(axis=1)) < 0.02
    assert ks_distance(replicates.mean_test, test.mean(axis=1)) < 0.02
    assert ks_distance(replicates.t_stat, t_stats) < 0.02


def test_subsamples_are_independent_of_page_size(spark, source, monkeypatch):
    expected_df = plans.aa_resample_pvalues(spark, source)
    monkeypatch.setattr(resampling, "PAGE_VALUES", 2)
    assert_same_rows(plans.aa_resample_pvalues(spark, source), expected_df)


@pytest.mark.parametrize("query", [plans.poisson_bootstrap, plans.aa_resample_pvalues])
def test_resampling_is_independent_of_row_order_and_partitioning(
    spark, source, tables, query
):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    reversed_source = tables(feed_actions=FEED[::-1], experiments=EXPERIMENT)
    assert_same_rows(query(other_session, reversed_source), query(spark, source))


def test_only_eligible_aa_experiments_are_resampled(spark, awkward):
    rates = dict(rows(plans.aa_false_positive_rate(spark, awkward)))
    assert list(rates) == [2, 4, 8]
    assert rates[8] == 0


@pytest.mark.parametrize(
    ("test_ctr", "least", "most"), [(0.2, 3.5, 6.5), (0.4, 80, 100)]
)
def test_split_check_distinguishes_unbiased_and_biased_splits(
    spark, tables, target, test_ctr, least, most
):
    rng = np.random.default_rng(3)
    feed = []
    for group, ctr in ((2, 0.2), (3, test_ctr)):
        views = rng.integers(2, 8, 3_000)
        feed += make_group_clicks(group, DAY, zip(rng.binomial(views, ctr), views))
    source = tables(feed_actions=feed)
    (summary,) = check_split(
        spark, source, target, *AA_TEST_WEEK, 2, 3, 50, 4_100
    ).collect()
    assert summary[:4] == (3_000, 3_000, 50, 4_100)
    assert least <= summary.false_positive_pct <= most
    assert spark.read.parquet(f"{target}/p_values").count() == 4_100
    histogram = to_pandas(spark.read.parquet(f"{target}/histogram"), "bin").frequency
    assert histogram.sum() == 4_100
    assert histogram[0] / 41 == pytest.approx(summary.false_positive_pct)


def test_split_check_handles_groups_too_small_to_test(spark, tables, silent):
    small_source = tables(
        feed_actions=make_group_clicks(2, DAY, CONTROL)
        + make_group_clicks(3, DAY, TEST[:3])
    )
    assert rows(plans.aa_split_check(spark, small_source)) == [(8, 3, 1, 10_000, 0.0)]
    assert rows(plans.aa_split_check(spark, silent)) == [(0, 0, 0, 10_000, 0.0)]


def test_histograms_can_be_recomputed_from_stored_replicates(spark, source, target):
    result = to_pandas(
        bootstrap_experiments(spark, source, target, 300, bins=7), "series", "bin"
    )
    stored = to_pandas(
        spark.read.parquet(f"{target}/replicates"), "replicate", "arm"
    ).ctr.unstack()
    for series, values in stored.assign(
        difference=stored.test - stored.control
    ).items():
        counts, edges = np.histogram(values[1:].dropna(), bins=7)
        np.testing.assert_allclose(result.replicates[series], counts, atol=2)
        np.testing.assert_allclose(result.bin_low[series], edges[:-1], atol=1e-12)
        assert result.replicates[series].sum() == counts.sum()
        assert (result.bin_high[series, 6], result.observed[series, 0]) == (
            edges[-1],
            values[0],
        )


def test_constant_series_falls_in_first_bin(spark, tables):
    feed = make_group_clicks(2, DAY, [(1, 2)] * 40) + make_group_clicks(3, DAY, TEST)
    without_test_arm = (2, None, "ab", *AA_TEST_WEEK, 2, 4)
    source = tables(feed_actions=feed, experiments=[*EXPERIMENT, without_test_arm])
    control_df = plans.bootstrap_histograms(spark, source).where("series = 'control'")
    assert rows(control_df, "bin", "replicates") == [
        (0, 2000),
        *((n, 0) for n in range(1, 20)),
    ]
