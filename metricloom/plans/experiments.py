"""Queries that analyse all experiments in the ``experiments`` table at once."""

from pyspark.sql import DataFrame, SparkSession

from metricloom.jobs import experiments as jobs
from metricloom.operators import (
    distributions,
    experiments,
    moments,
    resampling,
    significance,
)
from metricloom.operators.experiments import ARMS, CTR_METRICS, Comparisons
from metricloom.operators.metrics import aggregate_metrics, sum_by
from metricloom.operators.series import unpivot_metrics
from metricloom.operators.slices import PROFILE, unpivot_dimensions
from metricloom.plans.app_calendar import RANKING_TEST_WEEK, AA_TEST_WEEK
from metricloom.sources.folders import create_work_folder
from metricloom.sources.readers import Source, read_feed, read_table

_EXPERIMENT = ["experiment_id"]
_ARM = [*_EXPERIMENT, "arm"]
_METRIC = [*_EXPERIMENT, "metric"]
_SIZES = ["n_control", "n_test"]
_WELCH = ["t_stat", "df", "p_value"]
_MEANS = ["mean_control", "mean_test"]


def aa_split_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the A/A false positive rate on pre-treatment subsamples of groups 2 and 3.

    A rate well above 5% means the groups differ even without treatment, which invalidates any A/B
    test between them.
    """
    output_path = create_work_folder(spark, "split-check").path
    return jobs.check_split(spark, source, output_path, *AA_TEST_WEEK, 2, 3)


def ab_test_report(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the ranking experiment (group 2 vs. group 1) using seven methods.

    Runs a t-test and a Mann-Whitney U test on raw, smoothed and bucketed CTR, and computes a
    bootstrap confidence interval for pooled CTR.
    """
    output_path = create_work_folder(spark, "ab-test").path
    return jobs.analyse_ab_test(spark, source, output_path, *RANKING_TEST_WEEK, 1, 2)


def linearized_ab_report(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate both ranking experiments on linearized likes, with raw CTR for comparison."""
    output_path = create_work_folder(spark, "linearized").path
    return jobs.analyse_linearized(
        spark, source, output_path, *RANKING_TEST_WEEK, [(0, 3), (1, 2)]
    )


def user_ctr(spark: SparkSession, source: Source) -> DataFrame:
    """Compute likes, views and CTR per user in each experiment arm.

    Events are attributed by their own ``exp_group`` and date, so a user who switched groups appears
    in both arms, and an event counts towards each overlapping experiment.
    """
    _, units = _load_experiment_units(spark, source)
    return experiments.with_ctr(units)


def global_ctr(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each arm's pooled CTR, mean user CTR and the weight of its most active user.

    If the two CTRs differ and ``top_user_share`` is large, a single crawler may be skewing the
    pooled CTR. Arms with no users are still included.
    """
    comparisons, units = _load_experiment_units(spark, source)
    arm_stats = comparisons.for_all(
        experiments.compute_pooled_ctr(units, _ARM), ["users", *CTR_METRICS], arm=ARMS
    )
    return arm_stats.drop("sd_ctr").withColumnRenamed("mean_ctr", "mean_user_ctr")


def smoothed_ctr(spark: SparkSession, source: Source) -> DataFrame:
    """Shrink each user's CTR towards their arm's CTR to reduce noise from users with few views."""
    comparisons, units = _load_experiment_units(spark, source)
    return experiments.with_smoothed_ctr(units, comparisons.groups)


def linearized_likes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each user's likes minus the likes expected at the control arm's CTR.

    Unlike per-user CTR, this gives more weight to users with more views.
    """
    comparisons, units = _load_experiment_units(spark, source)
    return experiments.with_linearized_likes(units, comparisons.groups)


def bucket_ctr(spark: SparkSession, source: Source) -> DataFrame:
    """Hash each arm's users into 50 buckets and compute the pooled CTR per bucket.

    A user is assigned to the same bucket in every experiment.
    """
    _, units = _load_experiment_units(spark, source)
    return experiments.compute_bucketed_ctr(units, _EXPERIMENT)


def describe_by_arm(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact summary statistics of per-user views, CTR and smoothed CTR for each arm."""
    user_metrics = experiments.with_ctr(smoothed_ctr(spark, source))
    metric_values = unpivot_metrics(
        user_metrics, _ARM, ["views", "ctr", "smoothed_ctr"]
    )
    return distributions.describe(metric_values, [*_ARM, "metric"])


def histogram_by_arm(spark: SparkSession, source: Source) -> DataFrame:
    """Compute histograms of user CTR and linearized likes, using the same bins for both arms.

    These reveal differences in distribution that the means do not capture.
    """
    comparisons, units = _load_experiment_units(spark, source)
    metrics = ["ctr", "linearized_likes"]
    user_metrics = experiments.with_linearized_likes(
        experiments.with_ctr(units), comparisons.groups
    )
    groups = comparisons.groups.split("metric", len(metrics))
    histogram = distributions.compute_histogram(
        unpivot_metrics(user_metrics, _ARM, metrics), groups, "arm", ARMS
    )
    return histogram.withColumnRenamed("frequency", "users")


def split_balance_check(spark: SparkSession, source: Source) -> DataFrame:
    """Test each experiment for sample ratio mismatch and count users who appear in both arms."""
    comparisons, units = _load_experiment_units(spark, source)
    arm_sizes = comparisons.for_all(
        experiments.count_arm_users(units, _EXPERIMENT), [*_SIZES, "n_both"]
    )
    results = significance.sample_ratio_mismatch_test(arm_sizes)
    return results.withColumn("unbalanced", significance.is_significant())


def welch_ttest(spark: SparkSession, source: Source) -> DataFrame:
    """Run Welch's t-test on per-user likes, views and CTR for each experiment.

    Users without views have no CTR. The result is null if either arm has fewer than two values or
    both have zero variance.
    """
    return _run_user_level_tests(spark, source).select(
        _METRIC + _SIZES + _MEANS + _WELCH
    )


def ab_detectable_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum detectable effect at 80% power for each test in ``welch_ttest``.

    ``users_needed`` is the sample size per arm required to detect a 5% lift at that power.
    """
    results = significance.with_power_analysis(_run_user_level_tests(spark, source))
    return results.select(
        *_METRIC, *_SIZES, "detectable", "detectable_share", "users_needed"
    )


def ab_cuped_ttest(spark: SparkSession, source: Source) -> DataFrame:
    """Run Welch's t-test on likes and views, CUPED-adjusted with a two-week pre-experiment period.

    Pre-experiment activity is included regardless of the user's group at the time. ``explained``
    is the fraction of variance removed by the adjustment.
    """
    comparisons = Comparisons.of(read_table(spark, source, "experiments"))
    stack_args = ", ".join(f"'{name}', {name}, earlier_{name}" for name in CTR_METRICS)
    metric_values = comparisons.units_with_lead_in(read_feed(spark, source)).selectExpr(
        *_ARM, f"stack({len(CTR_METRICS)}, {stack_args}) AS (metric, value, earlier)"
    )
    groups = comparisons.groups.split("metric", len(CTR_METRICS))
    adjusted = experiments.apply_cuped(metric_values, groups)
    results = significance.welch_test(adjusted, [*_METRIC, "explained"])
    return results.select(*_METRIC, *_SIZES, "explained", "difference", *_WELCH)


def ab_delta_method(spark: SparkSession, source: Source) -> DataFrame:
    """Test each experiment's pooled CTR difference with the delta method, avoiding resampling."""
    comparisons, units = _load_experiment_units(spark, source)
    results = significance.welch_from_moments(
        moments.compute_pooled_ctr_moments(units, _EXPERIMENT)
    )
    return comparisons.for_all(results, _SIZES).selectExpr(
        *_EXPERIMENT,
        *_SIZES,
        *(f"mean_{arm} AS ctr_{arm}" for arm in ARMS),
        "difference",
        "standard_error",
        *_WELCH,
    )


def linearized_ttest(spark: SparkSession, source: Source) -> DataFrame:
    """Run Welch's t-test on linearized likes, smoothed CTR and raw CTR for each experiment."""
    comparisons, units = _load_experiment_units(spark, source)
    metrics = ["ctr", "smoothed_ctr", "linearized_likes"]
    smoothed = experiments.with_smoothed_ctr(
        experiments.with_ctr(units), comparisons.groups
    )
    user_metrics = experiments.with_linearized_likes(smoothed, comparisons.groups)
    results = significance.welch_test(
        unpivot_metrics(user_metrics, _ARM, metrics), _METRIC
    )
    return comparisons.for_all(results, _SIZES, metric=metrics).select(
        *_METRIC, *_SIZES, "difference", *_WELCH
    )


def mann_whitney(spark: SparkSession, source: Source) -> DataFrame:
    """Run the Mann-Whitney U test on raw and smoothed user CTR for each experiment.

    The test can detect a change in distribution shape that leaves the mean unchanged.
    """
    comparisons, units = _load_experiment_units(spark, source)
    metrics = ["ctr", "smoothed_ctr"]
    user_metrics = experiments.with_smoothed_ctr(
        experiments.with_ctr(units), comparisons.groups
    )
    results = significance.mann_whitney_test(
        unpivot_metrics(user_metrics, _ARM, metrics), _METRIC
    )
    return comparisons.for_all(results, _SIZES, metric=metrics)


def ab_city_rank_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Run the Mann-Whitney U test on raw and smoothed user CTR within each city.

    Results are not corrected for multiple comparisons. In small cities where an arm has eight or
    fewer users, the p-value is exact provided there are no ties.
    """
    results = jobs.rank_test_segments(
        spark, source, create_work_folder(spark, "rank-tests").path
    )
    return results.select(
        *_EXPERIMENT, "city_id", "metric", *_SIZES, "u_stat", "method", "p_value"
    )


def bucket_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Run Welch's t-test and the Mann-Whitney U test on bucketed CTR for each experiment."""
    comparisons, units = _load_experiment_units(spark, source)
    bucket_values = experiments.compute_bucketed_ctr(units, _EXPERIMENT).selectExpr(
        *_ARM, "bucket_ctr AS value"
    )
    return comparisons.for_all(
        significance.run_welch_and_mann_whitney(bucket_values, _EXPERIMENT), _SIZES
    )


def poisson_bootstrap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each arm's pooled CTR for 2,000 user-level Poisson bootstrap replicates."""
    _, units = _load_experiment_units(spark, source)
    return resampling.bootstrap_replicates(units, _EXPERIMENT).filter("replicate > 0")


def bootstrap_difference(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a 95% bootstrap interval and a verdict for each experiment's pooled CTR difference.

    The verdict is 'better' or 'worse' if the interval excludes 0, and otherwise 'unclear'.
    """
    _, units = _load_experiment_units(spark, source)
    replicates = resampling.bootstrap_replicates(units, _EXPERIMENT)
    return resampling.bootstrap_interval(replicates, _EXPERIMENT)


def bootstrap_histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Compute 20-bin histograms of each experiment's bootstrapped CTRs and their difference.

    They show whether the arms overlap and whether the difference crosses zero.
    """
    return jobs.bootstrap_experiments(
        spark, source, create_work_folder(spark, "bootstrap").path
    )


def aa_resample_pvalues(spark: SparkSession, source: Source) -> DataFrame:
    """Run 10,000 t-tests between random subsamples of the arms of each A/A experiment.

    The subsample size is 500 users, or half the smaller arm if that arm has 500 or fewer users.
    """
    comparisons = Comparisons.of(
        read_table(spark, source, "experiments").filter("kind = 'aa'")
    )
    user_metrics = experiments.with_ctr(comparisons.units(read_feed(spark, source)))
    return resampling.subsample_tests(
        user_metrics.selectExpr(*_ARM, "ctr AS value"), comparisons.groups
    )


def aa_false_positive_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of significant subsample tests per A/A experiment; about 5% is expected."""
    return resampling.compute_false_positive_rate(
        aa_resample_pvalues(spark, source), _EXPERIMENT
    )


def ab_segment_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Run Welch's t-test on user CTR within each gender, age and OS segment.

    Results are not corrected for multiple comparisons.
    """
    _, units = _load_experiment_units(spark, source, by=PROFILE)
    segment_keys = [*_EXPERIMENT, "dimension", "dimension_value"]
    segmented = unpivot_dimensions(units, [*_ARM, "user_id", *CTR_METRICS])
    user_metrics = sum_by(
        segmented, [*segment_keys, "arm", "user_id"], list(CTR_METRICS)
    ).filter("views > 0")
    results = significance.welch_test(
        user_metrics.selectExpr("*", "likes / views AS value"), segment_keys
    )
    return results.select(segment_keys + _SIZES + _MEANS + _WELCH)


def ab_cumulative_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Run Welch's t-test on cumulative linearized likes as of the end of each experiment day.

    This shows whether an effect is stable. Stopping on the first significant day (peeking) would
    inflate the false positive rate.
    """
    _, daily_units = _load_experiment_units(spark, source, by=("event_date",))
    cumulative_moments = moments.compute_cumulative_linearized_moments(
        daily_units, _EXPERIMENT
    )
    return significance.welch_from_moments(cumulative_moments).select(
        *_EXPERIMENT, "event_date", *_SIZES, "ctr_control", "ctr_test", *_WELCH
    )


def ctr_quartiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate daily quartiles of per-user views and CTR for each experiment group."""
    keys = ["event_date", "exp_group"]
    feed = read_feed(spark, source).filter("exp_group IS NOT NULL")
    user_counts = aggregate_metrics(feed, [*keys, "user_id"], CTR_METRICS).filter(
        "views > 0"
    )
    user_metrics = user_counts.selectExpr(
        *keys, "double(views) AS views", "likes / views AS ctr"
    )
    metric_values = unpivot_metrics(user_metrics, keys, ["views", "ctr"])
    return distributions.approx_describe(metric_values, [*keys, "metric"])


def _load_experiment_units(
    spark: SparkSession, source: Source, by: tuple[str, ...] = ()
) -> tuple[Comparisons, DataFrame]:
    comparisons = Comparisons.of(read_table(spark, source, "experiments"))
    return comparisons, comparisons.units(read_feed(spark, source), by)


def _run_user_level_tests(spark: SparkSession, source: Source) -> DataFrame:
    comparisons, units = _load_experiment_units(spark, source)
    metrics = ["likes", "views", "ctr"]
    results = significance.welch_test(
        unpivot_metrics(experiments.with_ctr(units), _ARM, metrics), _METRIC
    )
    return comparisons.for_all(results, _SIZES, metric=metrics)
