"""Jobs for validating user splits (A/A tests) and analysing A/B tests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.operators import distributions, experiments, resampling, significance
from metricloom.operators.experiments import ARMS, Comparisons
from metricloom.operators.series import unpivot_metrics
from metricloom.sources.folders import Folder
from metricloom.sources.readers import Source, read_feed, read_table
from metricloom.sources.results import write_results

_SAMPLE_SIZE_COLUMNS = ("n_control", "n_test")
_AB_METRICS = ("ctr", "smoothed_ctr", "bucket_ctr")


def check_split(
    spark: SparkSession,
    source: Source,
    target: str,
    first_day: date,
    last_day: date,
    control_group: int,
    test_group: int,
    sample_size: int = resampling.AA_SAMPLE_SIZE,
    replicates: int = resampling.AA_REPLICATES,
    seed: int = resampling.SEED,
) -> DataFrame:
    """Run A/A tests on subsamples of two untreated groups; about 5% should be significant.

    Writes ``users``, ``p_values``, the p-value ``histogram`` and a single-row ``summary``.
    Returns ``summary``.
    """
    comparison = Comparisons.of_pairs(
        spark, [(control_group, test_group)], first_day, last_day
    )
    folder = Folder(spark, target)
    values = _materialize_user_metrics(comparison, source, folder).selectExpr(
        *comparison.keys, "arm", "ctr AS value"
    )

    tests = resampling.subsample_tests(
        values, comparison.groups, replicates, sample_size, seed
    )
    tests = (folder / "p_values").write(tests)
    sizes = resampling.subsample_sizes(values, comparison.keys, sample_size)
    stats = sizes.join(
        resampling.compute_false_positive_rate(tests, comparison.keys),
        list(comparison.keys),
        "left",
    )
    summary = comparison.for_all(
        stats, [*_SAMPLE_SIZE_COLUMNS, "sample_size", "false_positive_pct"]
    ).selectExpr(
        *_SAMPLE_SIZE_COLUMNS,
        "sample_size",
        f"{replicates}L AS replicates",
        "false_positive_pct",
    )
    histogram = resampling.p_value_histogram(tests, comparison.keys)
    return write_results(folder, {"histogram": histogram, "summary": summary})[
        "summary"
    ]


def analyse_ab_test(
    spark: SparkSession,
    source: Source,
    target: str,
    first_day: date,
    last_day: date,
    control_group: int,
    test_group: int,
    replicates: int = resampling.BOOTSTRAP_REPLICATES,
    seed: int = resampling.SEED,
    exact_up_to: int = 0,
) -> DataFrame:
    """Compare two groups' CTR using seven methods, since no single method detects every effect.

    Runs Welch's t-test and the Mann-Whitney U test on raw, smoothed and bucketed CTR, and
    bootstraps pooled CTR. Mann-Whitney p-values are exact if an arm has at most ``exact_up_to``
    values and there are no ties.

    Writes ``users``, the three metrics' ``values``, ``summary`` and ``histograms``, the bootstrap
    ``replicates`` and ``bootstrap_histograms``, and ``report``. Returns ``report``.
    """
    comparison = Comparisons.of_pairs(
        spark, [(control_group, test_group)], first_day, last_day
    )
    folder = Folder(spark, target)
    arm_keys = [*comparison.keys, "arm"]
    users = _materialize_user_metrics(comparison, source, folder)
    smoothed = experiments.with_smoothed_ctr(users, comparison.groups)
    per_user = unpivot_metrics(smoothed, arm_keys, ["ctr", "smoothed_ctr"])
    per_bucket = unpivot_metrics(
        experiments.compute_bucketed_ctr(users, comparison.keys),
        arm_keys,
        ["bucket_ctr"],
    )
    intermediate_tables = {
        "values": per_user.unionByName(per_bucket),
        "replicates": resampling.bootstrap_replicates(
            users, comparison.keys, replicates, seed
        ),
    }
    values, replicates_df = write_results(folder, intermediate_tables).values()

    test_results = _significance_test_results(
        values, comparison, exact_up_to
    ).unionByName(
        _bootstrap_result(users, replicates_df, comparison), allowMissingColumns=True
    )
    excludes_zero = F.expr("coalesce(low > 0 OR high < 0, false)")
    report = test_results.withColumn(
        "significant", significance.is_significant() | excludes_zero
    )
    metric_groups = comparison.groups.split("metric", len(_AB_METRICS))
    tables = {
        "summary": distributions.describe(values, [*metric_groups.keys, "arm"]),
        "histograms": distributions.compute_histogram(
            values, metric_groups, "arm", ARMS
        ),
        "bootstrap_histograms": resampling.bootstrap_histograms(
            replicates_df, comparison.keys
        ),
        "report": report,
    }
    return write_results(folder, tables)["report"]


def analyse_linearized(
    spark: SparkSession,
    source: Source,
    target: str,
    first_day: date,
    last_day: date,
    pairs: Sequence[tuple[int, int]],
) -> DataFrame:
    """Run t-tests on linearized likes and raw CTR for each (control, test) pair of groups.

    Writes ``users``, ``histograms`` for both metrics and ``report``. Returns ``report``.
    """
    comparisons = Comparisons.of_pairs(spark, pairs, first_day, last_day)
    folder = Folder(spark, target)
    metric_names = ["ctr", "linearized_likes"]
    users = _materialize_user_metrics(comparisons, source, folder)
    linearized = experiments.with_linearized_likes(users, comparisons.groups)
    values = unpivot_metrics(linearized, [*comparisons.keys, "arm"], metric_names)

    metric_groups = comparisons.groups.split("metric", len(metric_names))
    tests = comparisons.for_all(
        significance.welch_test(values, metric_groups.keys),
        _SAMPLE_SIZE_COLUMNS,
        metric=metric_names,
    )
    tables = {
        "histograms": distributions.compute_histogram(
            values, metric_groups, "arm", ARMS
        ),
        "report": tests.selectExpr(
            *metric_groups.keys,
            *_SAMPLE_SIZE_COLUMNS,
            "difference",
            "t_stat",
            "df",
            "p_value",
        ),
    }
    return write_results(folder, tables)["report"]


def bootstrap_experiments(
    spark: SparkSession,
    source: Source,
    target: str,
    replicates: int = resampling.BOOTSTRAP_REPLICATES,
    bins: int = distributions.NUM_BINS,
    seed: int = resampling.SEED,
) -> DataFrame:
    """Bootstrap the pooled CTR of both arms of every experiment in the ``experiments`` table.

    Writes ``replicates``, where replicate 0 is the observed sample, and their ``histograms``.
    Returns ``histograms``.
    """
    comparisons = Comparisons.of(read_table(spark, source, "experiments"))
    folder = Folder(spark, target)
    users = comparisons.units(read_feed(spark, source))
    replicates_df = resampling.bootstrap_replicates(
        users, comparisons.keys, replicates, seed
    )
    saved_replicates = (folder / "replicates").write(replicates_df)
    histograms = resampling.bootstrap_histograms(
        saved_replicates, comparisons.keys, bins
    )
    return (folder / "histograms").write(histograms)


def rank_test_segments(
    spark: SparkSession,
    source: Source,
    target: str,
    by: str = "city_id",
    exact_up_to: int = significance.TINY_ARM,
) -> DataFrame:
    """Run Mann-Whitney U tests on raw and smoothed CTR for each experiment and segment.

    Segments are the values of the event column ``by``, and must have data in both arms. Each
    user's CTR is smoothed towards the CTR of their segment and arm. P-values are exact if an arm
    has at most ``exact_up_to`` values and there are no ties.

    Writes ``users`` and ``tests``. Returns ``tests``.
    """
    comparisons = Comparisons.of(read_table(spark, source, "experiments"))
    folder = Folder(spark, target)
    feed = read_feed(spark, source).dropna(subset=by)
    users = (folder / "users").write(
        experiments.with_ctr(comparisons.units(feed, [by]))
    )
    segments = comparisons.groups.split(by, users.select(by).distinct().count())
    smoothed = experiments.with_smoothed_ctr(users, segments)
    values = unpivot_metrics(smoothed, [*segments.keys, "arm"], ["ctr", "smoothed_ctr"])
    tests = significance.mann_whitney_test(
        values, [*segments.keys, "metric"], exact_up_to
    )
    return (folder / "tests").write(tests.filter("n_control > 0 AND n_test > 0"))


def _materialize_user_metrics(
    comparisons: Comparisons, source: Source, folder: Folder
) -> DataFrame:
    """Materialize per-user clicks and CTR so that downstream steps do not rescan the feed."""
    users = comparisons.units(read_feed(folder.spark, source))
    return (folder / "users").write(experiments.with_ctr(users))


def _significance_test_results(
    values: DataFrame, comparison: Comparisons, exact_up_to: int
) -> DataFrame:
    tests = significance.run_welch_and_mann_whitney(
        values, [*comparison.keys, "metric"], exact_up_to
    )
    per_method = comparison.for_all(
        tests, _SAMPLE_SIZE_COLUMNS, metric=_AB_METRICS
    ).selectExpr(
        "*",
        "stack(2, 'welch', welch_p, 'mann_whitney', mann_whitney_p) AS (method, p_value)",
    )
    return per_method.selectExpr(
        "metric", "method", *_SAMPLE_SIZE_COLUMNS, "difference", "p_value"
    )


def _bootstrap_result(
    users: DataFrame, replicates_df: DataFrame, comparison: Comparisons
) -> DataFrame:
    interval = resampling.bootstrap_interval(replicates_df, comparison.keys)
    stats = experiments.count_arm_users(users, comparison.keys).join(
        interval, list(comparison.keys), "left"
    )
    return comparison.for_all(stats, _SAMPLE_SIZE_COLUMNS).selectExpr(
        "'global_ctr' AS metric",
        "'bootstrap' AS method",
        *_SAMPLE_SIZE_COLUMNS,
        "difference",
        "low",
        "high",
    )
