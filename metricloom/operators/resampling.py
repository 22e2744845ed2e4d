"""Poisson bootstrap and A/A subsampling.

Users with identical outcomes are interchangeable, so both methods sample from the distinct
outcomes instead of duplicating every user per replicate. Random seeds are derived from row
content, so results are deterministic regardless of partitioning, row order and task retries.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.operators.distributions import NUM_BINS, rank_distinct_values
from metricloom.operators.experiments import ARMS
from metricloom.operators.kernels import draws
from metricloom.operators.layout import Groups, repartition_by_keys
from metricloom.operators.metrics import sum_by
from metricloom.operators.moments import pivot_arms
from metricloom.operators.series import unpivot_metrics
from metricloom.operators.significance import is_significant, welch_from_moments

SEED = 42
BOOTSTRAP_REPLICATES = 2_000
AA_REPLICATES = 10_000
AA_SAMPLE_SIZE = 500

# Maximum number of tasks per arm. Each task returns one row per replicate for that arm.
BOOTSTRAP_LANES = 16
# Number of distinct values and replicates that an A/A task processes per batch.
PAGE_VALUES = 100_000
BLOCK_REPLICATES = 500


def bootstrap_replicates(
    user_metrics: DataFrame,
    keys: Sequence[str],
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute likes, views and CTR per arm and replicate with independent Poisson(1) user weights.

    Replicate 0 is the observed sample. The sum of k user weights is Poisson(k), so a single
    draw covers all users with the same likes and views.
    """
    arm_keys = [*keys, "arm"]
    outcome_keys = [*arm_keys, "likes", "views"]
    outcomes = user_metrics.groupBy(*outcome_keys).agg(F.count("*").alias("users"))
    seeded = outcomes.withColumn("seed", _derive_seed(seed, outcome_keys))
    salted = seeded.withColumn("lane", F.pmod("seed", F.lit(BOOTSTRAP_LANES)))
    partial_sums = repartition_by_keys(salted, [*arm_keys, "lane"]).mapInArrow(
        partial(draws.poisson_sums, keys=arm_keys, replicates=replicates),
        _build_output_schema(
            seeded,
            arm_keys,
            "replicate int, weighted_likes bigint, weighted_views bigint",
        ),
    )
    sums = sum_by(
        partial_sums, [*arm_keys, "replicate"], ["weighted_likes", "weighted_views"]
    )
    return sums.withColumn("ctr", F.try_divide("weighted_likes", "weighted_views"))


def bootstrap_interval(
    replicates: DataFrame, keys: Sequence[str], level: float = 0.95
) -> DataFrame:
    """Compute the observed pooled CTR difference, its bootstrap confidence interval and a verdict.

    Comparisons are excluded unless both arms have views.
    """
    valid_filter = "FILTER (WHERE replicate > 0 AND test - control IS NOT NULL)"
    tail_prob = (1 - level) / 2
    summary = (
        _pair_replicates(replicates, keys)
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"max({arm}) FILTER (WHERE replicate = 0) AS ctr_{arm}")
                for arm in ARMS
            ),
            F.expr(
                f"percentile(test - control, array({tail_prob}D, {1 - tail_prob}D)) {valid_filter} AS ends"
            ),
            F.expr(f"avg(int(test > control)) {valid_filter} AS share_positive"),
            F.expr(
                f"min(test) {valid_filter} <= max(control) {valid_filter}"
                f" AND min(control) {valid_filter} <= max(test) {valid_filter} AS arms_overlap"
            ),
        )
    )
    return summary.filter(
        "ctr_control IS NOT NULL AND ctr_test IS NOT NULL"
    ).selectExpr(
        *keys,
        "ctr_control",
        "ctr_test",
        "ctr_test - ctr_control AS difference",
        "ends[0] AS low",
        "ends[1] AS high",
        "share_positive",
        "CASE WHEN ends[0] > 0 THEN 'better' WHEN ends[1] < 0 THEN 'worse' ELSE 'unclear' END"
        " AS verdict",
        "arms_overlap",
    )


def bootstrap_histograms(
    replicates: DataFrame, keys: Sequence[str], bins: int = NUM_BINS
) -> DataFrame:
    """Build histograms of each arm's pooled CTR and their 'difference' across replicates.

    Each ``series`` uses equal-width bins from its minimum to its maximum; a constant series falls
    in bin 0. Null replicates and comparisons where either arm has no views are excluded.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, not {bins}")
    paired = _pair_replicates(replicates, keys).selectExpr(
        "*", "test - control AS difference"
    )
    unpivoted = unpivot_metrics(
        paired, [*keys, "replicate", "difference"], [*ARMS, "difference"]
    )
    # The size of each collected list is bounded by the requested number of replicates.
    series = unpivoted.groupBy(*keys, F.col("metric").alias("series")).agg(
        F.expr(
            "max(value) FILTER (WHERE replicate = 0 AND difference IS NOT NULL) AS observed"
        ),
        F.expr("collect_list(value) FILTER (WHERE replicate > 0) AS drawn"),
    )
    with_bounds = series.filter("observed IS NOT NULL").selectExpr(
        "*", "array_min(drawn) AS lowest", "array_max(drawn) AS highest"
    )
    bin_edge_sql = f"lowest + (highest - lowest) * ({{}}) / {bins}".format
    binned = with_bounds.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin"
    ).selectExpr(
        "*",
        f"bin = if(lowest = highest, 0, {bins - 1}) AS is_closed",
        f"{bin_edge_sql('bin')} AS bin_low",
        f"if(is_closed, highest, {bin_edge_sql('bin + 1')}) AS bin_high",
    )
    values_in_bin = (
        "filter(drawn, value -> value >= bin_low AND (value < bin_high OR is_closed))"
    )
    output_cols = ("series", "bin", "observed", "bin_low", "bin_high")
    return binned.selectExpr(
        *keys, *output_cols, f"bigint(size({values_in_bin})) AS replicates"
    )


def subsample_sizes(
    values: DataFrame, keys: Sequence[str], sample_size: int = AA_SAMPLE_SIZE
) -> DataFrame:
    """Compute each arm's size and the subsample size for each comparison.

    Falls back to half the smaller arm if that arm has no more than ``sample_size`` values.
    """
    sizes = values.groupBy(*keys).agg(
        *(F.expr(f"count(if(arm = '{arm}', value, NULL)) AS n_{arm}") for arm in ARMS)
    )
    min_size = F.least("n_control", "n_test")
    subsample_size = F.when(min_size > sample_size, sample_size).otherwise(
        F.floor(min_size / 2)
    )
    return sizes.withColumn("sample_size", subsample_size)


def subsample_tests(
    values: DataFrame,
    groups: Groups,
    replicates: int = AA_REPLICATES,
    sample_size: int = AA_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Run Welch's t-test per replicate on new subsamples of both arms, drawn without replacement.

    Each replicate samples indices into an arm's sorted values, which requires only the arm's size.
    Distinct values are split into pages; each page looks up the indices in its range, and Spark
    aggregates the partial sums. Comparisons with a sample size below two are excluded.
    """
    replicate_keys = [*groups.keys, "replicate"]
    page_sums = _subsample_sums(values, groups, replicates, sample_size, seed)
    samples = page_sums.groupBy(
        *replicate_keys, "arm", F.col("sample_size").alias("n")
    ).agg(
        F.expr("sum(total) AS total"),
        F.expr("sum(squares) AS squares"),
        F.expr("min(low) = max(high) AS is_flat"),
    )
    arm_stats = samples.selectExpr(
        *replicate_keys,
        "arm",
        "n",
        "total / n AS mean",
        "if(is_flat, 0, greatest(squares - total * total / n, 0) / (n - 1)) AS var",
    )
    return welch_from_moments(pivot_arms(arm_stats, replicate_keys)).selectExpr(
        *replicate_keys,
        "n_test AS sample_size",
        "mean_control",
        "mean_test",
        "t_stat",
        "p_value",
    )


def compute_false_positive_rate(
    test_results: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the percentage of significant A/A tests. A valid split should give about 5%."""
    rate = F.count_if(is_significant()) * 100 / F.count("*")
    return test_results.groupBy(*keys).agg(rate.alias("false_positive_pct"))


def p_value_histogram(
    test_results: DataFrame, keys: Sequence[str], bins: int = NUM_BINS
) -> DataFrame:
    """Count p-values in equal-width bins over [0, 1]. They should be uniform for a valid split."""
    bin_index = (
        F.least(F.width_bucket("p_value", F.lit(0.0), F.lit(1.0), bins), F.lit(bins))
        - 1
    )
    binned = test_results.withColumn("bin", F.when(F.isnotnull("p_value"), bin_index))
    counts_sql = ", ".join(f"count_if(bin = {i})" for i in range(bins))
    return (
        binned.groupBy(*keys)
        .agg(F.expr(f"array({counts_sql}) AS counts"))
        .selectExpr(*keys, "posexplode(counts) AS (bin, frequency)")
        .selectExpr(*keys, "bin", f"bin / {bins} AS bin_start", "frequency")
    )


def _pair_replicates(replicates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot to one row per key and replicate, with a CTR column for each arm."""
    return replicates.groupBy(*keys, "replicate").agg(
        *(F.expr(f"max(if(arm = '{arm}', ctr, NULL)) AS {arm}") for arm in ARMS)
    )


def _subsample_sums(
    values: DataFrame, groups: Groups, replicates: int, sample_size: int, seed: int
) -> DataFrame:
    """Compute the partial sums, min and max of the sampled values per arm, replicate and page."""
    arm_keys = [*groups.keys, "arm"]
    pages = (
        rank_distinct_values(values, arm_keys)
        .groupBy(*arm_keys, "n", F.expr(f"place div {PAGE_VALUES} AS page"))
        .agg(
            F.expr("sort_array(collect_list(struct(below, copies, value))) AS entries")
        )
    )
    sizes = subsample_sizes(values, groups.keys, sample_size).select(
        *groups.keys, "sample_size"
    )
    blocks = (
        groups.attach(pages, sizes.filter("sample_size >= 2"))
        .selectExpr(
            "*", f"explode(sequence(1, {replicates}, {BLOCK_REPLICATES})) AS first"
        )
        .selectExpr("*", f"least(first + {BLOCK_REPLICATES - 1}, {replicates}) AS last")
        .withColumn("seed", _derive_seed(seed, [*arm_keys, "first"]))
    )
    output_keys = [*arm_keys, "sample_size"]
    extra_ddl = "replicate int, total double, squares double, low double, high double"
    return repartition_by_keys(blocks, ["seed", "page"]).mapInArrow(
        partial(draws.subsample_sums, keys=output_keys),
        _build_output_schema(blocks, output_keys, extra_ddl),
    )


def _derive_seed(seed: int, columns: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), *columns)


def _build_output_schema(df: DataFrame, kept: Sequence[str], extra_ddl: str) -> str:
    dtypes = dict(df.dtypes)
    return ", ".join([*(f"{name} {dtypes[name]}" for name in kept), extra_ddl])
