"""Two-sample significance tests for any number of comparisons at once.

The input has the comparison ``keys``, an ``arm`` and a ``value``; null values are ignored.
Differences are always test minus control. Undefined statistics are returned as null.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.ratios import snap_to_zero
from metricloom.functions.tails import MIN_P_VALUE, normal_p_value, student_p_value
from metricloom.operators import moments
from metricloom.operators.distributions import exclusive_running_sum, value_bucket
from metricloom.operators.experiments import ARMS
from metricloom.operators.kernels.rank_splits import exact_p_values

SIGNIFICANCE_LEVEL = 0.05
POWER = 0.8
LIFT = 0.05
TIE_DECIMALS = 12
# Default and maximum arm size thresholds for the exact rank test; its table grows rapidly.
TINY_ARM, LARGEST_TINY_ARM = 8, 12


def is_significant(
    p_value_col: str = "p_value", alpha: float = SIGNIFICANCE_LEVEL
) -> Column:
    """Check whether the p-value is at most ``alpha``. A null p-value is not significant."""
    return F.coalesce(F.col(p_value_col) <= alpha, F.lit(False))


def welch_test(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each arm's size, mean and variance, and run Welch's unequal-variance t-test."""
    return welch_from_moments(moments.compute_value_moments(values, keys))


def welch_from_moments(arm_stats: DataFrame) -> DataFrame:
    """Add ``difference``, its ``standard_error``, ``t_stat``, ``df`` and ``p_value``."""
    mean_variances = (
        f"var_{arm} / if(n_{arm} > 1, n_{arm}, NULL) AS error_{arm}" for arm in ARMS
    )
    test_results = arm_stats.selectExpr("*", *mean_variances).selectExpr(
        *arm_stats.columns,
        "mean_test - mean_control AS difference",
        "sqrt(error_control + error_test) AS standard_error",
        "try_divide(difference, standard_error) AS t_stat",
        """try_divide(
               pow(error_control + error_test, 2),
               try_divide(pow(error_control, 2), n_control - 1)
                   + try_divide(pow(error_test, 2), n_test - 1)
           ) AS df""",
    )
    return test_results.withColumn(
        "p_value", student_p_value(F.col("t_stat"), F.col("df"))
    )


def with_power_analysis(
    test_results: DataFrame, power: float = POWER, lift: float = LIFT
) -> DataFrame:
    """Add a t-test power analysis, so that "not significant" is not misread as "no effect".

    ``detectable`` is the minimum detectable effect at the given ``power``. ``users_needed`` is
    the sample size per arm required to detect a relative ``lift`` at that power.
    """
    normal = NormalDist()
    z_sum = normal.inv_cdf(1 - SIGNIFICANCE_LEVEL / 2) + normal.inv_cdf(power)
    required_size = f"try_divide({z_sum**2}D * (var_control + var_test), pow({lift}D * mean_control, 2))"
    return test_results.selectExpr(
        "*",
        f"{z_sum}D * standard_error AS detectable",
        "try_divide(detectable, mean_control) AS detectable_share",
        f"if(standard_error IS NULL, NULL, ceil({required_size})) AS users_needed",
    )


def mann_whitney_test(
    values: DataFrame, keys: Sequence[str], max_exact_size: int = 0
) -> DataFrame:
    """Run the Mann-Whitney U test (normal approximation with tie and continuity corrections).

    ``u_stat`` counts the pairs where the test value is larger, with ties counting as half. It is
    aggregated within value buckets and then across them, which avoids both a cross join and a
    global ranking.

    If ``max_exact_size`` is set, ``method`` is 'exact' when there are no ties and the smaller arm
    has at most that many values, regardless of the other arm's size. Otherwise it is 'normal'.
    """
    if not 0 <= max_exact_size <= LARGEST_TINY_ARM:
        raise ValueError(
            f"rank tests can be exact for arms of up to {LARGEST_TINY_ARM} values"
        )
    rounded_value = F.expr(
        f"rint(value * 1e{TIE_DECIMALS}) / 1e{TIE_DECIMALS} AS value"
    )
    value_counts = (
        values.groupBy(*keys, rounded_value)
        .agg(
            *(
                F.expr(f"count(if(arm = '{arm}', value, NULL)) AS n_{arm}")
                for arm in ARMS
            )
        )
        .withColumn("band", value_bucket())
        .selectExpr(
            "*",
            "0.5D * n_control * n_test AS u_stat",
            "pow(n_control + n_test, 3) - (n_control + n_test) AS ties",
        )
    )
    totals = _merge_u_statistics(
        _merge_u_statistics(value_counts, [*keys, "band"], "value"), keys, "band"
    )
    with_sizes = totals.selectExpr(
        "*", "double(n_control + n_test) AS n", "double(n_control) * n_test AS pairs"
    )
    test_results = with_sizes.selectExpr(
        *keys,
        "n_control",
        "n_test",
        "ties",
        "if(pairs > 0, u_stat, NULL) AS u_stat",
        """try_divide(
               abs(u_stat - pairs / 2) - 0.5,
               sqrt(pairs / 12 * try_divide(pow(n, 3) - n - ties, n * (n - 1)))
           ) AS z""",
    ).withColumn("p_value", normal_p_value(F.col("z")))
    return (
        _with_exact_p_values(test_results, max_exact_size)
        if max_exact_size
        else test_results
    ).drop("ties")


def run_welch_and_mann_whitney(
    values: DataFrame, keys: Sequence[str], max_exact_size: int = 0
) -> DataFrame:
    """Compare means with Welch's t-test and distributions with the Mann-Whitney U test."""
    welch = welch_test(values, keys).selectExpr(
        *keys, "n_control", "n_test", "difference", "t_stat", "p_value AS welch_p"
    )
    mann_whitney = mann_whitney_test(values, keys, max_exact_size)
    return welch.join(
        mann_whitney.selectExpr(*keys, "u_stat", "p_value AS mann_whitney_p"),
        list(keys),
    )


def sample_ratio_mismatch_test(sizes: DataFrame) -> DataFrame:
    """Add a chi-square test of ``n_control`` and ``n_test`` against an expected 50/50 split."""
    chi_square = F.expr("try_divide(pow(n_test - n_control, 2), n_test + n_control)")
    test_results = sizes.withColumn("chi_square", chi_square)
    return test_results.withColumn("p_value", normal_p_value(F.sqrt("chi_square")))


def _with_exact_p_values(test_results: DataFrame, max_exact_size: int) -> DataFrame:
    is_exact = F.expr(
        f"least(n_control, n_test) BETWEEN 1 AND {max_exact_size} AND ties = 0"
    )
    u_stat = F.when(is_exact, F.col("u_stat"))
    exact_p_value = F.arrow_udf(exact_p_values, "double")("n_control", "n_test", u_stat)
    return test_results.withColumns(
        {
            "p_value": F.coalesce(snap_to_zero(exact_p_value, MIN_P_VALUE), "p_value"),
            "method": F.when(is_exact, "exact").otherwise("normal"),
        }
    )


def _merge_u_statistics(
    partial_stats: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Merge partial U statistics, adding pairs of test values and lower groups' control values."""
    with_lower_counts = partial_stats.withColumn(
        "beaten", exclusive_running_sum("n_control", keys, order)
    )
    return with_lower_counts.groupBy(*keys).agg(
        F.expr("sum(n_control) AS n_control"),
        F.expr("sum(n_test) AS n_test"),
        F.expr("sum(u_stat + double(n_test) * beaten) AS u_stat"),
        F.expr("sum(ties) AS ties"),
    )
