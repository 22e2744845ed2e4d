"""Compute the sample size, mean and variance of a metric per arm as inputs to a t-test.

A moments DataFrame has one row per comparison with ``n_<arm>``, ``mean_<arm>`` and ``var_<arm>``.
Moments are derived from sums, so an arm's users never need to be shuffled to a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.operators.experiments import ARMS

# The increment that one user-day contributes to each sum over the users' running totals.
_SUM_DELTAS = {
    "n": "int(is_first)",
    "likes": "likes",
    "views": "views",
    "likes_squared": "likes * (2 * total_likes - likes)",
    "views_squared": "views * (2 * total_views - views)",
    "product": "total_likes * total_views - (total_likes - likes) * (total_views - views)",
}


def compute_value_moments(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean and variance of ``value`` per ``arm``, ignoring nulls."""
    agg_exprs = []
    for arm in ARMS:
        arm_value = f"if(arm = '{arm}', value, NULL)"
        agg_exprs += [
            f"count({arm_value}) AS n_{arm}",
            f"avg({arm_value}) AS mean_{arm}",
            # Merging partial variances of constant values can introduce floating-point error.
            f"if(min({arm_value}) = max({arm_value}), 0, var_samp({arm_value})) AS var_{arm}",
        ]
    return values.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def compute_pooled_ctr_moments(
    user_metrics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute moments using pooled CTR as the mean and the delta method for per-user variance.

    The independent sampling units are users, not views (Deng et al. 2018, arXiv:1803.06336).
    """
    arm_stats = user_metrics.groupBy(*keys, "arm").agg(
        F.expr("count(*) AS n"),
        F.expr("try_divide(sum(likes), sum(views)) AS mean"),
        F.expr("avg(views) AS mean_views"),
        F.expr("var_samp(likes) AS likes_var"),
        F.expr("var_samp(views) AS views_var"),
        F.expr("covar_samp(likes, views) AS covariance"),
    )
    variance = (
        f"try_divide({_linearized_variance_sql('mean')}, pow(mean_views, 2)) AS var"
    )
    return pivot_arms(arm_stats.selectExpr(*keys, "arm", "n", "mean", variance), keys)


def compute_cumulative_linearized_moments(
    user_days: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each arm's ``ctr`` and moments of linearized likes as of every ``event_date``.

    Both are derived from six sums over the users' running totals. Each user-day contributes only
    its delta to each sum, which avoids forward-filling users across their inactive days.
    """
    totals = _compute_cumulative_sums(user_days, keys).selectExpr(
        "*",
        "try_divide(control_likes, control_views) AS control_ctr",
        "n * (n - 1D) AS pairs",
        "try_divide(n * likes_squared - likes * likes, pairs) AS likes_var",
        "try_divide(n * views_squared - views * views, pairs) AS views_var",
        "try_divide(n * product - likes * views, pairs) AS covariance",
    )
    arm_stats = totals.selectExpr(
        *keys,
        "event_date",
        "arm",
        "n",
        "try_divide(double(likes), views) AS ctr",
        "try_divide(likes * control_views - views * control_likes, n * control_views) AS mean",
        f"{_linearized_variance_sql('control_ctr')} AS var",
    )
    return pivot_arms(arm_stats, [*keys, "event_date"])


def pivot_arms(arm_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot on ``arm`` to one row per key, naming each value column ``<name>_<arm>``."""
    stat_cols = [name for name in arm_stats.columns if name not in (*keys, "arm")]
    agg_exprs = (
        f"max(if(arm = '{arm}', {c}, NULL)) AS {c}_{arm}"
        for c in stat_cols
        for arm in ARMS
    )
    return arm_stats.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def _linearized_variance_sql(ctr_col: str) -> str:
    """Build the SQL expression for the variance of ``likes - ctr * views``.

    Results within floating-point cancellation error are set to zero.
    """
    variance_sum = f"(likes_var + pow({ctr_col}, 2) * views_var)"
    variance = f"({variance_sum} - 2 * {ctr_col} * covariance)"
    return f"if({variance} <= 1e-14 * {variance_sum}, 0, {variance})"


def _compute_cumulative_sums(user_days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute cumulative per-arm sums and control totals for each day with data in either arm."""
    # Cast to decimal because squaring a heavy user's counts can overflow a 64-bit integer.
    decimal_counts = user_days.withColumns(
        {c: F.col(c).cast("decimal(18)") for c in ("likes", "views")}
    )
    user_window = Window.partitionBy(*keys, "arm", "user_id").orderBy("event_date")
    running_totals = decimal_counts.withColumns(
        {
            "is_first": F.row_number().over(user_window) == 1,
            "total_likes": F.sum("likes").over(user_window),
            "total_views": F.sum("views").over(user_window),
        }
    )
    daily_deltas = running_totals.groupBy(
        *keys, "event_date", F.col("arm").alias("changed_arm")
    ).agg(*(F.expr(f"sum({delta}) AS {name}") for name, delta in _SUM_DELTAS.items()))
    window_sql = f"OVER (PARTITION BY {', '.join([*keys, 'arm'])} ORDER BY event_date)"
    return daily_deltas.withColumn("arm", F.explode(F.lit(list(ARMS)))).selectExpr(
        *keys,
        "event_date",
        "arm",
        *(
            f"sum(if(changed_arm = arm, {name}, 0)) {window_sql} AS {name}"
            for name in _SUM_DELTAS
        ),
        f"double(sum(if(changed_arm = 'control', likes, 0)) {window_sql}) AS control_likes",
        f"double(sum(if(changed_arm = 'control', views, 0)) {window_sql}) AS control_views",
    )
