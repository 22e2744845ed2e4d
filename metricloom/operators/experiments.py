"""Assign feed events to experiment arms and compute per-user metrics for significance testing.

A *units* DataFrame has one row per comparison, arm and user, with that user's ``likes`` and
``views`` in the arm.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.arrays import explode_options
from metricloom.functions.hashing import hash_bucket
from metricloom.functions.ratios import snap_to_zero
from metricloom.operators.layout import Groups, fill_missing_rows
from metricloom.operators.metrics import LIKES, ROWS, VIEWS, Metric, aggregate_metrics
from metricloom.operators.periods import Periods
from metricloom.operators.series import unpivot_metrics

ARMS = ("control", "test")
CTR_METRICS = {"likes": LIKES, "views": VIEWS}
SMOOTHING_STRENGTH = 5
NUM_BUCKETS = 50
LEAD_IN_DAYS = 14

# Sums of per-user CTRs and their squares, with each CTR scaled by _CTR_SCALE to an integer. The
# sums are exact, so a user's contribution can be subtracted later without rounding error.
CTR_SUM_TYPES = {
    "viewers": "bigint",
    "ctr_sum": "decimal(38,0)",
    "ctr_squares": "decimal(38,0)",
}
_CTR_SCALE = 10**11


@dataclass(frozen=True)
class Comparisons:
    """Pairs of control and test groups to compare, each over its own date range."""

    table: DataFrame
    groups: Groups
    arms: Periods

    @classmethod
    def of(
        cls, table: DataFrame, keys: Sequence[str] = ("experiment_id",)
    ) -> "Comparisons":
        """Build from ``control_group``, ``test_group``, ``start_date`` and ``end_date`` columns."""
        pairs = table.selectExpr(
            *keys,
            "start_date AS first_day",
            "end_date AS last_day",
            *(f"{arm}_group AS {arm}" for arm in ARMS),
        )
        long_df = unpivot_metrics(
            pairs, [*keys, "first_day", "last_day"], ARMS, value="exp_group"
        )
        arms = Periods.of(long_df.withColumnRenamed("metric", "arm"))
        return cls(
            table.select(*keys), Groups(tuple(keys), arms.count // len(ARMS)), arms
        )

    @classmethod
    def of_pairs(
        cls,
        spark: SparkSession,
        pairs: Sequence[tuple[int, int]],
        start_date: date,
        end_date: date,
    ) -> "Comparisons":
        """Build from (control, test) pairs of ``exp_group`` values that share one date range."""
        rows = (
            (control, test, start_date, end_date)
            for control, test in dict.fromkeys(pairs)
        )
        schema = "control_group int, test_group int, start_date date, end_date date"
        table = spark.range(1, numPartitions=1).select(explode_options(rows, schema))
        return cls.of(table, ("control_group", "test_group"))

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that identify a comparison."""
        return self.groups.keys

    def assign(self, feed: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Join each feed event to every arm that matches its ``exp_group`` and date."""
        columns = dict.fromkeys(
            ["exp_group", "event_date", "user_id", "action", *extra_cols]
        )
        return self.arms.join_on(self.arms.cover(feed).select(*columns), "exp_group")

    def units(self, feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Aggregate events into units for all comparisons, optionally grouped by extra columns."""
        return aggregate_metrics(
            self.assign(feed, by), [*self.keys, "arm", "user_id", *by], CTR_METRICS
        )

    def units_with_lead_in(
        self, feed: DataFrame, num_days: int = LEAD_IN_DAYS
    ) -> DataFrame:
        """Return units with ``earlier_likes`` and ``earlier_views`` from the lead-in period.

        Lead-in events count regardless of the user's group at the time, if any. To scan the feed
        only once, each event gets two join keys: its group for the arms and its date for the
        lead-in periods.
        """
        group_key = "2L * exp_group"
        date_key = "2L * unix_date(event_date) + 1"
        lead_in_dates = (
            f"explode(sequence(first_day - {num_days}, first_day - 1)) AS event_date"
        )
        lead_ins = (
            self.arms.rows.filter(f"arm = '{ARMS[0]}'")
            .selectExpr(*self.keys, lead_in_dates)
            .selectExpr(*self.keys, "'earlier'", "event_date", "event_date", date_key)
        )
        arms = self.arms.rows.selectExpr(
            *self.keys, "arm", "first_day", "last_day", group_key
        )
        periods = Periods.of(arms.union(lead_ins).toDF(*arms.columns[:-1], "slot"))
        events = periods.cover(feed).selectExpr(
            "event_date",
            "user_id",
            "action",
            f"explode(array({group_key}, {date_key})) AS slot",
        )
        metrics = {
            f"{period}_{name}": Metric(f"arm = '{period}' AND {metric.where}")
            for period in (*ARMS, "earlier")
            for name, metric in {"events": ROWS, **CTR_METRICS}.items()
        }
        users = aggregate_metrics(
            periods.join_on(events, "slot"), [*self.keys, "user_id"], metrics
        )
        stack_args = ", ".join(
            f"'{arm}', {arm}_events, {arm}_likes, {arm}_views" for arm in ARMS
        )
        units = users.selectExpr(
            "*", f"stack({len(ARMS)}, {stack_args}) AS (arm, events, likes, views)"
        )
        lead_in_cols = (f"earlier_{name}" for name in CTR_METRICS)
        return units.filter("events > 0").select(
            *self.keys, "arm", "user_id", *CTR_METRICS, *lead_in_cols
        )

    def for_all(
        self, result: DataFrame, count_cols: Sequence[str], **key_values: Sequence[str]
    ) -> DataFrame:
        """Add missing rows so that every comparison appears, including those without users.

        ``key_values`` lists the values of extra key columns. ``count_cols`` are 0 in added rows.
        """
        expected = self.table
        for column, values in key_values.items():
            expected = expected.withColumn(column, F.explode(F.lit(list(values))))
        return fill_missing_rows(result, expected, count_cols)


def with_ctr(units: DataFrame) -> DataFrame:
    """Add ``ctr`` (likes per view), which is null when there are no views."""
    return units.withColumn("ctr", F.try_divide("likes", "views"))


def compute_pooled_ctr(units: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute totals, pooled CTR, and the mean and standard deviation of user CTR for each key."""
    return units.groupBy(*keys).agg(
        F.expr("count(*) AS users"),
        F.expr("sum(likes) AS likes"),
        F.expr("sum(views) AS views"),
        F.expr("try_divide(sum(likes), sum(views)) AS global_ctr"),
        F.expr("avg(try_divide(likes, views)) AS mean_ctr"),
        F.expr("stddev_samp(try_divide(likes, views)) AS sd_ctr"),
        F.expr("try_divide(max(views), sum(views)) AS top_user_share"),
    )


def arm_shares(units: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each unit's contribution to the arm totals used by ``with_arm_statistics``."""
    scaled_ctr = (
        f"CAST(coalesce(try_divide(likes, views), 0) * {_CTR_SCALE} AS decimal(38,0))"
    )
    counts = ("1L AS users", "likes", "views", "bigint(views > 0) AS viewers")
    return units.selectExpr(
        *keys, *counts, f"{scaled_ctr} AS ctr_sum", "ctr_sum * ctr_sum AS ctr_squares"
    )


def with_arm_statistics(totals: DataFrame) -> DataFrame:
    """Add pooled CTR and the mean and standard deviation of user CTR to summed ``arm_shares``."""
    integer_mean = "(ctr_sum div greatest(viewers, 1))"
    sum_of_squares = f"double(ctr_squares - {integer_mean} * (ctr_sum + ctr_sum % greatest(viewers, 1)))"
    return totals.selectExpr(
        "*",
        "try_divide(likes, views) AS global_ctr",
        f"try_divide(double(ctr_sum), viewers) / {_CTR_SCALE} AS mean_ctr",
        f"if(viewers > 1, sqrt({sum_of_squares} / (viewers - 1)) / {_CTR_SCALE}, NULL) AS sd_ctr",
    )


def with_smoothed_ctr(
    units: DataFrame, groups: Groups, strength: float = SMOOTHING_STRENGTH
) -> DataFrame:
    """Add ``smoothed_ctr``: user CTR shrunk toward ``arm_ctr`` by ``strength`` pseudo-views."""
    arms = groups.split("arm", len(ARMS))
    arm_ctrs = compute_pooled_ctr(units, arms.keys).selectExpr(
        *arms.keys, "global_ctr AS arm_ctr"
    )
    smoothed = F.try_divide(
        F.col("likes") + strength * F.col("arm_ctr"), F.col("views") + strength
    )
    return arms.attach(units, arm_ctrs).withColumn("smoothed_ctr", smoothed)


def with_linearized_likes(units: DataFrame, groups: Groups) -> DataFrame:
    """Add ``linearized_likes``: a user's likes minus those expected at the ``control_ctr``.

    Unlike CTR, this metric is additive across users, so a t-test on it tests the pooled CTR.
    """
    totals = units.groupBy(*groups.keys).agg(
        F.expr("double(sum(likes) FILTER (WHERE arm = 'control')) AS control_likes"),
        F.expr("double(sum(views) FILTER (WHERE arm = 'control')) AS control_views"),
    )
    # Divide last so that equal values give identical doubles and a constant arm has zero variance.
    excess_likes = F.expr(
        "try_divide(likes * control_views - views * control_likes, control_views)"
    )
    return groups.attach(units, totals).select(
        *units.columns,
        F.try_divide("control_likes", "control_views").alias("control_ctr"),
        snap_to_zero(excess_likes).alias("linearized_likes"),
    )


def apply_cuped(values: DataFrame, groups: Groups) -> DataFrame:
    """Apply CUPED variance reduction to ``value``, using ``earlier`` as the covariate.

    The treatment cannot affect pre-experiment data, so the expected difference between arms is
    unchanged while its variance falls by the fraction ``explained`` (Deng et al. 2013).
    """
    regression_stats = values.groupBy(*groups.keys).agg(
        F.expr("avg(earlier) AS earlier_mean"),
        F.expr(
            "if(min(earlier) < max(earlier), regr_slope(value, earlier), 0) AS slope"
        ),
        F.expr(
            "if(min(earlier) < max(earlier) AND min(value) < max(value),"
            " regr_r2(value, earlier), 0) AS explained"
        ),
    )
    adjusted = F.expr("value - slope * (earlier - earlier_mean)")
    return (
        groups.attach(values, regression_stats)
        .withColumn("value", adjusted)
        .drop("earlier_mean")
    )


def compute_bucketed_ctr(
    units: DataFrame, keys: Sequence[str], num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Compute pooled CTR per arm and hash bucket, which is near normal even if user CTR is not."""
    bucketed = units.withColumn("bucket", hash_bucket(F.col("user_id"), num_buckets))
    bucket_keys = [*keys, "arm", "bucket"]
    return compute_pooled_ctr(bucketed, bucket_keys).selectExpr(
        *bucket_keys, "users", "likes", "views", "global_ctr AS bucket_ctr"
    )


def count_arm_users(units: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the users in each arm and the users who appear in both."""
    users = units.groupBy(*keys, "user_id").agg(
        *(F.expr(f"bool_or(arm = '{arm}') AS in_{arm}") for arm in ARMS)
    )
    return users.groupBy(*keys).agg(
        *(F.expr(f"count_if(in_{arm}) AS n_{arm}") for arm in ARMS),
        F.expr("count_if(in_control AND in_test) AS n_both"),
    )
