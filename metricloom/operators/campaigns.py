"""Join feed events to marketing campaign periods and measure campaign performance."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.clock import utc_day
from metricloom.operators.filters import filter_date_range
from metricloom.operators.impact import fit_counterfactual, with_effect
from metricloom.operators.layout import repartition_by_keys
from metricloom.operators.metrics import (
    ENGAGEMENT,
    LIKERS,
    LIKES,
    VIEWS,
    Metric,
    Metrics,
    aggregate_metrics,
)
from metricloom.operators.periods import Periods
from metricloom.operators.series import (
    fill_missing_days,
    pack_series,
    unpivot_metrics,
    with_outlier_flag,
)

MIN_TRAINING_DAYS = 14

# Campaign period columns carried by every row joined to that period.
PERIOD_COLUMNS = ("campaign_id", "first_day", "start_date", "last_day")


def build_study_periods(
    campaigns: DataFrame, min_training_days: int = MIN_TRAINING_DAYS
) -> Periods:
    """Build periods spanning training and campaign days, for campaigns with enough of both."""
    valid_campaigns = campaigns.filter(
        f"datediff(start_date, pre_start) >= {min_training_days} AND start_date <= end_date"
    )
    return Periods.of(
        valid_campaigns.selectExpr(
            "campaign_id", "pre_start", "start_date", "end_date"
        ).toDF(*PERIOD_COLUMNS)
    )


def build_placebo_campaigns(campaigns: DataFrame) -> DataFrame:
    """Shift each campaign back to the end of its training period, where no effect is expected."""
    duration = F.datediff("end_date", "start_date") + 1
    return campaigns.withColumns(
        {
            "start_date": F.date_sub("start_date", duration),
            "end_date": F.date_sub("start_date", 1),
        }
    )


def aggregate_campaign_days(
    feed: DataFrame, periods: Periods, keys: Sequence[str], metrics: Metrics
) -> DataFrame:
    """Compute gap-filled daily metrics per period, for each key with an event in that period.

    Events are aggregated by day before the join, so overlapping campaigns add little cost.
    """
    daily = aggregate_metrics(periods.cover(feed), [*keys, "event_date"], metrics)
    return fill_missing_days(
        periods.join(daily),
        [*PERIOD_COLUMNS, *keys],
        F.col("first_day"),
        F.col("last_day"),
    )


def build_campaign_series(
    feed: DataFrame, campaigns: DataFrame, keys: Sequence[str], metrics: Metrics
) -> DataFrame:
    """Build one packed series per campaign and key with an event in the training period.

    The first ``training_days`` elements of each array precede the campaign. Of its
    ``running_days``, only those with events are included, so a far-future end date adds no cost.
    """
    periods = build_study_periods(campaigns)
    series_keys = [*PERIOD_COLUMNS, *keys]
    daily = periods.join(
        aggregate_metrics(periods.cover(feed), [*keys, "event_date"], metrics)
    )
    has_training_data = F.min("event_date").over(
        Window.partitionBy(*series_keys)
    ) < F.col("start_date")
    eligible = (
        repartition_by_keys(daily, series_keys)
        .withColumn("is_trained", has_training_data)
        .filter("is_trained")
    )
    training_end = F.date_sub("start_date", 1)
    filled = fill_missing_days(
        eligible.drop("is_trained"), series_keys, F.col("first_day"), training_end
    )
    return pack_series(filled, series_keys).withColumns(
        {
            "training_days": F.datediff("start_date", "first_day"),
            "running_days": F.datediff("last_day", "start_date") + 1,
        }
    )


def estimate_post_campaign_effects(
    feed: DataFrame,
    campaigns: DataFrame,
    outliers: DataFrame,
    metrics: Metrics,
    until: date,
) -> DataFrame:
    """Estimate the effect in each full ``week_after`` a campaign, relative to its training trend.

    Training days listed in ``outliers`` for a metric are treated as missing.
    """
    ended_campaigns = campaigns.filter(F.datediff(F.lit(until), "end_date") >= 7)
    periods = build_study_periods(ended_campaigns)
    daily = aggregate_metrics(
        filter_date_range(feed, periods.first_day, until), ["event_date"], metrics
    )
    date_spine = periods.rows.withColumn(
        "event_date", F.explode(F.sequence("first_day", F.lit(until)))
    )
    filled = date_spine.join(daily, "event_date", "left").fillna(0, list(metrics))
    flagged = with_outlier_flag(
        unpivot_metrics(filled, [*PERIOD_COLUMNS, "event_date"], list(metrics)),
        outliers,
    )
    masked = flagged.selectExpr(
        "* EXCEPT (is_outlier)", "if(is_outlier, NULL, value) AS usable"
    )
    weeks = (
        pack_series(masked, [*PERIOD_COLUMNS, "metric"])
        .withColumn("training_days", F.datediff("start_date", "first_day"))
        .withColumn("fit", fit_counterfactual("usable", trend=True))
        .withColumn("weeks", (F.datediff(F.lit(until), "last_day") / 7).cast("int"))
        .selectExpr("*", "explode(sequence(1, weeks)) AS week_after")
    )
    week_end = F.datediff("last_day", "start_date") + 1 + 7 * F.col("week_after")
    return with_effect(weeks, "value", week_end - 6, week_end)


def get_top_posts(feed: DataFrame, campaigns: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` posts first seen during each campaign, ranked by likes while it ran."""
    periods = Periods.of(
        campaigns.selectExpr(
            "campaign_id", "start_date AS first_day", "end_date AS last_day"
        )
    )
    post_events = filter_date_range(feed, None, periods.last_day).filter(
        "post_id IS NOT NULL"
    )
    first_seen = post_events.groupBy("post_id").agg(F.min("time").alias("first_seen"))
    new_posts = periods.join(first_seen.withColumn("event_date", utc_day("first_seen")))

    join_keys = ["campaign_id", "post_id"]
    campaign_events = periods.join(
        periods.cover(post_events).select("event_date", "post_id", "user_id", "action")
    )
    engagement = aggregate_metrics(
        campaign_events, join_keys, {"likes": LIKES, "views": VIEWS, "likers": LIKERS}
    )
    rank_window = Window.partitionBy("campaign_id").orderBy(F.desc("likes"), "post_id")
    ranked = new_posts.join(engagement, join_keys).withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("place") <= top_n).selectExpr(
        "campaign_id", "place", "post_id", "first_seen", "likes", "views", "likers"
    )


def segment_campaign_audience(feed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count views and likes by user segment, during each campaign and an equal-length pre-period.

    Users are 'engaged' (active in both periods), 'absent' (pre-period only), 'new' (first seen
    during the campaign) or 'returning' (seen before the pre-period, and next during the campaign).
    """
    periods = Periods.of(
        campaigns.filter("start_date <= end_date").selectExpr(
            "campaign_id",
            "date_sub(start_date, datediff(end_date, start_date) + 1) AS first_day",
            "start_date",
            "end_date AS last_day",
        )
    )
    phase_filters = {
        "before": "event_date < start_date",
        "during": "event_date >= start_date",
    }
    phase_metrics = {
        f"{name}_{phase}": Metric(f"{metric.where} AND {condition}")
        for name, metric in ENGAGEMENT.items()
        for phase, condition in phase_filters.items()
    }
    users = aggregate_metrics(
        periods.join(periods.cover(feed).select("event_date", "user_id", "action")),
        ["campaign_id", "start_date", "user_id"],
        {phase: Metric(condition) for phase, condition in phase_filters.items()}
        | phase_metrics,
    )
    history = filter_date_range(feed, None, periods.last_day)
    first_active_days = history.groupBy("user_id").agg(
        F.min("event_date").alias("debut")
    )
    audience = F.expr("""CASE WHEN during = 0 THEN 'absent'
                WHEN before > 0 THEN 'engaged'
                WHEN debut >= start_date THEN 'new'
                ELSE 'returning' END AS audience""")
    return (
        users.join(first_active_days, "user_id")
        .groupBy("campaign_id", audience)
        .agg(
            F.count("*").alias("users"),
            *(F.sum(name).alias(name) for name in phase_metrics),
        )
    )
