"""Daily KPIs for the morning reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.clock import bucket_start, utc_day
from metricloom.functions.ratios import change_pct, rounded_ratio
from metricloom.functions.text import day_label
from metricloom.operators.metrics import (
    ACTIVE_POSTS,
    ACTIVITY,
    APP_KPIS,
    FEED_KPIS,
    ROWS,
    USERS,
    aggregate_metrics,
)
from metricloom.operators.series import (
    build_daily_series,
    value_at_day_offset,
    unpivot_metrics,
)

FIRST_SEEN_METRICS = {
    "new_users_feed": "feed_user",
    "new_users_messenger": "messenger_user",
    "new_posts": "post",
}
APP_REPORT_METRICS = (
    "dau_feed",
    "dau_messenger",
    "new_users_feed",
    "new_users_messenger",
    "views",
    "likes",
    "ctr",
    "active_posts",
    "new_posts",
    "messages_sent",
)


def with_reported_ctr(counts: DataFrame) -> DataFrame:
    """Add ``ctr``: likes per view, rounded to three decimal places for reporting."""
    return counts.withColumn("ctr", rounded_ratio(F.col("likes"), F.col("views")))


def to_chart_series(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot a daily table to long format, with one series per metric column."""
    id_columns = [*keys, "event_date"]
    metric_columns = [name for name in daily.columns if name not in id_columns]
    return unpivot_metrics(daily, id_columns, metric_columns)


def compute_feed_kpis(feed: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute DAU, views, likes and CTR for every day in the date range."""
    return with_reported_ctr(
        build_daily_series(feed, [], FEED_KPIS, start_date, end_date)
    )


def compute_app_kpis(
    events: DataFrame, first_seen: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the ten audience and activity metrics for every day in the date range.

    Only that range is read from ``events``; new users and posts are counted from ``first_seen``.
    """
    first_seen_dates = first_seen.select(
        "entity", utc_day("first_seen").alias("event_date")
    )
    count_exprs = (
        F.count_if(F.col("entity") == entity).alias(name)
        for name, entity in FIRST_SEEN_METRICS.items()
    )
    new_by_date = first_seen_dates.filter(
        F.col("event_date").between(start_date, end_date)
    ).groupBy("event_date")
    daily = build_daily_series(events, [], APP_KPIS, start_date, end_date)
    joined = daily.join(new_by_date.agg(*count_exprs), "event_date", "left").fillna(
        0, list(FIRST_SEEN_METRICS)
    )
    return with_reported_ctr(joined).selectExpr("event_date", *APP_REPORT_METRICS)


def with_new_posts(daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Add ``new_posts``: the number of posts first seen each day, based on the entire feed."""
    events_by_post = feed.filter("post_id IS NOT NULL").groupBy("post_id")
    first_seen_dates = events_by_post.agg(F.min("event_date").alias("event_date"))
    counts = first_seen_dates.groupBy("event_date").agg(F.count("*").alias("new_posts"))
    return daily.join(counts, "event_date", "left").fillna(0, ["new_posts"])


def build_feed_history(feed: DataFrame) -> DataFrame:
    """Compute audience, engagement and content metrics per day with events, ranked latest first."""
    daily = aggregate_metrics(
        feed, ["event_date"], {**FEED_KPIS, "active_posts": ACTIVE_POSTS}
    )
    # An unpartitioned window is safe here: it sorts only one row per calendar day.
    recency_window = Window.orderBy(F.desc("event_date"))
    return with_new_posts(daily, feed).select(
        "event_date",
        day_label("event_date").alias("day_label"),
        F.row_number().over(recency_window).cast("bigint").alias("recency"),
        *FEED_KPIS,
        F.try_divide("likes", "views").alias("ctr"),
        "active_posts",
        "new_posts",
    )


def compute_dod_wow_changes(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each report metric's day-over-day and week-over-week change by calendar date."""
    daily = with_reported_ctr(
        aggregate_metrics(events, [*keys, "event_date"], APP_KPIS)
    )
    value = F.col("value")
    series_keys = [*keys, "metric"]
    return to_chart_series(daily, keys).withColumns(
        {
            "day_change_pct": change_pct(
                value, value_at_day_offset(value, series_keys, -1)
            ),
            "week_change_pct": change_pct(
                value, value_at_day_offset(value, series_keys, -7)
            ),
        }
    )


def find_peak_load(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each day's busiest 15-minute buckets, with user counts and share of daily activity."""
    activity_events = events.filter(ACTIVITY.where).withColumn(
        "bucket_start", bucket_start("time")
    )
    buckets = aggregate_metrics(
        activity_events, ["bucket_start"], {"activity": ROWS, "users": USERS}
    )
    day_window = Window.partitionBy("event_date")
    ranked = buckets.withColumn("event_date", utc_day("bucket_start")).select(
        "event_date",
        F.row_number()
        .over(day_window.orderBy(F.desc("activity"), "bucket_start"))
        .alias("place"),
        "bucket_start",
        "activity",
        "users",
        (F.col("activity") / F.sum("activity").over(day_window)).alias("day_share"),
    )
    return ranked.filter(F.col("place") <= top_n)
