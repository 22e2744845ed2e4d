"""First/last-seen times, audience growth, user retention and post lifetimes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.operators.metrics import explode_ids
from metricloom.operators.slices import PROFILE


def compute_first_last_seen(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the first and last event time and the event count for each key."""
    return events.groupBy(*keys).agg(
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.count("*").alias("row_count"),
    )


def id_sightings(events: DataFrame) -> DataFrame:
    """Return first/last-seen statistics for users and posts, by ``entity`` and ``entity_id``."""
    ids = explode_ids(events, ["user_id", "post_id"]).filter("counted_id IS NOT NULL")
    return compute_first_last_seen(
        ids, "service", "id_column", "counted_id"
    ).selectExpr(
        "if(id_column = 0, service || '_user', 'post') AS entity",
        "counted_id AS entity_id",
        "* EXCEPT (service, id_column, counted_id)",
    )


def profile_sightings(events: DataFrame) -> DataFrame:
    """Return first/last-seen statistics for each user and profile combination."""
    return compute_first_last_seen(events, "user_id", *PROFILE)


def merge_sightings(parts: DataFrame) -> DataFrame:
    """Merge partial ``compute_first_last_seen`` aggregates into one row per key."""
    aggregations = {"first_seen": F.min, "last_seen": F.max, "row_count": F.sum}
    keys = [name for name in parts.columns if name not in aggregations]
    return parts.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )


def get_first_active_days(events: DataFrame) -> DataFrame:
    """Return each user's first active day in each service, as ``event_date``."""
    return events.groupBy("service", "user_id").agg(
        F.min("event_date").alias("event_date")
    )


def count_new_users(first_active_days: DataFrame) -> DataFrame:
    """Count users per service and first active day."""
    return first_active_days.groupBy("service", "event_date").agg(
        F.count("*").alias("new_users")
    )


def compute_audience_growth(events: DataFrame) -> DataFrame:
    """Compute daily new users and their running total, per service and for the whole 'app'.

    ``events`` must cover the full history: a lower date bound would count existing users as new.
    """
    users = events.groupBy("user_id").agg(
        F.expr("min(event_date) FILTER (WHERE service = 'feed') AS feed"),
        F.expr("min(event_date) FILTER (WHERE service = 'messenger') AS messenger"),
    )
    first_active_days = users.selectExpr(
        "stack(3, 'feed', feed, 'messenger', messenger, 'app', least(feed, messenger))"
        " AS (service, event_date)"
    ).filter("event_date IS NOT NULL")
    cumulative_window = Window.partitionBy("service").orderBy("event_date")
    return count_new_users(first_active_days).withColumn(
        "total_users", F.sum("new_users").over(cumulative_window)
    )


def compute_service_overlap(events: DataFrame) -> DataFrame:
    """Count daily active users by whether they used the feed, the messenger or both."""
    users = events.groupBy("event_date", "user_id").agg(
        F.expr("bool_or(service = 'feed') AS feed"),
        F.expr("bool_or(service = 'messenger') AS messenger"),
    )
    return users.groupBy("event_date").agg(
        F.expr("count_if(NOT messenger) AS feed_only"),
        F.expr("count_if(NOT feed) AS messenger_only"),
        F.expr("count_if(feed AND messenger) AS both_services"),
        F.expr("count(*) AS dau_app"),
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention per service, with cohorts defined by first active week."""
    user_weeks = events.selectExpr(
        "service", "user_id", "trunc(event_date, 'week') AS week"
    ).distinct()
    with_cohort = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("service", "user_id"))
    )
    active_counts = with_cohort.groupBy(
        "service",
        "cohort_week",
        F.expr("int(datediff(week, cohort_week) div 7) AS weeks_since"),
    ).agg(F.count("*").alias("active_users"))
    # The whole cohort is active in its first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy("service", "cohort_week")
    )
    return active_counts.withColumn("cohort_size", cohort_size).selectExpr(
        "service",
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "active_users",
        "active_users / cohort_size AS active_share",
    )


def compute_post_lifetimes(feed: DataFrame) -> DataFrame:
    """Summarize post lifetimes (days from first to last event) by first-seen date."""
    post_days = (
        feed.filter("post_id IS NOT NULL").select("post_id", "event_date").distinct()
    )
    posts = post_days.groupBy("post_id").agg(
        F.expr("min(event_date) AS first_date"),
        F.expr("datediff(max(event_date), min(event_date)) AS lifetime"),
        F.expr("count(*) AS active_days"),
    )
    # The exact median keeps one counter per distinct lifetime, so the date range bounds its memory.
    return posts.groupBy("first_date").agg(
        F.count("*").alias("new_posts"),
        F.avg("lifetime").alias("mean_lifetime_days"),
        F.median("lifetime").alias("median_lifetime_days"),
        F.max("lifetime").alias("max_lifetime_days"),
        F.avg("active_days").alias("mean_active_days"),
    )
