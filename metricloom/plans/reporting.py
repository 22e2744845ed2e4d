"""Audience and engagement queries, and the reports built on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.clock import DAY
from metricloom.jobs import adhoc, reports
from metricloom.operators import audience, kpis, sketches, wording
from metricloom.operators.filters import filter_date_range, filter_known_city
from metricloom.operators.metrics import APP_KPIS, ROWS, USERS, aggregate_metrics
from metricloom.plans.app_calendar import HISTORY_DATE_RANGE, LAUNCH, TODAY, YESTERDAY
from metricloom.sources.folders import create_work_folder
from metricloom.sources.readers import Source, read_events, read_feed, read_messages

NEW_USERS_WHO_WRITE = """
WITH starts AS (
    SELECT user_id, min(event_date) AS start_date
    FROM feed_actions
    WHERE event_date <= :last_day
    GROUP BY user_id
    HAVING start_date >= :first_day
)
SELECT start_date,
       count(*) AS new_users,
       count(sent) AS senders,
       coalesce(sum(sent), 0) AS messages
FROM starts
LEFT JOIN (SELECT user_id, count(*) AS sent FROM message_actions GROUP BY user_id) USING (user_id)
GROUP BY start_date
"""


def feed_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return feed KPIs for the last seven days, with today's report message on the latest row.

    Days without events are included with zero counts and a null CTR.
    """
    return reports.send_feed_report(
        spark, source, create_work_folder(spark, "reports").path, TODAY
    )


def app_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return today's export of the ten audience and activity metrics for the last eight days.

    Users and posts count as new on the date of their first event in the full log.
    """
    return reports.send_app_report(
        spark, source, create_work_folder(spark, "reports").path, TODAY
    )


def app_report_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the audience and activity messages for each day with at least a week of history.

    Each metric is followed by its day-over-day and week-over-week change, or 'n/a' if undefined.
    """
    events = filter_date_range(read_events(spark, source), None, YESTERDAY)
    daily_kpis = kpis.compute_app_kpis(
        events, audience.id_sightings(events), *HISTORY_DATE_RANGE
    )
    return wording.format_app_summaries(daily_kpis).filter(
        F.col("event_date") >= LAUNCH + 7 * DAY
    )


def daily_feed_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feed's audience, engagement and content metrics for each day with events.

    Implausible dates caused by faulty clocks are kept so the problem stays visible. ``recency`` is
    1 for the latest day.
    """
    return kpis.build_feed_history(read_feed(spark, source))


def daily_messenger_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily senders and messages per city (scope 'city') and overall (scope 'all').

    Rows with an unknown city form their own group. Per-city sender counts can sum to more than the
    total, because a user may send messages from multiple cities.
    """
    scoped_messages = read_messages(spark, source).selectExpr(
        "event_date",
        "user_id",
        "stack(2, 'city', city_id, 'all', NULL) AS (scope, city_id)",
    )
    metrics = {"dau": USERS, "messages_sent": ROWS}
    return aggregate_metrics(
        scoped_messages, ["event_date", "scope", "city_id"], metrics
    )


def new_users_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily new users and their running total for the feed, the messenger and the app."""
    return audience.compute_audience_growth(read_events(spark, source))


def kpi_changes_day_week(spark: SparkSession, source: Source) -> DataFrame:
    """Return each city's daily report metrics with day-over-day and week-over-week changes.

    Values are compared by calendar date, so the change is null if the baseline day has no events.
    """
    return kpis.compute_dod_wow_changes(
        filter_known_city(read_events(spark, source)), ["city_id"]
    )


def audience_overlap_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily users of the feed only, the messenger only, and both services."""
    return audience.compute_service_overlap(read_events(spark, source))


def cohort_activity_weekly(spark: SparkSession, source: Source) -> DataFrame:
    """Return retention for each weekly cohort of new users.

    Weeks start on Monday and cohorts are defined per service. This shows whether audience growth
    is sustained.
    """
    return audience.compute_weekly_retention(read_events(spark, source))


def post_lifetime_by_cohort(spark: SparkSession, source: Source) -> DataFrame:
    """Return lifetime statistics for each daily cohort of new posts.

    Lifetime is the number of days between a post's first and last action, so it is 0 for a post
    active on a single day.
    """
    return audience.compute_post_lifetimes(read_feed(spark, source))


def sql_over_events(spark: SparkSession, source: Source) -> DataFrame:
    """Count August's new feed users who also sent messages, using parameterized SQL."""
    query_params = {"first_day": date(2023, 8, 1), "last_day": date(2023, 8, 31)}
    return adhoc.run_sql(spark, source, NEW_USERS_WHO_WRITE, query_params)


def distinct_approx_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily distinct users and active posts in one pass that shuffles only sketches."""
    metrics = {name: metric for name, metric in APP_KPIS.items() if metric.distinct}
    return sketches.approximate_distinct(
        read_events(spark, source), ["event_date"], metrics
    )


def trailing_audience_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily, weekly and monthly active users using only stored daily sketches.

    Sketches are mergeable, so combining any number of days or both services needs no extra scan.
    """
    daily_sketches = sketches.build_daily_user_sketches(read_events(spark, source))
    return sketches.estimate_rolling_active_users(
        create_work_folder(spark, "user-sketches").write(daily_sketches),
        *HISTORY_DATE_RANGE
    )
