"""Queries that ingest the logs and build the daily tables."""

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.clock import DAY, start_of_day, utc_day
from metricloom.jobs import ingest, sightings
from metricloom.jobs import slices as slice_jobs
from metricloom.operators import slices, validation
from metricloom.operators.arrivals import NIGHTLY_LOAD_TIME, missed_nightly_load
from metricloom.operators.metrics import ROWS, USERS, Metric, aggregate_metrics
from metricloom.plans.app_calendar import CONTEST_WEEK, LAUNCH, TODAY, YESTERDAY
from metricloom.sources.folders import materialize, create_work_folder
from metricloom.sources.readers import (
    Source,
    open_logs,
    read_arrivals,
    read_events,
    read_feed,
    read_messages,
)
from metricloom.sources.results import run_concurrently
from metricloom.sources.schemas import FEED, MESSAGES, SCHEMAS
from metricloom.streaming.replay import replay


def etl_daily_slices(spark: SparkSession, source: Source) -> DataFrame:
    """Load yesterday's six feed and messenger metrics, sliced by gender, age and os.

    Returns the stored rows after the nightly load and a retry, which must be idempotent. Each
    dimension sums to the same totals.
    """
    logs = open_logs(spark, source)
    output_path = create_work_folder(spark, "daily-slices").path
    profiles = create_work_folder(spark, "profiles").write(
        slice_jobs.load_active_user_profiles(spark, logs, TODAY)
    )
    for _ in range(2):
        slice_jobs.load_daily_slices(spark, logs, output_path, TODAY, profiles)
    return slice_jobs.slice_table(spark, output_path).read()


def backfill_daily_slices(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill the daily slices through July, then resume and return the full history."""
    logs = open_logs(spark, source)
    output_path = create_work_folder(spark, "backfill").path
    slice_jobs.backfill_slices(spark, logs, output_path, last_day=date(2023, 7, 31))
    slice_jobs.backfill_slices(spark, logs, output_path)
    return slice_jobs.slice_table(spark, output_path).read()


def publish_slice_table(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the daily slices to a catalog table for analysts over two nightly loads.

    Yesterday's load writes all earlier days from the rows available at that time. Today's load adds
    yesterday and reloads the day before to include late-arriving rows. Older days are unchanged.
    """
    table_name = f"daily_slices_{uuid4().hex}"
    location = create_work_folder(spark, "slice-table").path
    publish = partial(
        slice_jobs.publish_slices, spark, open_logs(spark, source), table_name
    )
    publish(
        None, YESTERDAY - DAY, start_of_day(YESTERDAY) + NIGHTLY_LOAD_TIME, location
    )
    return publish(YESTERDAY - DAY, YESTERDAY).read()


def restate_late_slices(spark: SparkSession, source: Source) -> DataFrame:
    """Restate the daily slices by merging late-arriving rows that missed their nightly load.

    ``late_rows`` and ``outcome`` show which metrics changed after they were reported.
    """
    output_path = create_work_folder(spark, "restated-slices").path
    slice_jobs.load_on_time_slices(spark, source, output_path)
    slice_jobs.merge_late_slices(spark, source, output_path)
    return slice_jobs.read_restated_slices(spark, output_path)


def ingest_feed_actions(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest the feed and summarize it by day and status. Every row is stored or quarantined."""
    output_path = create_work_folder(spark, "ingest").path
    ingest.ingest_feed(spark, source, output_path, LAUNCH)
    ingested_feed = ingest.read_ingested_log(spark, output_path, FEED)
    return ingested_feed.groupBy("event_date", "status").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def ingest_message_actions(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest messages and summarize stored and quarantined rows by load month, day and status.

    The first run stops after one monthly increment, and a second run resumes from there.
    """
    output_path = create_work_folder(spark, "ingest").path
    ingest.ingest_messages(spark, source, output_path, LAUNCH, max_increments=1)
    ingest.ingest_messages(spark, source, output_path, LAUNCH)
    ingested_messages = ingest.read_ingested_log(spark, output_path, MESSAGES)
    return aggregate_metrics(
        ingested_messages.withColumn(
            "load_month", F.trunc(utc_day("loaded_at"), "month")
        ),
        ["load_month", "event_date", "status"],
        {
            "row_count": ROWS,
            "senders": USERS,
            "receivers": Metric("true", distinct="receiver_id"),
        },
    )


def ingest_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the counts of rows read, stored and quarantined per service and load date.

    Both logs are ingested in two batches, newest first, to simulate out-of-order delivery after an
    outage.
    """
    output_path = create_work_folder(spark, "ingest").path
    batch_cutoff = start_of_day(CONTEST_WEEK[0]) + DAY / 2
    columns_by_table = {table: list(SCHEMAS[table]) for table in (FEED, MESSAGES)}
    for landing_source in replay(
        spark, source, columns_by_table, [batch_cutoff], newest_first=True
    ):
        jobs = (ingest.ingest_feed, ingest.ingest_messages)
        run_concurrently(
            spark,
            *(partial(job, spark, landing_source, output_path, LAUNCH) for job in jobs),
        )
    return ingest.audit_ingest(spark, output_path)


def ingest_stragglers(spark: SparkSession, source: Source) -> DataFrame:
    """Count the late-arriving feed rows recovered by a second load of a live table, per load date.

    The first load simulates replication lag by excluding rows that missed their nightly load. The
    second reads the full table and ingests each missing row exactly once.
    """
    output_path = create_work_folder(spark, "ingest").path
    feed = read_feed(spark, source)
    ingest.ingest_feed(
        spark, {FEED: feed.filter(~missed_nightly_load())}, output_path, LAUNCH
    )
    audit = ingest.audit_ingest(spark, output_path)
    initial_counts = materialize(
        audit.selectExpr("load_date", "rows_read AS rows_at_first")
    )
    ingest.ingest_feed(spark, {FEED: feed}, output_path, LAUNCH)
    daily_counts = (
        ingest.audit_ingest(spark, output_path)
        .join(initial_counts, "load_date", "left")
        .fillna(0)
    )
    return daily_counts.selectExpr(
        "load_date",
        "rows_at_first",
        "rows_stored + rows_quarantined - rows_at_first AS rows_recovered",
        "is_intact",
    )


def parse_export_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the text exports, returning a status for every line and typed fields for valid lines.

    The status is 'ok', 'header', 'bad_shape' or 'bad_value'. Values are never trimmed or inferred.
    """
    parsed_lines = ingest.parse_exports(
        spark, source, create_work_folder(spark, "exports").path
    )
    return parsed_lines.drop("file_name", "line", "zone")


def upsert_first_seen(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert first-seen and last-seen times for each user and post in monthly increments.

    The last increment is submitted twice to simulate a retry, and is applied only once.
    """
    table = sightings.first_seen_table(
        spark, create_work_folder(spark, "first-seen").path
    )
    increment = None
    for increment in table.progress().increments(
        read_arrivals(spark, source), monthly=True
    ):
        table.merge(increment)
    if increment:
        table.merge(increment)
    return table.stored.read()


def upsert_user_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert first-seen and last-seen times for each user and profile in monthly increments.

    This table lets the nightly load read one day of logs instead of scanning the full history.
    """
    return sightings.update_profiles(
        spark, source, create_work_folder(spark, "profiles").path
    )


def user_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's distinct profiles. The slices count a user's messages once per profile.

    A profile is a combination of gender, age and os, compared with null-safe equality. Messages
    record only the sender's profile.
    """
    return slices.summarize_profiles(read_events(spark, source))


def user_message_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count messages and distinct contacts per user and day, both sent and received.

    Missing counts default to 0. Messages without a receiver are excluded, and self-messages count
    as both sent and received.
    """
    return slices.message_counts(read_messages(spark, source))


def user_daily_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return feed and messenger counts per day, user and profile.

    A user's message counts are repeated in full for each profile in their history. Users who have
    only received messages get null profile columns.
    """
    return slices.user_activity(read_events(spark, source))


def feed_head_tail(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five earliest and five latest feed events to show the log's time range."""
    columns = ["user_id", "post_id", "action"]
    boundary_events = validation.head_and_tail(read_feed(spark, source), columns)
    return boundary_events.selectExpr(
        "side", "place", *columns, "time AS event_time", "event_date"
    )
