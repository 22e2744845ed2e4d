"""Queries that build each streaming job's table by replaying the stored logs.

The history is replayed in three batches, and the job is stopped and resumed between them.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from metricloom.functions.clock import start_of_day
from metricloom.operators.experiments import CTR_SUM_TYPES
from metricloom.plans.app_calendar import HISTORY_DATE_RANGE, LAUNCH, NOW
from metricloom.sources.folders import create_work_folder
from metricloom.sources.readers import Source
from metricloom.sources.schemas import FEED, MESSAGES, SCHEMAS
from metricloom.sources.tables import DatePartitionedTable, SnapshotTable
from metricloom.streaming import alerting, closing, polling, running
from metricloom.streaming.replay import replay

_BORDERS = [
    start_of_day(LAUNCH) + (NOW - start_of_day(LAUNCH)) * fraction
    for fraction in (1 / 3, 2 / 3)
]
_WHO_AND_WHEN = ("user_id", "time")


def stream_bucket_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five monitored metrics per non-empty 15-minute bucket, including all late rows."""
    columns = {FEED: [*_WHO_AND_WHEN, "action"], MESSAGES: _WHO_AND_WHEN}
    return _replay_aggregation_job(
        spark, source, columns, running.track_bucket_metrics
    ).drop("event_date")


def stream_daily_feed_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily feed KPIs per city, updated incrementally so the daily report needs no scan."""
    columns = {FEED: [*_WHO_AND_WHEN, "action", "post_id", "city_id"]}
    return _replay_aggregation_job(
        spark, source, columns, running.track_daily_feed_kpis
    )


def stream_new_users(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily new users per service, backdating first-seen dates when earlier events arrive."""
    columns = {FEED: _WHO_AND_WHEN, MESSAGES: _WHO_AND_WHEN}
    return _replay_aggregation_job(spark, source, columns, running.track_new_users)


def stream_experiment_monitor(spark: SparkSession, source: Source) -> DataFrame:
    """Return sample size and CTR statistics per experiment arm, updated on each micro-batch."""
    columns = {FEED: [*_WHO_AND_WHEN, "action", "exp_group"]}
    arm_stats = _replay_aggregation_job(
        spark, source, columns, partial(running.track_experiments, source=source)
    )
    return arm_stats.drop(*CTR_SUM_TYPES)


def stream_closed_buckets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each 15-minute feed bucket as published when it closed, excluding late rows."""
    output_path = create_work_folder(spark, "stream").path
    for landing_path in replay(spark, source, {FEED: list(SCHEMAS[FEED])}, _BORDERS):
        published_buckets = closing.publish_closed_buckets(
            spark, landing_path, output_path
        )
    return published_buckets


def stream_anomaly_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the alerts raised as each 15-minute bucket closed, based on on-time rows only."""
    return _replay_alert_job(spark, source, alerting.watch_for_anomalies)


def stream_polled_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each 15-minute bucket's alert status, based on all rows loaded by its end time.

    Late rows are included in the baselines of later buckets, but do not change earlier results.
    """
    return _replay_alert_job(spark, source, polling.poll_for_anomalies)


def _replay_alert_job(
    spark: SparkSession, source: Source, job: Callable[..., DataFrame]
) -> DataFrame:
    output_path = create_work_folder(spark, "stream").path
    common_columns = [*_WHO_AND_WHEN, "loaded_at"]
    batches = replay(
        spark,
        source,
        {FEED: [*common_columns, "action"], MESSAGES: common_columns},
        _BORDERS,
    )
    for batch_index, landing_path in enumerate(batches):
        # Advance time with a heartbeat on the last batch, so trailing empty buckets are evaluated.
        if batch_index == len(_BORDERS):
            alerting.send_heartbeat(spark, output_path, NOW)
        alert_results = job(spark, landing_path, output_path, *HISTORY_DATE_RANGE)
    return alert_results


def _replay_aggregation_job(
    spark: SparkSession,
    source: Source,
    columns: Mapping[str, Sequence[str]],
    job: Callable[[SparkSession, str, str], DatePartitionedTable | SnapshotTable],
) -> DataFrame:
    output_path = create_work_folder(spark, "stream").path
    for landing_path in replay(spark, source, columns, _BORDERS):
        table = job(spark, landing_path, output_path)
    return table.read()
