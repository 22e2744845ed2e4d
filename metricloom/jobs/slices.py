"""Load, backfill and restate the tables of daily counters by gender, age and OS."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.clock import DAY
from metricloom.jobs.sightings import profile_table
from metricloom.operators import slices
from metricloom.operators.arrivals import missed_nightly_load
from metricloom.operators.filters import (
    filter_arrival_time_range,
    filter_date_range,
    collect_event_dates,
    filter_dates,
)
from metricloom.operators.layout import broadcast_if_small
from metricloom.operators.metrics import ENGAGEMENT, MESSAGE_ACTIVITY, Metric, sum_by
from metricloom.operators.slices import COUNTERS, SLICE_KEY
from metricloom.sources.catalog import NamedTable
from metricloom.sources.folders import Folder, materialize, create_work_folder
from metricloom.sources.increments import IncrementTracker
from metricloom.sources.readers import Source, read_arrivals, read_events
from metricloom.sources.tables import DatePartitionedTable

DAYS_PER_BATCH = 92

_KEY_TYPES = dict(zip(SLICE_KEY, ("date", "string", "string"), strict=True))
_SLICE_SCHEMA = _KEY_TYPES | dict.fromkeys(COUNTERS, "bigint")

# Only additive metrics can be restated without rereading the whole day.
_RESTATED_METRICS = {
    **ENGAGEMENT,
    "messages_sent": MESSAGE_ACTIVITY,
    "late_rows": Metric("is_late"),
    "on_time_rows": Metric("NOT is_late"),
}


class UnbalancedSlicesError(RuntimeError):
    """Raised when a day's totals do not reconcile across dimensions."""


def slice_table(spark: SparkSession, target: str) -> DatePartitionedTable:
    """Return the nine-column slice table shared by the nightly load and the backfill."""
    return DatePartitionedTable(Folder(spark, target), _SLICE_SCHEMA)


def load_daily_slices(
    spark: SparkSession,
    source: Source,
    target: str,
    run_date: date,
    profiles: str | DataFrame | None = None,
) -> None:
    """Load the six counters for the day before the run date, by gender, age and OS.

    A rerun overwrites only that day's partition. Message counters need each user's full profile
    history. To avoid scanning all events for it, set ``profiles`` to the target of
    ``update_profiles`` or a result of ``load_active_user_profiles``.
    """
    day = run_date - DAY
    if not isinstance(profiles, DataFrame):
        profiles = load_active_user_profiles(spark, source, run_date, profiles)
    slices_df = slices.daily_slices(
        filter_date_range(read_events(spark, source), day, day), profiles
    )
    slice_table(spark, target).replace_day(day, slices_df)


def load_active_user_profiles(
    spark: SparkSession, source: Source, run_date: date, profiles: str | None = None
) -> DataFrame:
    """Return all profiles of users who sent or received a message the day before the run date.

    If this set of users is small enough to broadcast, other users' profiles are not shuffled.
    """
    day = run_date - DAY
    events_df = read_events(spark, source)
    history_df = (
        _read_profile_history(spark, source, profiles) if profiles else events_df
    )
    return _get_participant_profiles(filter_date_range(events_df, day, day), history_df)


def publish_slices(
    spark: SparkSession,
    source: Source,
    table: str,
    first_day: date | None = None,
    last_day: date | None = None,
    through: datetime | None = None,
    location: str | None = None,
    profiles: str | None = None,
) -> NamedTable:
    """Load the slices for a date range into a catalog table for analysts.

    A missing table is created, at ``location`` if given; one with different columns is rejected.
    Only days in the range are overwritten, each in full; both bounds are optional. ``through``
    limits the load to rows that had arrived by that time. If it is unset, ``profiles`` may point
    to the target of ``update_profiles`` to avoid scanning the full history.
    """
    if through and profiles:
        raise ValueError("stored profiles cannot be taken back to an earlier instant")
    catalog_table = NamedTable.open(spark, table, _SLICE_SCHEMA, location)
    events_df = filter_arrival_time_range(read_events(spark, source), None, through)
    history_df = (
        _read_profile_history(spark, source, profiles) if profiles else events_df
    )
    in_range_df = filter_date_range(events_df, first_day, last_day)
    slices_df = _build_validated_slices(
        in_range_df, _get_participant_profiles(in_range_df, history_df)
    )
    catalog_table.replace_days(slices_df, first_day, last_day)
    return catalog_table


def backfill_slices(
    spark: SparkSession,
    source: Source,
    target: str,
    first_day: date | None = None,
    last_day: date | None = None,
    days_per_step: int = DAYS_PER_BATCH,
) -> None:
    """Backfill the slices for missing days in a date range; both bounds are optional.

    Days are validated and written in batches, oldest first, so a failure loses at most one batch.
    """
    table = slice_table(spark, target)
    events_df = read_events(spark, source)
    event_dates = collect_event_dates(filter_date_range(events_df, first_day, last_day))
    missing_dates = sorted(set(event_dates) - table.days())
    profiles = slices.get_distinct_profiles(events_df)
    if len(missing_dates) > days_per_step:
        profiles = create_work_folder(spark, "profiles").write(profiles)

    for start in range(0, len(missing_dates), days_per_step):
        batch_df = filter_dates(events_df, missing_dates[start : start + days_per_step])
        table.replace_days(_build_validated_slices(batch_df, profiles))


def load_on_time_slices(
    spark: SparkSession, source: Source, target: str, through: datetime | None = None
) -> None:
    """Merge new rows that arrived in time for their nightly load, up to ``through`` if given."""
    _merge_arrivals(source, _restated_table(spark, target), through, late=False)


def merge_late_slices(
    spark: SparkSession, source: Source, target: str, through: datetime | None = None
) -> None:
    """Merge new late-arriving rows, up to ``through`` if given, rewriting only affected days."""
    _merge_arrivals(source, _restated_table(spark, target), through, late=True)


def read_restated_slices(spark: SparkSession, target: str) -> DataFrame:
    """Read the restated table, marking whether late rows 'inserted' or 'updated' each slice."""
    outcome = (
        F.when(F.col("late_rows") == 0, "unchanged")
        .when(F.col("on_time_rows") == 0, "inserted")
        .otherwise("updated")
    )
    return (
        _restated_table(spark, target)
        .read()
        .withColumn("outcome", outcome)
        .drop("on_time_rows")
    )


def _restated_table(spark: SparkSession, target: str) -> DatePartitionedTable:
    return DatePartitionedTable(
        Folder(spark, target), _KEY_TYPES | dict.fromkeys(_RESTATED_METRICS, "bigint")
    )


def _read_profile_history(
    spark: SparkSession, source: Source, folder: str
) -> DataFrame:
    return profile_table(spark, folder).layers_with(read_arrivals(spark, source))


def _get_participant_profiles(events_df: DataFrame, history_df: DataFrame) -> DataFrame:
    messages_df = events_df.filter(MESSAGE_ACTIVITY.where)
    users_df = materialize(
        messages_df.selectExpr("stack(2, user_id, receiver_id) AS user_id").distinct()
    )
    return slices.get_distinct_profiles(history_df).join(
        broadcast_if_small(users_df), "user_id", "left_semi"
    )


def _build_validated_slices(events_df: DataFrame, profiles: DataFrame) -> DataFrame:
    slices_df = materialize(slices.daily_slices(events_df, profiles))
    if mismatch := slices.find_unreconciled_days(slices_df).first():
        raise UnbalancedSlicesError(f"the dimensions of {mismatch.event_date} disagree")
    return slices_df


def _merge_arrivals(
    source: Source, table: DatePartitionedTable, through: datetime | None, late: bool
) -> None:
    """Merge either on-time or late rows, resuming from the last merge of that kind.

    The merge label records the progress of both kinds: ``<on time>-<late>``.
    """
    labels = dict(
        zip((False, True), (table.last_merge() or "-").split("-"), strict=True)
    )
    tracker = IncrementTracker(
        table.folder / "_manifest" / ("late" if late else "on-time"), labels[late]
    )
    for increment in tracker.increments(
        read_arrivals(table.folder.spark, source), False, through
    ):
        events_df, labels[late] = (
            increment.events.filter(missed_nightly_load() == late),
            increment.label,
        )
        changes_df = slices.aggregate_by_event_profile(
            events_df.withColumn("is_late", F.lit(late)), _RESTATED_METRICS
        )
        sum_counters = partial(sum_by, keys=SLICE_KEY, counters=list(_RESTATED_METRICS))
        table.merge("-".join(labels.values()), materialize(changes_df), sum_counters)
