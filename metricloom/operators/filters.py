"""Time filters on events, written to allow predicate pushdown and partition pruning."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from metricloom.functions.clock import (
    DAY,
    MICROSECOND,
    QUARTER_HOUR,
    as_utc,
    start_of_day,
    current_bucket_start,
    sql_literal,
)


def filter_date_range(
    events: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter events to an inclusive UTC date range. ``None`` leaves that end unbounded.

    Each bound is applied twice: ``time`` prunes row groups and ``event_date`` prunes partitions.
    """
    if start_date is not None:
        start_ts = sql_literal(start_of_day(start_date))
        events = events.filter(
            f"time >= {start_ts} AND event_date >= {sql_literal(start_date)}"
        )
    if end_date is not None:
        end_ts = sql_literal(datetime.combine(end_date, time.max))
        events = events.filter(
            f"time <= {end_ts} AND event_date <= {sql_literal(end_date)}"
        )
    return events


def filter_dates(events: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter events to the given UTC dates. ``dates`` must not be empty."""
    date_literals = ", ".join(map(sql_literal, dates))
    return filter_date_range(events, min(dates), max(dates)).filter(
        f"event_date IN ({date_literals})"
    )


def filter_time_range(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter events to the range from ``start`` (inclusive) to ``end`` (exclusive)."""
    pruned_df = filter_date_range(
        events, as_utc(start).date(), as_utc(end - MICROSECOND).date()
    )
    return pruned_df.filter(
        f"time >= {sql_literal(start)} AND time < {sql_literal(end)}"
    )


def collect_event_dates(events: DataFrame) -> list[date]:
    """Return the distinct event dates, oldest first. Collects at most one row per calendar day."""
    return sorted(day for (day,) in events.select("event_date").distinct().collect())


def get_trailing_date_range(run_date: date, num_days: int) -> tuple[date, date]:
    """Return the first and last of the ``num_days`` full days before the run date."""
    return run_date - num_days * DAY, run_date - DAY


def filter_closed_buckets(
    events: DataFrame, now: datetime, bucket_width: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Filter events to the time buckets that have closed as of ``now``."""
    cutoff = current_bucket_start(now, bucket_width)
    return filter_date_range(events, None, cutoff.date()).filter(
        f"time < {sql_literal(cutoff)}"
    )


def filter_arrival_time_range(
    events: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows with ``start < loaded_at <= end``. ``None`` leaves that end unbounded."""
    if start is not None:
        events = events.filter(f"loaded_at > {sql_literal(start)}")
    if end is not None:
        events = events.filter(f"loaded_at <= {sql_literal(end)}")
    return events


def filter_arrival_date_range(
    events: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    """Filter to rows loaded within an inclusive UTC date range. ``start_date`` may be ``None``."""
    if start_date is not None:
        start_ts = sql_literal(start_of_day(start_date))
        events = events.filter(
            f"loaded_at >= {start_ts} AND load_date >= {sql_literal(start_date)}"
        )
    end_ts = sql_literal(datetime.combine(end_date, time.max))
    return events.filter(
        f"loaded_at <= {end_ts} AND load_date <= {sql_literal(end_date)}"
    )


def filter_known_city(events: DataFrame) -> DataFrame:
    """Filter to events with a non-null ``city_id``."""
    return events.filter("city_id IS NOT NULL")
