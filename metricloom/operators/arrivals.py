"""Measure ingestion delays and detect events that arrive too late for downstream jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.clock import (
    DAY,
    MICROSECOND,
    QUARTER_HOUR,
    bucket_number,
    bucket_start,
    shift_timestamp,
)

# Delays from the end of a 15-minute bucket to its publication, and from midnight to the daily load.
GRACE_PERIOD = timedelta(minutes=5)
NIGHTLY_LOAD_TIME = timedelta(hours=3)


def first_poll_index() -> Column:
    """Return the number of the first 15-minute bucket that ends at or after ``loaded_at``."""
    return bucket_number(shift_timestamp("loaded_at", -MICROSECOND))


def missed_bucket_deadline(grace: timedelta = GRACE_PERIOD) -> Column:
    """Flag events that arrived more than ``grace`` after the end of their 15-minute bucket."""
    return F.col("loaded_at") > shift_timestamp(
        bucket_start("time"), QUARTER_HOUR + grace
    )


def missed_nightly_load(load_time: timedelta = NIGHTLY_LOAD_TIME) -> Column:
    """Flag events that arrived after their nightly load, at ``load_time`` the next day."""
    return F.col("loaded_at") > shift_timestamp(
        bucket_start("time", DAY), DAY + load_time
    )


def summarize_arrival_delays(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count future-dated events and missed deadlines per key, and report the maximum delay."""
    delay = F.unix_seconds("loaded_at") - F.unix_seconds("time")
    return events.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("time") > F.col("loaded_at")).alias("ahead_of_clock"),
        F.count_if(missed_bucket_deadline()).alias("missed_bucket"),
        F.count_if(missed_nightly_load()).alias("missed_nightly_load"),
        F.max(delay).alias("max_delay_seconds"),
    )
