"""Aggregate daily feed and messenger counters per user and by gender, age and OS."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.operators.metrics import ENGAGEMENT, Metrics, aggregate_metrics, sum_by

PROFILE = ("gender", "age", "os")
SLICE_KEY = ("event_date", "dimension", "dimension_value")
MESSAGE_COUNTERS = (
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
COUNTERS = (*ENGAGEMENT, *MESSAGE_COUNTERS)
UNKNOWN = "unknown"


def get_distinct_profiles(df: DataFrame) -> DataFrame:
    """Return each user's distinct profiles from events or a stored profile table."""
    return df.select("user_id", *PROFILE).distinct()


def summarize_profiles(events: DataFrame) -> DataFrame:
    """Return each user's distinct profiles with per-service flags and the user's profile count."""
    profiles = events.groupBy("user_id", *PROFILE).agg(
        F.expr("bool_or(service = 'feed') AS in_feed"),
        F.expr("bool_or(service = 'messenger') AS in_messenger"),
    )
    return profiles.withColumn(
        "profile_count", F.count("*").over(Window.partitionBy("user_id"))
    )


def message_counts(events: DataFrame) -> DataFrame:
    """Count sent and received messages, and distinct receivers and senders, per day and user.

    Messages are pre-aggregated by sender-receiver pair. Each pair counts as one contact for both
    users, which avoids building a large set of distinct senders for a hot key.
    """
    pair_counts = (
        events.filter("receiver_id IS NOT NULL")
        .groupBy("event_date", "user_id", "receiver_id")
        .agg(F.count("*").alias("messages"))
    )
    by_direction = pair_counts.selectExpr(
        "event_date",
        "messages",
        "stack(2, user_id, true, receiver_id, false) AS (user_id, sent)",
    )
    return by_direction.groupBy("event_date", "user_id").agg(
        F.expr("sum(if(sent, messages, 0)) AS messages_sent"),
        F.expr("count_if(sent) AS users_sent"),
        F.expr("sum(if(sent, 0, messages)) AS messages_received"),
        F.expr("count_if(NOT sent) AS users_received"),
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Aggregate all six counters per day, user and profile.

    Summing the union of feed and messenger rows acts as a null-safe full outer join.
    """
    keys = ["event_date", "user_id", *PROFILE]
    return sum_by(
        _build_counter_rows(events, get_distinct_profiles(events)), keys, COUNTERS
    )


def daily_slices(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate all six counters from ``events`` per day, dimension and dimension value.

    Messages do not include the receiver's profile, so a user's message counters are attributed to
    each of their profiles (see ``get_distinct_profiles``). Events are pre-aggregated by full
    profile, so only a small result is unpivoted into the three dimensions.
    """
    by_profile = sum_by(
        _build_counter_rows(events, profiles), ["event_date", *PROFILE], COUNTERS
    )
    return _roll_up(by_profile, COUNTERS)


def aggregate_by_event_profile(events: DataFrame, metrics: Metrics) -> DataFrame:
    """Aggregate additive counts per day, dimension and value, using each event's own profile."""
    return _roll_up(
        aggregate_metrics(events, ["event_date", *PROFILE], metrics), list(metrics)
    )


def unpivot_dimensions(
    rows: DataFrame, keep: Sequence[str], names: Sequence[str] = PROFILE
) -> DataFrame:
    """Unpivot the columns in ``names`` into ``dimension`` and a string ``dimension_value``."""
    stack_args = ", ".join(
        f"'{name}', coalesce(string({name}), '{UNKNOWN}')" for name in names
    )
    return rows.selectExpr(
        *keep, f"stack({len(names)}, {stack_args}) AS (dimension, dimension_value)"
    )


def find_unreconciled_days(slices: DataFrame) -> DataFrame:
    """Return days with a missing dimension or mismatched totals; empty for a consistent table."""
    totals = sum_by(slices, ["event_date", "dimension"], COUNTERS)
    counters = F.struct(*COUNTERS)
    is_reconciled = (F.min(counters) == F.max(counters)) & (
        F.count("*") == len(PROFILE)
    )
    return (
        totals.groupBy("event_date")
        .agg(is_reconciled.alias("agree"))
        .filter("NOT agree")
        .drop("agree")
    )


def _build_counter_rows(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Union feed events and per-user message counts, with profile columns and all six counters."""
    feed = events.filter("service = 'feed'").selectExpr(
        "event_date",
        "user_id",
        *PROFILE,
        *(
            f"if({metric.where}, 1L, 0L) AS {name}"
            for name, metric in ENGAGEMENT.items()
        ),
    )
    messenger = message_counts(events).join(profiles, "user_id", "left")
    return feed.unionByName(messenger, allowMissingColumns=True).fillna(
        0, list(COUNTERS)
    )


def _roll_up(by_profile: DataFrame, counters: Sequence[str]) -> DataFrame:
    return sum_by(
        unpivot_dimensions(by_profile, ["event_date", *counters]), SLICE_KEY, counters
    )
