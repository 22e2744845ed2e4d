"""Inspect, parse and validate raw log records and text extracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.clock import start_of_day
from metricloom.operators.filters import filter_date_range, collect_event_dates

STATUS_OK = "ok"

# The field order of each service's tab-separated extract, and the marker used for nulls.
EXPORT_FIELDS = {
    "feed": ("user_id", "post_id", "action", "event_time"),
    "messenger": ("user_id", "receiver_id", "event_time"),
}
NULL_MARKER = r"\N"

_ID_PATTERN = r"\A[0-9]+\z"
_TIMESTAMP_PATTERN = r"\A(19[7-9][0-9]|[2-9][0-9]{3})-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}\z"


def head_and_tail(
    events: DataFrame, columns: Sequence[str], num_rows: int = 5
) -> DataFrame:
    """Return the first and last events by time and then ``columns``, with ``side`` and ``place``.

    These events must fall on the first and last ``num_rows`` dates with data. Finding those dates
    scans only the time column, so full rows are read and sorted for just those dates.
    """
    event_dates = collect_event_dates(events)
    sort_cols = ["event_date", "time", *columns]

    def take_top_n(side: str, candidates: DataFrame, ascending: bool) -> DataFrame:
        top_rows = (
            candidates.select(sort_cols)
            .orderBy(sort_cols, ascending=ascending)
            .limit(num_rows)
        )
        sorted_events = F.sort_array(F.collect_list(F.struct(*sort_cols)), ascending)
        ranked = top_rows.agg(sorted_events.alias("events")).select(
            F.posexplode("events")
        )
        return ranked.selectExpr(f"'{side}' AS side", "pos + 1 AS place", "col.*")

    earliest = filter_date_range(
        events, None, max(event_dates[:num_rows], default=None)
    )
    latest = filter_date_range(events, min(event_dates[-num_rows:], default=None), None)
    return take_top_n("head", earliest, ascending=True).union(
        take_top_n("tail", latest, ascending=False)
    )


def feed_validation_status(launch_date: date) -> Column:
    """Return a feed row's rejection reason, or 'ok'. Profile values are not validated."""
    is_valid_action = F.coalesce(F.col("action").isin("view", "like"), F.lit(False))
    return (
        F.when(_is_time_out_of_range(launch_date), "bad_time")
        .when(~is_valid_action, "bad_action")
        .when(F.isnull("post_id"), "no_post")
        .otherwise(STATUS_OK)
    )


def message_validation_status(launch_date: date) -> Column:
    """Return a message's rejection reason, or 'ok'."""
    return (
        F.when(_is_time_out_of_range(launch_date), "bad_time")
        .when(F.isnull("receiver_id"), "no_receiver")
        .otherwise(STATUS_OK)
    )


def _is_time_out_of_range(launch_date: date) -> Column:
    return (F.col("time") < start_of_day(launch_date)) | (
        F.col("time") > F.col("loaded_at")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each extract line into a ``status`` and, if the status is 'ok', typed fields.

    The other statuses are 'header', 'bad_shape' (null line, unknown service or wrong field
    count) and 'bad_value' (malformed ID or timestamp, or missing user ID or timestamp).
    Malformed input never raises an error.
    """
    parsers = {
        "user_id": _parse_id,
        "post_id": _parse_id,
        "receiver_id": _parse_id,
        "action": lambda text: text,
        "event_time": _parse_time,
    }
    fields = F.col("fields")
    text = F.col("text")
    typed = F.col("typed")
    parsed = (
        lines.withColumn("fields", F.split("line", "\t"))
        .withColumn(
            "text", F.struct(*(_extract_field(name).alias(name) for name in parsers))
        )
        .withColumn(
            "typed",
            F.struct(*(parse(text[c]).alias(c) for c, parse in parsers.items())),
        )
    )

    expected_count = _lookup_by_service(
        {service: len(names) for service, names in EXPORT_FIELDS.items()}
    )
    has_invalid_value = typed["user_id"].isNull() | typed["event_time"].isNull()
    for optional_field in ("post_id", "receiver_id"):
        has_invalid_value |= (
            text[optional_field].isNotNull() & typed[optional_field].isNull()
        )
    status = (
        F.when(F.get(fields, 0) == "user_id", "header")
        .when(
            F.coalesce(F.array_size(fields) != expected_count, F.lit(True)), "bad_shape"
        )
        .when(has_invalid_value, "bad_value")
        .otherwise(STATUS_OK)
    )
    value_cols = (
        F.when(F.col("status") == STATUS_OK, typed[name]).alias(name)
        for name in parsers
    )
    return parsed.withColumn("status", status).select(
        *lines.columns, "status", *value_cols
    )


def _extract_field(name: str) -> Column:
    """Return a field's raw text, or null if it is the null marker or the service lacks it."""
    field_indices = {
        s: names.index(name) for s, names in EXPORT_FIELDS.items() if name in names
    }
    return F.nullif(
        F.get("fields", _lookup_by_service(field_indices)), F.lit(NULL_MARKER)
    )


def _lookup_by_service(mapping: dict[str, int]) -> Column:
    return F.coalesce(
        *(F.when(F.col("service") == s, value) for s, value in mapping.items())
    )


def _parse_id(text: Column) -> Column:
    return F.when(text.rlike(_ID_PATTERN), text.try_cast("bigint"))


def _parse_time(text: Column) -> Column:
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )
