"""Format report rows and alerts as messages and route them to channels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.clock import (
    DAY,
    QUARTER_HOUR,
    bucket_start_from_number,
    shift_timestamp,
)
from metricloom.functions.text import (
    change_text,
    change_with_arrow,
    count_text,
    day_label,
    hour_minute,
    ratio_text,
)
from metricloom.operators.series import value_at_day_offset

DEFAULT_CHANNEL = "default"

# One section per app report message. Each maps metric column -> label, in display order.
APP_SECTIONS = {
    "Audience": {
        "dau_feed": "DAU feed",
        "dau_messenger": "DAU messenger",
        "new_users_feed": "New feed users",
        "new_users_messenger": "New messenger users",
    },
    "Activity": {
        "views": "Views",
        "likes": "Likes",
        "ctr": "CTR",
        "active_posts": "Active posts",
        "new_posts": "New posts",
        "messages_sent": "Messages sent",
    },
}


def format_feed_summary() -> Column:
    """Format a row of ``compute_feed_kpis`` output as the feed report text."""
    return F.format_string(
        "Key feed metrics for %s\n\nDAU: %s\nViews: %s\nLikes: %s\nCTR: %s",
        day_label("event_date"),
        *(count_text(F.col(name)) for name in ("dau", "views", "likes")),
        ratio_text(F.col("ctr")),
    )


def format_app_summaries(kpis: DataFrame) -> DataFrame:
    """Format ``compute_app_kpis`` output as one message ``body`` per date and ``kind``."""
    stack_rows = [
        f"'{kind}', {position}, '{label}', {name == 'ctr'}, double({name})"
        for kind, labels in APP_SECTIONS.items()
        for position, (name, label) in enumerate(labels.items())
    ]
    unpivoted = kpis.selectExpr(
        "event_date",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (kind, position, label, is_ratio, value)",
    )
    # Scale ratios to integer thousandths so that percentage changes can be rounded exactly.
    int_value = F.expr("bigint(if(is_ratio, rint(value * 1000), value))")
    lag_columns = {
        f"ago_{days}": value_at_day_offset(int_value, ["label"], -days)
        for days in (1, 7)
    }
    metric_block = F.format_string(
        "%s: %s\nday ago: %s\nweek ago: %s",
        "label",
        F.when(F.col("is_ratio"), ratio_text(F.col("value"))).otherwise(
            count_text(int_value)
        ),
        *(change_text(int_value, F.col(name)) for name in lag_columns),
    )
    formatted = unpivoted.withColumns(lag_columns).withColumn("block", metric_block)
    heading = F.format_string("%s data for %s", "kind", day_label("event_date"))
    sorted_blocks = F.sort_array(F.collect_list(F.struct("position", "block")))["block"]
    body = F.concat_ws("\n\n", heading, sorted_blocks)
    return formatted.groupBy("event_date", "kind").agg(body.alias("body"))


def build_report_messages(summaries: DataFrame, channel: str | None) -> DataFrame:
    """Build outbox rows from report summaries with ``event_date``, ``kind`` and ``body`` columns."""
    return summaries.select(
        F.lit(channel or DEFAULT_CHANNEL).alias("channel"),
        F.lit("report").alias("kind"),
        bucket_start_from_number(F.unix_date("event_date").cast("bigint"), DAY).alias(
            "period_start"
        ),
        F.col("kind").alias("subject"),
        "body",
    )


def route_to_channel(alerts: DataFrame, channel: str | None) -> DataFrame:
    """Route all alerts to ``channel``, falling back to the default channel."""
    return alerts.withColumn("channel", F.lit(channel or DEFAULT_CHANNEL))


def route_by_rules(alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """Fan out each alert to the distinct channels configured for its metric in ``rules``.

    Rules without a channel and metrics without a rule fall back to the default channel.
    """
    channel = F.coalesce(F.nullif("channel", F.lit("")), F.lit(DEFAULT_CHANNEL))
    routes = rules.select("metric", channel.alias("channel")).distinct()
    return alerts.join(routes, "metric", "left").fillna(DEFAULT_CHANNEL, ["channel"])


def build_alert_messages(
    alerts: DataFrame, dashboard_url: str | None = None
) -> DataFrame:
    """Build outbox rows for routed alerts, showing the interval, metric, value and change.

    If provided, ``dashboard_url`` is appended to each message.
    """
    return _build_alert_rows(alerts, "alert", dashboard_url)


def build_drilldown_messages(
    alerts: DataFrame, segments: DataFrame, dashboard_url: str | None
) -> DataFrame:
    """Build rows like ``build_alert_messages``, adding the top segment per drill-down dimension."""
    alert_keys = ["metric", "bucket_start"]
    top_segment_agg = F.min(F.struct("place", "dimension_value", "excess")).alias(
        "leader"
    )
    top_segments = segments.groupBy(*alert_keys, "dimension").agg(top_segment_agg)
    segment_line = F.format_string(
        "%s: %s (%+.1f)", "dimension", "leader.dimension_value", "leader.excess"
    )
    segment_summary = F.array_join(
        F.sort_array(F.collect_list(segment_line)), "\n"
    ).alias("leaders")
    enriched_alerts = alerts.join(
        top_segments.groupBy(*alert_keys).agg(segment_summary), alert_keys, "left"
    )
    return _build_alert_rows(enriched_alerts, "drilldown", dashboard_url, "leaders")


def _build_alert_rows(
    alerts: DataFrame, kind: str, dashboard_url: str | None, *detail_columns: str
) -> DataFrame:
    alert_text = F.format_string(
        "%s - %s\n\n%s: %s\n\nperiod ago: %s",
        hour_minute("bucket_start"),
        hour_minute(shift_timestamp("bucket_start", QUARTER_HOUR)),
        "metric",
        count_text(F.col("value")),
        change_with_arrow(F.col("value"), F.col("previous")),
    )
    return alerts.select(
        "channel",
        F.lit(kind).alias("kind"),
        F.col("bucket_start").alias("period_start"),
        F.col("metric").alias("subject"),
        F.concat_ws(
            "\n\n", alert_text, *detail_columns, F.lit(dashboard_url or None)
        ).alias("body"),
    )
