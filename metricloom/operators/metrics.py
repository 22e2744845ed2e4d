"""Product metric definitions shared by reports, alerts, models and streams."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Metric:
    """A count of events matching a SQL predicate, or of distinct ids among them."""

    where: str
    distinct: str | None = None


Metrics = Mapping[str, Metric]

ROWS = Metric("true")
USERS = Metric("true", distinct="user_id")
VIEWS = Metric("action = 'view'")
LIKES = Metric("action = 'like'")
LIKERS = Metric(LIKES.where, distinct="user_id")
FEED_USERS = Metric("service = 'feed'", distinct="user_id")
ACTIVE_POSTS = Metric("true", distinct="post_id")
MESSAGES = Metric("service = 'messenger'")
MESSENGER_USERS = Metric(MESSAGES.where, distinct="user_id")
FEED_ACTIVITY = Metric("action IS NOT NULL")
MESSAGE_ACTIVITY = Metric("receiver_id IS NOT NULL")
ACTIVITY = Metric(f"{FEED_ACTIVITY.where} OR {MESSAGE_ACTIVITY.where}")

ENGAGEMENT = {"views": VIEWS, "likes": LIKES}
FEED_KPIS = {"dau": FEED_USERS, **ENGAGEMENT}
APP_KPIS = {
    "dau_feed": FEED_USERS,
    "dau_messenger": MESSENGER_USERS,
    **ENGAGEMENT,
    "active_posts": ACTIVE_POSTS,
    "messages_sent": MESSAGES,
}
MONITORED = {
    "feed_users": FEED_USERS,
    **ENGAGEMENT,
    "messenger_users": MESSENGER_USERS,
    "messages": MESSAGES,
}


def aggregate_metrics(
    events: DataFrame, keys: Sequence[str], metrics: Metrics
) -> DataFrame:
    """Compute exact metric counts in a single scan, returning one row per key that has events.

    For distinct counts, events are pre-aggregated by key and id. This collapses a heavy user's
    rows before the shuffle and spreads a hot key across its ids. Metrics on the same id column
    share those rows and plain counts reuse them, whereas ``count_distinct`` would duplicate every
    event once per metric.
    """
    if not any(metric.distinct for metric in metrics.values()):
        count_exprs = [
            F.expr(f"count_if({m.where}) AS {name}") for name, m in metrics.items()
        ]
        return events.groupBy(*keys).agg(*count_exprs)

    total_exprs = [
        (
            f"count_if({name} > 0 AND counted_id IS NOT NULL) AS {name}"
            if metric.distinct
            else f"sum({name}) AS {name}"
        )
        for name, metric in metrics.items()
    ]
    return (
        aggregate_metrics_per_id(events, keys, metrics)
        .groupBy(*keys)
        .agg(*map(F.expr, total_exprs))
    )


def aggregate_metrics_per_id(
    events: DataFrame, keys: Sequence[str], metrics: Metrics
) -> DataFrame:
    """Count each metric's events by key and ``counted_id``. The keys may include ``id_column``."""
    id_columns = list(dict.fromkeys(m.distinct for m in metrics.values() if m.distinct))
    scoped_metrics = {
        name: Metric(
            f"id_column = {id_columns.index(m.distinct or id_columns[0])} AND ({m.where})"
        )
        for name, m in metrics.items()
    }
    return aggregate_metrics(
        explode_ids(events, id_columns), [*keys, "counted_id"], scoped_metrics
    )


def sum_by(rows: DataFrame, keys: Sequence[str], counters: Sequence[str]) -> DataFrame:
    """Sum the counter columns by key, preserving their names."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in counters)
    )


def explode_ids(events: DataFrame, id_exprs: Sequence[str]) -> DataFrame:
    """Emit one row per event and id expression, with ``counted_id`` and its index ``id_column``."""
    if len(id_exprs) == 1:
        return events.selectExpr("*", "0 AS id_column", f"{id_exprs[0]} AS counted_id")
    return events.selectExpr(
        "*", f"posexplode(array({', '.join(id_exprs)})) AS (id_column, counted_id)"
    )
