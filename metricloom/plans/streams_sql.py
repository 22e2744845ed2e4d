"""DuckDB reference queries for ``plans.streams``, each run as one batch over the full logs."""

from metricloom.plans.shared_sql import (
    FEED_USERS,
    LIKES,
    LOG_CTES,
    MONITORED_METRICS_SQL,
    EXPERIMENT_UNIT_CTES,
    VIEWS,
    round_half_even_sql,
    build_anomaly_cte,
    build_series_cte,
)

_DEADLINE = "bucket_start + INTERVAL 20 MINUTES"

STREAM_BUCKET_METRICS = f"WITH {LOG_CTES} SELECT bucket_start, {MONITORED_METRICS_SQL} FROM log GROUP BY ALL"

STREAM_DAILY_FEED_KPIS = f"""
WITH {LOG_CTES},
daily AS (
    SELECT city_id, event_date, {FEED_USERS} AS dau, count(DISTINCT post_id) AS active_posts,
           {VIEWS} AS views, {LIKES} AS likes
    FROM feed WHERE city_id IS NOT NULL GROUP BY ALL
)
SELECT *, {round_half_even_sql("1000 * likes", "views")} / 1000 AS ctr FROM daily
"""

STREAM_NEW_USERS = f"""
WITH {LOG_CTES}
SELECT service, event_date, count(*) AS new_users
FROM (SELECT service, min(event_date) AS event_date FROM log GROUP BY service, user_id)
GROUP BY ALL
"""

STREAM_EXPERIMENT_MONITOR = f"""
WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES}
SELECT experiment_id, arm, count(*) AS users,
       sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
       sum(likes) / nullif(sum(views), 0) AS global_ctr,
       avg(likes / nullif(views, 0)) AS mean_ctr, stddev_samp(likes / nullif(views, 0)) AS sd_ctr
FROM units GROUP BY ALL
"""

STREAM_CLOSED_BUCKETS = f"""
WITH {LOG_CTES}
SELECT bucket_start, count(*) AS row_count, {FEED_USERS} AS feed_users,
       {VIEWS} AS views, {LIKES} AS likes
FROM feed
WHERE loaded_at <= {_DEADLINE} AND {_DEADLINE} < (SELECT max(loaded_at) FROM feed)
GROUP BY ALL
"""

STREAM_ANOMALY_ALERTS = f"""
WITH {LOG_CTES},
on_time AS (FROM log WHERE loaded_at <= {_DEADLINE}),
{build_series_cte("on_time", "2023-07-03", "2023-09-18")}, {build_anomaly_cte("metric")}
SELECT metric, bucket_start, value, low, up, change_pct FROM judged WHERE is_alert
"""

STREAM_POLLED_ALERTS = f"""
WITH {LOG_CTES},
looks AS (
    SELECT poll, unnest(generate_series(poll - INTERVAL 2 HOURS, poll, INTERVAL 15 MINUTES))
                     AS bucket_start
    FROM range(TIMESTAMP '2023-07-03', TIMESTAMP '2023-09-18', INTERVAL 15 MINUTES) t(poll)
),
series AS (
    UNPIVOT (
        SELECT poll, looks.bucket_start, {MONITORED_METRICS_SQL}
        FROM looks LEFT JOIN log
          ON log.bucket_start = looks.bucket_start AND loaded_at <= poll + INTERVAL 15 MINUTES
        WHERE looks.bucket_start >= '2023-07-03' GROUP BY ALL
    ) ON COLUMNS(* EXCLUDE (poll, bucket_start)) INTO NAME metric VALUE value
), {build_anomaly_cte("metric, poll")}
SELECT metric, bucket_start, value, low, up, is_alert FROM judged WHERE bucket_start = poll
"""
