"""DuckDB reference queries for ``plans.monitoring``."""

from metricloom.plans.shared_sql import (
    LOG_CTES,
    MONITORED_METRICS_SQL,
    format_pct_change_sql,
    format_count_sql,
    build_anomaly_cte,
    build_series_cte,
)

_HISTORY = build_series_cte("log", "2023-07-03", "2023-09-18")
_DIRECTION = "['down', 'none', 'up'][2 + sign(value - previous)]"

ANOMALY_ALERTS = f"""
WITH {LOG_CTES}, {build_series_cte("log", "2023-09-17", "2023-09-18 11:00:00")}, {build_anomaly_cte("metric")}
SELECT metric, bucket_start, value, low, up, is_alert, change_pct, {_DIRECTION} AS direction
FROM judged WHERE bucket_start = '2023-09-18 10:45:00'
"""

NOTIFICATION_OUTBOX = f"""
WITH {LOG_CTES}, {_HISTORY}, {build_anomaly_cte("metric")}
SELECT DISTINCT coalesce(nullif(channel, ''), 'default') AS channel, 'alert' AS kind,
       bucket_start, metric,
       concat_ws(
           repeat(chr(10), 2),
           strftime(bucket_start, '%H:%M - ')
               || strftime(bucket_start + INTERVAL 15 MINUTES, '%H:%M'),
           metric || ': ' || {format_count_sql("value")},
           'period ago: ' || {format_pct_change_sql("value", "previous")}
               || CASE WHEN previous IN (0, value) THEN ''
                       ELSE ' ' || chr(if(value > previous, 11014, 11015)) || chr(65039) END
       ) AS body
FROM judged LEFT JOIN alert_rules USING (metric) WHERE is_alert
"""

BUCKET_METRICS_15M = f"""
WITH {LOG_CTES}
SELECT bucket_start, event_date, strftime(bucket_start, '%H:%M') AS hour_minute, {MONITORED_METRICS_SQL}
FROM log WHERE time < '2023-09-18 11:00:00'
GROUP BY bucket_start, event_date HAVING count(DISTINCT service) = 2
"""

ANOMALY_BANDS = f"""
WITH {LOG_CTES}, {_HISTORY}, {build_anomaly_cte("metric")}
SELECT * EXCLUDE (previous, recent) FROM judged
"""

CITY_ANOMALY_FLAGS = f"""
WITH {LOG_CTES},
hours AS (
    SELECT city_id,
           unnest(range(TIMESTAMP '2023-07-03', TIMESTAMP '2023-09-18', INTERVAL 1 HOUR)) AS hour
    FROM (SELECT DISTINCT city_id FROM log WHERE city_id IS NOT NULL)
),
series AS (
    UNPIVOT (
        SELECT city_id, hour AS bucket_start, {MONITORED_METRICS_SQL}
        FROM hours
        LEFT JOIN (SELECT *, date_trunc('hour', time) AS hour FROM log) USING (city_id, hour)
        GROUP BY city_id, hour
    ) ON COLUMNS(* EXCLUDE (city_id, bucket_start)) INTO NAME metric VALUE value
), {build_anomaly_cte("city_id, metric")}
SELECT city_id, metric, bucket_start AS hour_start, value, low, up,
       if(value > up, 'above', 'below') AS side
FROM judged WHERE is_alert
"""

CITY_ALERT_INCIDENTS = f"""
WITH runs AS (
    SELECT *, hour_start - to_hours(dense_rank() OVER (PARTITION BY city_id ORDER BY hour_start))
                  AS run
    FROM ({CITY_ANOMALY_FLAGS})
)
SELECT city_id, min(hour_start) AS incident_start,
       max(hour_start) + INTERVAL 1 HOUR AS incident_end,
       count(*) FILTER (side = 'above') AS alerts_above,
       count(*) FILTER (side = 'below') AS alerts_below,
       string_agg(DISTINCT metric, ', ' ORDER BY metric) AS metrics
FROM runs GROUP BY city_id, run
"""

LATEST_POINTS_PER_CITY = f"""
WITH {LOG_CTES},
points AS (
    SELECT city_id, service, bucket_start, count(*) AS value
    FROM log WHERE city_id IS NOT NULL AND time < '2023-09-18 11:00:00' GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER w::INT AS place, lead(value) OVER w AS previous
    FROM points WINDOW w AS (PARTITION BY city_id, service ORDER BY bucket_start DESC)
)
SELECT * EXCLUDE previous, value / previous * 100 - 100 AS change_pct, {_DIRECTION} AS direction,
       date_diff('minute', bucket_start, TIMESTAMP '2023-09-18 11:07:00') - 15 AS age_minutes
FROM placed WHERE place <= 2
"""

ALERT_RULE_REPLAY = f"""
WITH {LOG_CTES}, {_HISTORY},
rules AS (
    SELECT rule_id, metric, coalesce(iqr_factor, 4) AS a, coalesce(lookback, 5) AS n
    FROM alert_rules WHERE n >= 1 AND a >= 0 AND isfinite(a)
),
quartiles AS (
    SELECT *, if(count(*) OVER w = n, quantile_cont(value, [0.25, 0.75]) OVER w, NULL) AS q
    FROM series JOIN rules USING (metric)
    WINDOW w AS (PARTITION BY rule_id ORDER BY bucket_start
                 ROWS BETWEEN n PRECEDING AND 1 PRECEDING)
),
banded AS (
    SELECT *, avg(q[1] - a * (q[2] - q[1])) OVER w AS low,
              avg(q[2] + a * (q[2] - q[1])) OVER w AS up
    FROM quartiles WINDOW w AS (PARTITION BY rule_id ORDER BY bucket_start ROWS n // 2 PRECEDING)
)
SELECT rule_id, bucket_start::DATE AS event_date, count(low) AS judged,
       count(*) FILTER (value > up) AS alerts_above, count(*) FILTER (value < low) AS alerts_below
FROM banded GROUP BY ALL
"""

ALERT_LATE_DATA_AUDIT = f"""
WITH {LOG_CTES},
counted AS (
    SELECT bucket_start, loaded_at,
           CASE WHEN service = 'messenger' THEN 'messages'
                WHEN action IN ('view', 'like') THEN action || 's' END AS metric
    FROM log
),
polls AS (
    SELECT poll, unnest(['views', 'likes', 'messages']) AS metric
    FROM range(TIMESTAMP '2023-07-03', TIMESTAMP '2023-09-18', INTERVAL 15 MINUTES) t(poll)
),
looks AS (
    SELECT *, unnest(generate_series(poll - INTERVAL 2 HOURS, poll, INTERVAL 15 MINUTES))
                  AS bucket_start
    FROM (SELECT *, unnest([false, true]) AS is_final FROM polls)
),
series AS (
    SELECT metric, poll, is_final, bucket_start,
           count(loaded_at) FILTER (is_final OR loaded_at <= poll + INTERVAL 15 MINUTES) AS value
    FROM looks LEFT JOIN counted USING (metric, bucket_start)
    WHERE bucket_start >= '2023-07-03' GROUP BY metric, poll, is_final, bucket_start
), {build_anomaly_cte("metric, poll, is_final")}
SELECT metric, bucket_start,
       max(value) FILTER (NOT is_final) AS polled_value,
       max(value) FILTER (is_final) AS final_value,
       CASE WHEN bool_and(is_alert) THEN 'confirmed'
            WHEN bool_or(is_alert AND is_final) THEN 'missed'
            ELSE 'false_alarm' END AS verdict
FROM judged WHERE bucket_start = poll GROUP BY metric, bucket_start HAVING bool_or(is_alert)
"""

ARRIVAL_DELAY_DAILY = f"""
WITH {LOG_CTES}
SELECT service, event_date, count(*) AS row_count,
       count(*) FILTER (time > loaded_at) AS ahead_of_clock,
       count(*) FILTER (loaded_at > bucket_start + INTERVAL 20 MINUTES) AS missed_bucket,
       count(*) FILTER (loaded_at > event_date + INTERVAL 27 HOURS) AS missed_nightly_load,
       max(floor(epoch(loaded_at)) - floor(epoch(time)))::BIGINT AS max_delay_seconds
FROM log GROUP BY ALL
"""

DAILY_PEAK_LOAD = f"""
WITH {LOG_CTES},
buckets AS (
    SELECT event_date, bucket_start, count(*) AS activity, count(DISTINCT user_id) AS users
    FROM log WHERE action IS NOT NULL OR receiver_id IS NOT NULL GROUP BY ALL
)
SELECT *, activity / sum(activity) OVER (PARTITION BY event_date) AS day_share,
       row_number() OVER (PARTITION BY event_date ORDER BY activity DESC, bucket_start)::INT
           AS place
FROM buckets QUALIFY place <= 3
"""
