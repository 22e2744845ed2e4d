"""DuckDB SQL equivalents of the queries in ``plans.loading``."""

from metricloom.plans.shared_sql import DIMENSIONS, LIKES, LOG_CTES, VIEWS

_MESSAGE_COUNTS = """
sent AS (
    SELECT event_date, user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM messages WHERE receiver_id IS NOT NULL GROUP BY ALL
),
received AS (
    SELECT event_date, receiver_id AS user_id,
           count(*) AS messages_received, count(DISTINCT messages.user_id) AS users_received
    FROM messages WHERE receiver_id IS NOT NULL GROUP BY event_date, receiver_id
),
message_counts AS (
    SELECT event_date, user_id, coalesce(COLUMNS('_(sent|received)$'), 0)
    FROM sent FULL JOIN received USING (event_date, user_id)
)"""

_USER_ACTIVITY = f"""{_MESSAGE_COUNTS},
feed_side AS (
    SELECT event_date, user_id, gender, age, os, {VIEWS} AS views, {LIKES} AS likes
    FROM feed GROUP BY ALL
),
messenger_side AS (
    FROM message_counts
    LEFT JOIN (SELECT DISTINCT user_id, gender, age, os FROM log) USING (user_id)
),
user_activity AS (
    SELECT coalesce(f.event_date, m.event_date) AS event_date,
           coalesce(f.user_id, m.user_id) AS user_id,
           coalesce(f.gender, m.gender) AS gender,
           coalesce(f.age, m.age) AS age,
           coalesce(f.os, m.os) AS os,
           coalesce(COLUMNS('views|likes|_sent|_received'), 0)
    FROM feed_side f FULL JOIN messenger_side m
      ON f.event_date = m.event_date AND f.user_id = m.user_id
     AND f.gender IS NOT DISTINCT FROM m.gender
     AND f.age IS NOT DISTINCT FROM m.age
     AND f.os IS NOT DISTINCT FROM m.os
)"""

_SLICES = f"""{_USER_ACTIVITY},
slices AS (
    SELECT event_date, dimension, dimension_value,
           sum(COLUMNS('views|likes|_sent|_received'))::BIGINT
    FROM (SELECT *, {DIMENSIONS} FROM user_activity) GROUP BY ALL
)"""

ETL_DAILY_SLICES = (
    f"WITH {LOG_CTES}, {_SLICES} FROM slices WHERE event_date = '2023-09-17'"
)

BACKFILL_DAILY_SLICES = f"WITH {LOG_CTES}, {_SLICES} FROM slices"

_BY_YESTERDAYS_LOAD = "WHERE loaded_at <= TIMESTAMPTZ '2023-09-17 03:00:00+00'"

PUBLISH_SLICE_TABLE = f"""
(
    WITH feed_actions AS (FROM feed_actions {_BY_YESTERDAYS_LOAD}),
    message_actions AS (FROM message_actions {_BY_YESTERDAYS_LOAD}), {LOG_CTES}, {_SLICES}
    FROM slices WHERE event_date < '2023-09-16'
)
UNION ALL
(WITH {LOG_CTES}, {_SLICES} FROM slices WHERE event_date IN ('2023-09-16', '2023-09-17'))
"""

RESTATE_LATE_SLICES = f"""
WITH {LOG_CTES}
SELECT event_date, dimension, dimension_value, {VIEWS} AS views, {LIKES} AS likes,
       count(receiver_id) AS messages_sent,
       count(*) FILTER (loaded_at > event_date + INTERVAL 27 HOURS) AS late_rows,
       CASE late_rows WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END
           AS outcome
FROM (SELECT *, {DIMENSIONS} FROM log)
GROUP BY event_date, dimension, dimension_value
"""

INGEST_FEED_ACTIONS = f"""
WITH {LOG_CTES}
SELECT event_date,
       CASE WHEN time < '2023-07-03' OR time > loaded_at THEN 'bad_time'
            WHEN action IS NULL OR action NOT IN ('view', 'like') THEN 'bad_action'
            WHEN post_id IS NULL THEN 'no_post'
            ELSE 'ok' END AS status,
       count(*) AS row_count, count(DISTINCT user_id) AS users,
       min(time) AS first_time, max(time) AS last_time
FROM feed GROUP BY ALL
"""

INGEST_MESSAGE_ACTIONS = f"""
WITH {LOG_CTES}
SELECT date_trunc('month', loaded_at)::DATE AS load_month, event_date,
       CASE WHEN time < '2023-07-03' OR time > loaded_at THEN 'bad_time'
            WHEN receiver_id IS NULL THEN 'no_receiver'
            ELSE 'ok' END AS status,
       count(*) AS row_count,
       count(DISTINCT user_id) AS senders, count(DISTINCT receiver_id) AS receivers
FROM messages GROUP BY ALL
"""

INGEST_AUDIT = f"""
WITH {LOG_CTES}
SELECT service, loaded_at::DATE AS load_date, count(*) AS rows_read,
       count(*) FILTER (
           time BETWEEN '2023-07-03' AND loaded_at
           AND (receiver_id IS NOT NULL OR action IN ('view', 'like') AND post_id IS NOT NULL)
       ) AS rows_stored,
       rows_read - rows_stored AS rows_quarantined, true AS is_intact
FROM log GROUP BY service, load_date
"""

INGEST_STRAGGLERS = """
SELECT loaded_at::DATE AS load_date,
       count(*) FILTER (loaded_at <= time::DATE + INTERVAL 27 HOUR) AS rows_at_first,
       count(*) - rows_at_first AS rows_recovered, true AS is_intact
FROM feed_actions GROUP BY load_date
"""

PARSE_EXPORT_LINES = r"""
WITH split AS (
    SELECT line_id, service,
           [nullif(field, '\N') FOR field IN string_split(line, chr(9))] AS fields
    FROM export_lines
),
typed AS (
    SELECT *,
           [try_cast(regexp_extract(field, '^[0-9]+$') AS BIGINT) FOR field IN fields] AS ids,
           try_strptime(fields[-1], '%Y-%m-%d %H:%M:%S') AS time
    FROM split
),
judged AS (
    SELECT *,
           CASE WHEN fields[1] = 'user_id' THEN 'header'
                WHEN (service, coalesce(len(fields), 0)) NOT IN (('feed', 4), ('messenger', 3))
                    THEN 'bad_shape'
                WHEN ids[1] IS NOT NULL AND (ids[2] IS NOT NULL OR fields[2] IS NULL)
                     AND year(time) BETWEEN 1970 AND 9999
                     AND strftime(time, '%Y-%m-%d %H:%M:%S') = fields[-1] THEN 'ok'
                ELSE 'bad_value' END AS status
    FROM typed
)
SELECT line_id, service, status,
       if(status = 'ok', ids[1], NULL) AS user_id,
       if(status = 'ok' AND service = 'feed', ids[2], NULL) AS post_id,
       if(status = 'ok' AND service = 'messenger', ids[2], NULL) AS receiver_id,
       if(status = 'ok' AND service = 'feed', fields[3], NULL) AS action,
       if(status = 'ok', time, NULL) AS event_time
FROM judged
"""

UPSERT_FIRST_SEEN = f"""
WITH {LOG_CTES},
sightings AS (
    SELECT 'feed_user' AS entity, user_id AS entity_id, time FROM feed
    UNION ALL SELECT 'messenger_user', user_id, time FROM messages
    UNION ALL SELECT 'post', post_id, time FROM feed WHERE post_id IS NOT NULL
)
SELECT entity, entity_id, min(time) AS first_seen, max(time) AS last_seen, count(*) AS row_count
FROM sightings GROUP BY ALL
"""

UPSERT_USER_PROFILES = f"""
WITH {LOG_CTES}
SELECT user_id, gender, age, os,
       min(time) AS first_seen, max(time) AS last_seen, count(*) AS row_count
FROM log GROUP BY ALL
"""

USER_PROFILES = f"""
WITH {LOG_CTES}
SELECT user_id, gender, age, os,
       bool_or(service = 'feed') AS in_feed, bool_or(service = 'messenger') AS in_messenger,
       count(*) OVER (PARTITION BY user_id) AS profile_count
FROM log GROUP BY user_id, gender, age, os
"""

USER_MESSAGE_COUNTS = f"WITH {LOG_CTES}, {_MESSAGE_COUNTS} FROM message_counts"

USER_DAILY_ACTIVITY = f"WITH {LOG_CTES}, {_USER_ACTIVITY} FROM user_activity"

FEED_HEAD_TAIL = f"""
WITH {LOG_CTES},
numbered AS (
    SELECT *, count(*) OVER () AS total,
           row_number() OVER (ORDER BY time, user_id, post_id NULLS FIRST, action NULLS FIRST) AS n
    FROM feed
),
placed AS (
    SELECT *, unnest(['head', 'tail']) AS side, unnest([n, total + 1 - n]) AS place FROM numbered
)
SELECT side, place::INT AS place, user_id, post_id, action, time AS event_time, event_date
FROM placed WHERE place <= 5
"""
