"""DuckDB reference queries for ``plans.reporting``."""

from metricloom.plans.shared_sql import (
    FEED_USERS,
    LIKES,
    LOG_CTES,
    MESSAGES,
    MESSENGER_USERS,
    VIEWS,
    format_pct_change_sql,
    format_count_sql,
    days,
    round_half_even_sql,
    format_thousandths_sql,
)

_CTR_THOUSANDTHS = round_half_even_sql("1000 * likes", "views")

_APP_COUNTS = f"""
    {FEED_USERS} AS dau_feed, {MESSENGER_USERS} AS dau_messenger,
    {VIEWS} AS views, {LIKES} AS likes,
    count(DISTINCT post_id) AS active_posts, {MESSAGES} AS messages_sent"""

_DEBUTS = """
user_debuts AS (SELECT service, user_id, min(event_date) AS debut FROM log GROUP BY ALL),
post_debuts AS (
    SELECT post_id, min(event_date) AS debut FROM feed WHERE post_id IS NOT NULL GROUP BY ALL
)"""

_APP_KPIS = f"""{_DEBUTS},
app_kpis AS (
    SELECT *, {_CTR_THOUSANDTHS} AS ctr,
           (SELECT count(*) FROM user_debuts WHERE debut = event_date AND service = 'feed')
               AS new_users_feed,
           (SELECT count(*) FROM user_debuts WHERE debut = event_date AND service = 'messenger')
               AS new_users_messenger,
           (SELECT count(*) FROM post_debuts WHERE debut = event_date) AS new_posts
    FROM (
        SELECT event_date, {_APP_COUNTS}
        FROM {days("2023-07-03", "2023-09-17")} LEFT JOIN log USING (event_date) GROUP BY ALL
    )
)"""

FEED_REPORT = f"""
WITH {LOG_CTES},
daily AS (
    SELECT event_date, {FEED_USERS} AS dau, {VIEWS} AS views, {LIKES} AS likes
    FROM {days("2023-09-11", "2023-09-17")} LEFT JOIN feed USING (event_date) GROUP BY ALL
)
SELECT * EXCLUDE thousandths, thousandths / 1000 AS ctr,
       CASE event_date WHEN '2023-09-17' THEN concat_ws(
           chr(10), 'Key feed metrics for Sun 17 Sep', '',
           'DAU: ' || {format_count_sql("dau")},
           'Views: ' || {format_count_sql("views")},
           'Likes: ' || {format_count_sql("likes")},
           'CTR: ' || {format_thousandths_sql("thousandths")}
       ) END AS body
FROM (SELECT *, {_CTR_THOUSANDTHS} AS thousandths FROM daily)
"""

APP_REPORT = f"""
WITH {LOG_CTES}, {_APP_KPIS}
SELECT * REPLACE (ctr / 1000 AS ctr) FROM app_kpis WHERE event_date >= '2023-09-10'
"""

APP_REPORT_MESSAGES = f"""
WITH {LOG_CTES}, {_APP_KPIS},
labels(place, kind, metric, label) AS (
    VALUES (1, 'Audience', 'dau_feed', 'DAU feed'),
           (2, 'Audience', 'dau_messenger', 'DAU messenger'),
           (3, 'Audience', 'new_users_feed', 'New feed users'),
           (4, 'Audience', 'new_users_messenger', 'New messenger users'),
           (1, 'Activity', 'views', 'Views'),
           (2, 'Activity', 'likes', 'Likes'),
           (3, 'Activity', 'ctr', 'CTR'),
           (4, 'Activity', 'active_posts', 'Active posts'),
           (5, 'Activity', 'new_posts', 'New posts'),
           (6, 'Activity', 'messages_sent', 'Messages sent')
),
compared AS (
    SELECT *, lag(value, 1) OVER w AS day_ago, lag(value, 7) OVER w AS week_ago
    FROM app_kpis UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE event_date)))
    WINDOW w AS (PARTITION BY metric ORDER BY event_date)
),
blocks AS (
    SELECT event_date, kind, place, concat_ws(
        chr(10),
        label || ': ' || if(metric = 'ctr', {format_thousandths_sql("value")}, {format_count_sql("value")}),
        'day ago: ' || {format_pct_change_sql("value", "day_ago")},
        'week ago: ' || {format_pct_change_sql("value", "week_ago")}
    ) AS block
    FROM compared JOIN labels USING (metric)
)
SELECT event_date, kind,
       kind || strftime(event_date, ' data for %a %d %b')
           || string_agg(repeat(chr(10), 2) || block, '' ORDER BY place) AS body
FROM blocks WHERE event_date >= '2023-07-10' GROUP BY event_date, kind
"""

DAILY_FEED_KPIS = f"""
WITH {LOG_CTES}, {_DEBUTS}
SELECT event_date, strftime(event_date, '%a %d %b') AS day_label,
       row_number() OVER (ORDER BY event_date DESC) AS recency,
       {FEED_USERS} AS dau, {VIEWS} AS views, {LIKES} AS likes, likes / nullif(views, 0) AS ctr,
       count(DISTINCT post_id) AS active_posts,
       (SELECT count(*) FROM post_debuts WHERE debut = event_date) AS new_posts
FROM feed GROUP BY event_date
"""

DAILY_MESSENGER_KPIS = f"""
WITH {LOG_CTES}
SELECT event_date, if(grouping(city_id) = 1, 'all', 'city') AS scope, city_id,
       count(DISTINCT user_id) AS dau, count(*) AS messages_sent
FROM messages GROUP BY GROUPING SETS ((event_date, city_id), (event_date))
"""

NEW_USERS_DAILY = f"""
WITH {LOG_CTES},
debuts AS (
    SELECT service, min(event_date) AS event_date FROM log GROUP BY service, user_id
    UNION ALL SELECT 'app', min(event_date) FROM log GROUP BY user_id
)
SELECT service, event_date, count(*) AS new_users,
       sum(count(*)) OVER (PARTITION BY service ORDER BY event_date)::BIGINT AS total_users
FROM debuts GROUP BY service, event_date
"""

KPI_CHANGES_DAY_WEEK = f"""
WITH {LOG_CTES},
daily AS (
    SELECT city_id, event_date, COLUMNS(* EXCLUDE (city_id, event_date))::DOUBLE,
           {_CTR_THOUSANDTHS} / 1000 AS ctr
    FROM (SELECT city_id, event_date, {_APP_COUNTS} FROM log WHERE city_id IS NOT NULL GROUP BY ALL)
),
points AS (
    FROM daily UNPIVOT INCLUDE NULLS
        (value FOR metric IN (COLUMNS(* EXCLUDE (city_id, event_date))))
)
SELECT p.*,
       p.value / nullif(d.value, 0) * 100 - 100 AS day_change_pct,
       p.value / nullif(w.value, 0) * 100 - 100 AS week_change_pct
FROM points p
LEFT JOIN points d
       ON d.city_id = p.city_id AND d.metric = p.metric AND d.event_date = p.event_date - 1
LEFT JOIN points w
       ON w.city_id = p.city_id AND w.metric = p.metric AND w.event_date = p.event_date - 7
"""

AUDIENCE_OVERLAP_DAILY = f"""
WITH {LOG_CTES}
SELECT event_date,
       count(DISTINCT user_id) - {MESSENGER_USERS} AS feed_only,
       count(DISTINCT user_id) - {FEED_USERS} AS messenger_only,
       {FEED_USERS} + {MESSENGER_USERS} - count(DISTINCT user_id) AS both_services,
       count(DISTINCT user_id) AS dau_app
FROM log GROUP BY event_date
"""

COHORT_ACTIVITY_WEEKLY = f"""
WITH {LOG_CTES},
members AS (
    SELECT service, user_id, date_trunc('week', min(event_date))::DATE AS cohort_week
    FROM log GROUP BY ALL
),
cohorts AS (SELECT service, cohort_week, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT service, cohort_week, ((event_date - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS active_share
FROM log JOIN members USING (service, user_id) JOIN cohorts USING (service, cohort_week)
GROUP BY service, cohort_week, weeks_since, cohort_size
"""

POST_LIFETIME_BY_COHORT = f"""
WITH {LOG_CTES},
posts AS (
    SELECT min(event_date) AS first_date, max(event_date) - min(event_date) AS lifetime,
           count(DISTINCT event_date) AS active_days
    FROM feed WHERE post_id IS NOT NULL GROUP BY post_id
)
SELECT first_date, count(*) AS new_posts, avg(lifetime) AS mean_lifetime_days,
       median(lifetime) AS median_lifetime_days, max(lifetime)::INT AS max_lifetime_days,
       avg(active_days) AS mean_active_days
FROM posts GROUP BY first_date
"""

SQL_OVER_EVENTS = f"""
WITH {LOG_CTES},
starts AS (SELECT user_id, min(event_date) AS start_date FROM feed GROUP BY user_id)
SELECT start_date, count(DISTINCT s.user_id) AS new_users,
       count(DISTINCT m.user_id) AS senders, count(m.user_id) AS messages
FROM starts s LEFT JOIN messages m ON m.user_id = s.user_id
WHERE start_date BETWEEN '2023-08-01' AND '2023-08-31' GROUP BY start_date
"""
