"""DuckDB reference queries for ``plans.campaigns``."""

from metricloom.plans.shared_sql import (
    FEED_USERS,
    LIKES,
    LOG_CTES,
    VIEWS,
    snap_to_zero_sql,
)

_CITY_KPIS = f"""
city_days AS (
    SELECT city_id,
           unnest(generate_series(DATE '2023-07-03', DATE '2023-09-17', INTERVAL 1 DAY))::DATE
               AS event_date
    FROM (SELECT DISTINCT city_id FROM feed
          WHERE city_id IS NOT NULL AND event_date BETWEEN '2023-07-03' AND '2023-09-17')
),
city_kpis AS (
    SELECT city_id, event_date, {FEED_USERS} AS dau, {VIEWS} AS views, {LIKES} AS likes
    FROM city_days LEFT JOIN feed USING (city_id, event_date) GROUP BY ALL
),
points AS (FROM city_kpis UNPIVOT (value FOR metric IN (dau, views, likes)))"""

CAMPAIGN_TOP_POSTS = f"""
WITH {LOG_CTES},
debuts AS (SELECT post_id, min(time) AS first_seen FROM feed GROUP BY post_id),
entries AS (
    SELECT campaign_id, post_id, first_seen, {LIKES} AS likes, {VIEWS} AS views,
           count(DISTINCT user_id) FILTER (action = 'like') AS likers
    FROM feed JOIN debuts USING (post_id)
    JOIN campaigns ON first_seen::DATE >= start_date AND event_date <= end_date
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY likes DESC, post_id)::INT AS place
FROM entries QUALIFY place <= 3
"""

CAMPAIGN_AUDIENCE_SPLIT = f"""
WITH {LOG_CTES},
dated AS (
    SELECT campaign_id, user_id, action,
           CASE WHEN event_date >= start_date THEN 'during'
                WHEN start_date - event_date <= end_date - start_date + 1 THEN 'before'
                ELSE 'older' END AS span
    FROM feed JOIN campaigns ON event_date <= end_date WHERE start_date <= end_date
),
audiences AS (
    SELECT campaign_id, user_id,
           CASE WHEN bool_or(span = 'before') THEN if(bool_or(span = 'during'), 'engaged', 'absent')
                ELSE if(bool_or(span = 'older'), 'returning', 'new') END AS audience
    FROM dated GROUP BY ALL
)
SELECT campaign_id, audience, count(DISTINCT user_id) AS users,
       count(*) FILTER (action = 'view' AND span = 'before') AS views_before,
       count(*) FILTER (action = 'view' AND span = 'during') AS views_during,
       count(*) FILTER (action = 'like' AND span = 'before') AS likes_before,
       count(*) FILTER (action = 'like' AND span = 'during') AS likes_during
FROM dated JOIN audiences USING (campaign_id, user_id) WHERE span <> 'older' GROUP BY ALL
"""

STANDARDIZE_SERIES = f"""
WITH {LOG_CTES}, {_CITY_KPIS},
scaling AS (
    SELECT city_id, metric, avg(value) AS train_mean, stddev_samp(value) AS train_sd,
           stddev_pop(value) AS population_sd
    FROM points WHERE event_date <= '2023-08-12' GROUP BY ALL
)
SELECT * EXCLUDE population_sd,
       (value - train_mean) / nullif(train_sd, 0) AS z_sample,
       (value - train_mean) / nullif(population_sd, 0) AS z_population,
       if(train_sd > 0, value, NULL) AS restored
FROM points JOIN scaling USING (city_id, metric)
"""

REPAIR_OUTLIER_DAYS = f"""
WITH {LOG_CTES}, {_CITY_KPIS},
marked AS (
    SELECT *, EXISTS (FROM outlier_days o WHERE outlier_date = event_date AND o.metric = p.metric)
                  AS is_outlier
    FROM points p
)
SELECT *, if(is_outlier, avg(value) OVER neighbours, value) AS repaired
FROM marked
WINDOW neighbours AS (PARTITION BY city_id, metric ORDER BY event_date
                      ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING EXCLUDE CURRENT ROW)
"""

IMPACT_INPUT_FRAME = f"""
WITH {LOG_CTES},
reached AS (
    SELECT DISTINCT campaign_id, city_id, pre_start, start_date, end_date
    FROM feed JOIN campaigns ON event_date BETWEEN pre_start AND end_date
    WHERE city_id IS NOT NULL AND pre_start < start_date AND start_date <= end_date
),
frame AS (
    SELECT *, unnest(generate_series(pre_start, end_date, INTERVAL 1 DAY))::DATE AS event_date
    FROM reached
),
app AS (SELECT event_date, count(DISTINCT post_id) AS posts FROM feed GROUP BY event_date)
SELECT campaign_id, city_id, event_date, if(event_date < start_date, 'pre', 'post') AS period,
       (event_date - start_date)::INT AS day_offset,
       {VIEWS} AS views, count(DISTINCT post_id) AS active_posts,
       coalesce(posts, 0) AS app_active_posts
FROM frame LEFT JOIN feed USING (city_id, event_date) LEFT JOIN app USING (event_date)
GROUP BY ALL
"""

LOCAL_TREND_FILTER = f"""
WITH RECURSIVE {LOG_CTES}, {_CITY_KPIS},
filtered(city_id, event_date, dau, predicted, level, slope, level_var, covariance, slope_var) AS (
    SELECT city_id, event_date, dau, NULL::DOUBLE, dau::DOUBLE, 0e0, 1e0, 0e0, 1e0
    FROM city_kpis WHERE event_date = '2023-07-03'
    UNION ALL
    SELECT city_id, event_date, dau, predicted,
           predicted + a / (a + 1) * (dau - predicted), slope + b / (a + 1) * (dau - predicted),
           a - a * a / (a + 1), b - a * b / (a + 1), c - b * b / (a + 1)
    FROM (
        SELECT k.city_id, k.event_date, k.dau, level + slope AS predicted, slope,
               level_var + 2 * covariance + slope_var + 0.1 AS a,
               covariance + slope_var AS b, slope_var + 0.001 AS c
        FROM filtered f
        JOIN city_kpis k ON k.city_id = f.city_id AND k.event_date = f.event_date + 1
    )
)
SELECT city_id, event_date, dau, {snap_to_zero_sql("predicted")} AS predicted, {snap_to_zero_sql("level")} AS level,
       {snap_to_zero_sql("slope")} AS slope, level_var
FROM filtered
"""
