"""DuckDB SQL equivalents of the queries in ``plans.forecasts``."""

from metricloom.plans.shared_sql import FEED_USERS, LOG_CTES, snap_to_zero_sql

# Each city's active days, and its zero-filled series over the 70 training days, indexed by ``t``.
_ACTIVITY = """
active_days AS (
    SELECT city_id, event_date, event_date - DATE '2023-07-03' AS t, count(*) AS activity
    FROM log
    WHERE city_id IS NOT NULL AND (action IS NOT NULL OR receiver_id IS NOT NULL)
      AND event_date BETWEEN '2023-07-03' AND '2023-09-10'
    GROUP BY ALL
),
series AS (
    SELECT city_id, t, coalesce(activity, 0) AS y
    FROM (SELECT city_id, unnest(range(70)) AS t FROM (SELECT DISTINCT city_id FROM active_days))
    LEFT JOIN active_days USING (city_id, t)
)"""

# Each fold trains on the index range ``[start, cut)`` and tests on the next seven indices.
_FOLDS = """
folds AS (
    SELECT fold::INT AS fold, 7 + 7 * fold AS cut,
           unnest(['expanding', 'rolling']) AS window_type, unnest([0, 7 * fold]) AS start
    FROM range(9) t(fold)
)"""

FORECAST_INPUT_FRAME = f"""
WITH {LOG_CTES},
history AS (
    SELECT city_id, event_date, false AS is_future, {FEED_USERS} AS dau,
           count(action) AS feed_activity, count(receiver_id) AS message_activity,
           feed_activity + message_activity AS total_activity,
           (event_date BETWEEN '2023-08-12' AND '2023-08-20')::INT AS event_flag
    FROM log WHERE city_id IS NOT NULL AND event_date <= '2023-09-10'
    GROUP BY city_id, event_date HAVING count(DISTINCT service) = 2
)
FROM history
UNION ALL BY NAME
SELECT city_id, last_day + unnest(range(1, 31))::INT AS event_date,
       true AS is_future, 0 AS event_flag
FROM (SELECT city_id, max(event_date) AS last_day FROM history GROUP BY city_id)
"""

DAMPED_TREND_FIT = f"""
WITH RECURSIVE {LOG_CTES}, {_ACTIVITY},
lines AS (
    SELECT city_id, regr_intercept(y, t) AS global_level, regr_slope(y, t) AS global_slope
    FROM series GROUP BY city_id
),
remainders AS (
    SELECT city_id, t, y - global_level - global_slope * t AS r
    FROM series JOIN lines USING (city_id)
),
smoothed(city_id, alpha, beta, t, l, b, sse) AS (
    SELECT city_id, alpha, unnest(range(1, 10, 2)) / 10, 0, 0e0, 0e0, 0e0
    FROM (SELECT city_id, unnest(range(1, 10, 2)) / 10 AS alpha FROM lines)
    UNION ALL
    SELECT city_id, alpha, beta, t + 1, f + alpha * (r - f), 0.8 * b + alpha * beta * (r - f),
           sse + (r - f) ** 2
    FROM (SELECT *, l + 0.8 * b AS f FROM smoothed JOIN remainders USING (city_id, t))
),
finished AS (SELECT *, min(sse) OVER (PARTITION BY city_id) AS best FROM smoothed WHERE t = 70)
SELECT city_id, alpha, beta,
       {snap_to_zero_sql("global_level")} AS global_level, {snap_to_zero_sql("global_slope")} AS global_slope,
       {snap_to_zero_sql("l")} AS local_level, {snap_to_zero_sql("b")} AS local_slope, {snap_to_zero_sql("sse")} AS sse
FROM finished JOIN lines USING (city_id)
WHERE finished.sse - best <= 1e-9 * (1 + best)
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY alpha, beta) = 1
"""

BACKTEST_SPLITS = f"""
WITH {LOG_CTES}, {_ACTIVITY}, {_FOLDS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY event_date) - 1 AS place
    FROM active_days
)
SELECT city_id, window_type, fold,
       min(event_date) AS train_start, max(event_date) FILTER (place < cut) AS train_end,
       min(event_date) FILTER (place >= cut) AS test_start, max(event_date) AS test_end,
       count(*) FILTER (place < cut)::INT AS train_days,
       sum(activity) FILTER (place < cut)::BIGINT AS train_activity,
       sum(activity) FILTER (place >= cut)::BIGINT AS test_activity
FROM numbered JOIN folds ON place BETWEEN start AND cut + 6
GROUP BY city_id, window_type, fold HAVING count(*) FILTER (place >= cut) = 7
"""

BACKTEST_BASELINE_SCORES = f"""
WITH {LOG_CTES}, {_ACTIVITY}, {_FOLDS},
training AS (
    SELECT *, y - lag(y) OVER (PARTITION BY city_id, window_type, fold ORDER BY t) AS change
    FROM series JOIN folds ON t >= start AND t < cut
),
scales AS (SELECT city_id, window_type, avg(change ** 2) AS scale FROM training GROUP BY ALL),
guesses AS (
    SELECT city_id, window_type, cut,
           unnest(['last_value', 'train_mean']) AS baseline, unnest([max_by(y, t), avg(y)]) AS f
    FROM training GROUP BY city_id, window_type, cut
)
SELECT city_id, baseline, window_type,
       avg(abs(y - f)) AS mae, avg((y - f) ** 2) AS mse,
       avg(abs(y - f) / nullif(y, 0)) AS mape, avg(2 * abs(y - f) / nullif(y + f, 0)) AS smape,
       sum(abs(y - f)) / nullif(sum(y), 0) AS wmape, sqrt(mse / nullif(max(scale), 0)) AS rmsse
FROM guesses JOIN series USING (city_id) JOIN scales USING (city_id, window_type)
WHERE t BETWEEN cut AND cut + 6 GROUP BY city_id, baseline, window_type
"""
