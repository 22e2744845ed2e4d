"""DuckDB SQL equivalents of the queries in ``plans.experiments``."""

from metricloom.plans.shared_sql import (
    DIMENSIONS,
    LIKES,
    LOG_CTES,
    EXPERIMENT_UNIT_CTES,
    VIEWS,
    normal_p_value,
    snap_to_zero_sql,
    student_p_value,
)

# The five primes of the XXH64 hash.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_P1, _P2, _P3, _P4, _P5, _WORD = (f"{number}::UHUGEINT" for number in (*_PRIMES, 2**64))

_BUCKETS = f"""
hashed AS (
    SELECT *, list_reduce(
        range(7),
        lambda h, step: CASE step
            WHEN 0 THEN h * {_P2}
            WHEN 1 THEN ((h << 31) | (h >> 33)) % {_WORD} * {_P1}
            WHEN 2 THEN xor(h, {_P5} + 8)
            WHEN 3 THEN ((h << 27) | (h >> 37)) % {_WORD} * {_P1} + {_P4}
            WHEN 4 THEN xor(h, h >> 33) * {_P2}
            WHEN 5 THEN xor(h, h >> 29) * {_P3}
            ELSE xor(h, h >> 32) END % {_WORD},
        (user_id::HUGEINT + {2**64})::UHUGEINT % {_WORD}
    ) AS hash
    FROM units
),
buckets AS (
    SELECT experiment_id, arm, (hash % 50)::INT AS bucket, count(*) AS users,
           sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
           sum(likes) / nullif(sum(views), 0) AS bucket_ctr
    FROM hashed GROUP BY ALL
)"""


def _user_metrics_cte(keys: str) -> str:
    """Build the ``rated`` CTE, which adds all per-user metrics to ``units``."""
    return f"""
rated AS (
    SELECT *, likes / nullif(views, 0) AS ctr,
           sum(likes) OVER own / nullif(sum(views) OVER own, 0) AS arm_ctr,
           (likes + 5 * arm_ctr) / (views + 5) AS smoothed_ctr,
           sum(likes) FILTER (arm = 'control') OVER pair AS control_likes,
           nullif(sum(views) FILTER (arm = 'control') OVER pair, 0) AS control_views,
           (likes * control_views - views * control_likes) / control_views AS linearized_likes
    FROM units WINDOW own AS (PARTITION BY {keys}, arm), pair AS (PARTITION BY {keys})
)"""


def _samples_cte(keys: str, *metrics: str) -> str:
    """Build the ``samples`` CTE: one ``value`` per user and metric, with nulls for empty arms."""
    return f"""{_user_metrics_cte(keys)},
samples AS (
    SELECT {keys}, arm, unnest({list(metrics)}) AS metric,
           unnest([{", ".join(metrics)}])::DOUBLE AS value
    FROM arms LEFT JOIN rated USING ({keys}, arm)
)"""


def _welch_cte(keys: str) -> str:
    """Build the ``welch`` CTE, which runs Welch's t-test on ``samples`` per key."""
    return f"""
moments AS (
    SELECT {keys}, count(c) AS n_control, count(t) AS n_test,
           avg(c) AS mean_control, avg(t) AS mean_test,
           var_samp(c) / count(c) AS error_control, var_samp(t) / count(t) AS error_test
    FROM (SELECT *, if(arm = 'control', value, NULL) AS c, if(arm = 'test', value, NULL) AS t
          FROM samples)
    GROUP BY ALL
),
statistics AS (
    SELECT *, mean_test - mean_control AS difference,
           nullif(error_control + error_test, 0) AS error,
           difference / sqrt(error) AS t_stat,
           error ** 2 / (error_control ** 2 / (n_control - 1) + error_test ** 2 / (n_test - 1))
               AS df
    FROM moments
),
welch AS (SELECT *, {student_p_value("t_stat", "df")} AS p_value FROM statistics)"""


def _mann_whitney_cte(keys: str) -> str:
    """Build the ``mann_whitney`` CTE, which runs the Mann-Whitney U test on ``samples`` per key."""
    return f"""
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY {keys}, round(value, 12)) AS tie,
           rank() OVER (PARTITION BY {keys} ORDER BY round(value, 12) NULLS LAST)
               + (tie - 1) / 2 AS mid_rank
    FROM samples
),
rank_sums AS (
    SELECT {keys},
           count(value) FILTER (arm = 'control') AS n_control,
           count(value) FILTER (arm = 'test') AS n_test,
           count(value) AS n, nullif(n_control * n_test, 0) AS pairs,
           sum(tie * tie - 1) FILTER (value IS NOT NULL) AS ties,
           sum(mid_rank) FILTER (arm = 'test' AND value IS NOT NULL) AS rank_sum
    FROM ranked GROUP BY {keys}
),
scores AS (
    SELECT *, if(pairs > 0, rank_sum - n_test * (n_test + 1) / 2, NULL) AS u_stat,
           (abs(u_stat - pairs / 2) - 0.5)
               / sqrt(pairs / 12 * nullif(n + 1 - ties / (n * (n - 1)), 0)) AS z
    FROM rank_sums
),
mann_whitney AS (SELECT *, {normal_p_value("z")} AS p_value FROM scores)"""


_PAIR = "control_group, test_group"

LINEARIZED_AB_REPORT = f"""
WITH {LOG_CTES},
arms AS (
    SELECT *, unnest(['control', 'test']) AS arm, unnest([{_PAIR}]) AS exp_group
    FROM (VALUES (0, 3), (1, 2)) pairs({_PAIR})
),
units AS (
    SELECT {_PAIR}, arm, user_id, {LIKES} AS likes, {VIEWS} AS views
    FROM arms JOIN feed USING (exp_group)
    WHERE event_date BETWEEN '2023-07-30' AND '2023-08-05' GROUP BY ALL
), {_samples_cte(_PAIR, "ctr", "linearized_likes")}, {_welch_cte(f"{_PAIR}, metric")}
SELECT {_PAIR}, metric, n_control, n_test, difference, t_stat, df, p_value FROM welch
"""

USER_CTR = f"WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES} SELECT *, likes / nullif(views, 0) AS ctr FROM units"

GLOBAL_CTR = f"""
WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES}
SELECT experiment_id, arm, count(user_id) AS users,
       coalesce(sum(likes), 0)::BIGINT AS likes, coalesce(sum(views), 0)::BIGINT AS views,
       sum(likes) / nullif(sum(views), 0) AS global_ctr,
       avg(likes / nullif(views, 0)) AS mean_user_ctr,
       max(views) / nullif(sum(views), 0) AS top_user_share
FROM arms LEFT JOIN units USING (experiment_id, arm) GROUP BY ALL
"""

SMOOTHED_CTR = f"""
WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES}, {_user_metrics_cte("experiment_id")}
SELECT experiment_id, arm, user_id, likes, views, arm_ctr, smoothed_ctr FROM rated
"""

LINEARIZED_LIKES = f"""
WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES}, {_user_metrics_cte("experiment_id")}
SELECT experiment_id, arm, user_id, likes, views, control_likes / control_views AS control_ctr,
       {snap_to_zero_sql("likes - control_ctr * views")} AS linearized_likes
FROM rated
"""

BUCKET_CTR = f"WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES}, {_BUCKETS} FROM buckets"

DESCRIBE_BY_ARM = f"""
WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES}, {_samples_cte("experiment_id", "views", "ctr", "smoothed_ctr")}
SELECT experiment_id, arm, metric, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
       min(value) AS minimum, quantile_cont(value, 0.25) AS q25, median(value) AS median,
       quantile_cont(value, 0.75) AS q75, max(value) AS maximum
FROM samples WHERE value IS NOT NULL GROUP BY ALL
"""

HISTOGRAM_BY_ARM = f"""
WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES}, {_samples_cte("experiment_id", "ctr", "linearized_likes")},
ranges AS (
    SELECT experiment_id, metric, min(value) AS lo, max(value) AS hi
    FROM samples WHERE value IS NOT NULL GROUP BY ALL
),
binned AS (
    SELECT experiment_id, metric, arm, value,
           if(lo = hi, 0, least(19, floor(20 * (value - lo) / (hi - lo) + 1e-9)))::INT AS bin
    FROM samples JOIN ranges USING (experiment_id, metric)
),
cells AS (
    SELECT *, unnest(range(20))::INT AS bin
    FROM (SELECT *, unnest(['control', 'test']) AS arm FROM ranges)
)
SELECT experiment_id, metric, arm, bin, lo AS range_min, (hi - lo) / 20 AS bin_width,
       count(value) AS users
FROM cells LEFT JOIN binned USING (experiment_id, metric, arm, bin) GROUP BY ALL
"""

SPLIT_BALANCE_CHECK = f"""
WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES},
sizes AS (
    SELECT experiment_id,
           count(*) FILTER (arm = 'control') AS n_control, count(*) FILTER (arm = 'test') AS n_test,
           count(user_id) - count(DISTINCT user_id) AS n_both,
           (n_test - n_control) ** 2 / nullif(n_test + n_control, 0) AS chi_square
    FROM experiments LEFT JOIN units USING (experiment_id) GROUP BY experiment_id
)
SELECT *, coalesce(p_value <= 0.05, false) AS unbalanced
FROM (SELECT *, {normal_p_value("sqrt(chi_square)")} AS p_value FROM sizes)
"""

WELCH_TTEST = f"""
WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES}, {_samples_cte("experiment_id", "likes", "views", "ctr")},
{_welch_cte("experiment_id, metric")}
SELECT experiment_id, metric, n_control, n_test, mean_control, mean_test, t_stat, df, p_value
FROM welch
"""

# Sum of the normal quantiles at 97.5% (two-sided alpha of 0.05) and 80% (power).
_REACH = 1.959963984540054 + 0.8416212335729143

AB_DETECTABLE_EFFECT = f"""
WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES}, {_samples_cte("experiment_id", "likes", "views", "ctr")},
{_welch_cte("experiment_id, metric")}
SELECT experiment_id, metric, n_control, n_test,
       {_REACH} * sqrt(error_control + error_test) AS detectable,
       detectable / nullif(mean_control, 0) AS detectable_share,
       ceil((error_control * n_control + error_test * n_test)
            * ({_REACH} / nullif(0.05 * mean_control, 0)) ** 2)::BIGINT AS users_needed
FROM welch
"""

AB_CUPED_TTEST = f"""
WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES},
lead_in AS (
    SELECT experiment_id, user_id, {LIKES} AS earlier_likes, {VIEWS} AS earlier_views
    FROM experiments JOIN feed ON event_date BETWEEN start_date - 14 AND start_date - 1
    GROUP BY ALL
),
paired AS (
    SELECT experiment_id, arm, unnest(['likes', 'views']) AS metric, unnest([likes, views]) AS y,
           unnest([coalesce(earlier_likes, 0), coalesce(earlier_views, 0)]) AS x
    FROM units LEFT JOIN lead_in USING (experiment_id, user_id)
),
lines AS (
    SELECT experiment_id, metric,
           coalesce(covar_pop(y, x) / nullif(var_pop(x), 0), 0) AS slope,
           coalesce(covar_pop(y, x) ** 2 / nullif(var_pop(x) * var_pop(y), 0), 0) AS explained
    FROM paired GROUP BY ALL
),
samples AS (SELECT *, y - slope * x AS value FROM paired JOIN lines USING (experiment_id, metric)),
{_welch_cte("experiment_id, metric, explained")}
SELECT experiment_id, metric, n_control, n_test, explained, difference, t_stat, df, p_value
FROM welch
"""

AB_DELTA_METHOD = f"""
WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES}, {_user_metrics_cte("experiment_id")},
samples AS (
    SELECT experiment_id, arm,
           arm_ctr + (likes * sum(views) OVER own - views * sum(likes) OVER own)
                     * count(*) OVER own / sum(views) OVER own ** 2 AS value
    FROM arms LEFT JOIN rated USING (experiment_id, arm)
    WINDOW own AS (PARTITION BY experiment_id, arm)
), {_welch_cte("experiment_id")}
SELECT experiment_id,
       count(*) FILTER (arm = 'control') AS n_control, count(*) FILTER (arm = 'test') AS n_test,
       mean_control AS ctr_control, mean_test AS ctr_test, difference,
       sqrt(error_control + error_test) AS standard_error, t_stat, df, p_value
FROM welch LEFT JOIN units USING (experiment_id) GROUP BY ALL
"""

LINEARIZED_TTEST = f"""
WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES}, {_samples_cte("experiment_id", "ctr", "smoothed_ctr", "linearized_likes")},
{_welch_cte("experiment_id, metric")}
SELECT experiment_id, metric, n_control, n_test, difference, t_stat, df, p_value FROM welch
"""

MANN_WHITNEY = f"""
WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES}, {_samples_cte("experiment_id", "ctr", "smoothed_ctr")},
{_mann_whitney_cte("experiment_id, metric")}
SELECT experiment_id, metric, n_control, n_test, u_stat, z, p_value FROM mann_whitney
"""

# Compute the exact U distribution by assigning values to arms in rank order: each value assigned
# to the test arm adds the number of preceding control values to U.
AB_CITY_RANK_TESTS = f"""
WITH RECURSIVE {LOG_CTES},
units AS (
    WITH {EXPERIMENT_UNIT_CTES}
    SELECT experiment_id, city_id, arm, user_id, {LIKES} AS likes, {VIEWS} AS views
    FROM arm_rows WHERE city_id IS NOT NULL GROUP BY ALL
), {_user_metrics_cte("experiment_id, city_id")},
samples AS (
    SELECT experiment_id, city_id, arm, unnest(['ctr', 'smoothed_ctr']) AS metric,
           unnest([ctr, smoothed_ctr]) AS value
    FROM rated
), {_mann_whitney_cte("experiment_id, city_id, metric")},
tests AS (
    SELECT *, if(least(n_control, n_test) < 9 AND ties = 0, 'exact', 'normal') AS method
    FROM mann_whitney WHERE pairs > 0
),
deals AS (
    SELECT DISTINCT n_control, n_test, 0 AS controls, 0 AS tested, 0 AS wins, 1::DOUBLE AS ways
    FROM tests WHERE method = 'exact'
    UNION ALL
    SELECT n_control, n_test, controls + 1 - is_test, tested + is_test, wins + is_test * controls,
           sum(ways)
    FROM deals, (VALUES (0), (1)) choices(is_test)
    WHERE controls + 1 - is_test <= n_control AND tested + is_test <= n_test GROUP BY ALL
),
splits AS (
    SELECT experiment_id, city_id, metric,
           sum(ways) FILTER (abs(wins - pairs / 2) >= abs(u_stat - pairs / 2)) / sum(ways) AS share
    FROM tests JOIN deals USING (n_control, n_test)
    WHERE method = 'exact' AND controls + tested = n GROUP BY ALL
)
SELECT experiment_id, city_id, metric, n_control, n_test, u_stat, method,
       coalesce(if(share < 1e-12, 0, share), p_value) AS p_value
FROM tests LEFT JOIN splits USING (experiment_id, city_id, metric)
"""

BUCKET_TESTS = f"""
WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES}, {_BUCKETS},
samples AS (
    SELECT experiment_id, arm, bucket_ctr AS value
    FROM arms LEFT JOIN buckets USING (experiment_id, arm)
), {_welch_cte("experiment_id")}, {_mann_whitney_cte("experiment_id")}
SELECT experiment_id, w.n_control, w.n_test, difference, t_stat, w.p_value AS welch_p,
       u_stat, m.p_value AS mann_whitney_p
FROM welch w JOIN mann_whitney m USING (experiment_id)
"""

AB_SEGMENT_EFFECTS = f"""
WITH {LOG_CTES}, {EXPERIMENT_UNIT_CTES},
samples AS (
    SELECT experiment_id, dimension, dimension_value, arm, user_id, {LIKES} / {VIEWS} AS value
    FROM (SELECT *, {DIMENSIONS} FROM arm_rows) GROUP BY ALL HAVING {VIEWS} > 0
), {_welch_cte("experiment_id, dimension, dimension_value")}
SELECT experiment_id, dimension, dimension_value,
       n_control, n_test, mean_control, mean_test, t_stat, df, p_value
FROM welch
"""

AB_CUMULATIVE_BY_DAY = f"""
WITH {LOG_CTES},
units AS (
    WITH {EXPERIMENT_UNIT_CTES}
    SELECT d.experiment_id, d.event_date, arm, user_id, {LIKES} AS likes, {VIEWS} AS views
    FROM (SELECT DISTINCT experiment_id, event_date FROM arm_rows) d
    JOIN arm_rows r ON r.experiment_id = d.experiment_id AND r.event_date <= d.event_date
    GROUP BY ALL
), {_user_metrics_cte("experiment_id, event_date")},
samples AS (SELECT *, linearized_likes AS value FROM rated), {_welch_cte("experiment_id, event_date")},
rates AS (
    SELECT experiment_id, event_date,
           count(*) FILTER (arm = 'control') AS n_control, count(*) FILTER (arm = 'test') AS n_test,
           max(arm_ctr) FILTER (arm = 'control') AS ctr_control,
           max(arm_ctr) FILTER (arm = 'test') AS ctr_test
    FROM rated GROUP BY ALL
)
SELECT rates.*, t_stat, df, p_value FROM rates JOIN welch USING (experiment_id, event_date)
"""
