"""CTEs and SQL expressions shared by the DuckDB reference queries in the ``*_sql`` modules.

The queries favor simplicity over performance, so they share no optimizations with the Spark code
that the tests compare them against.
"""

# Convert both logs' timestamps to naive UTC, regardless of the connection's time zone.
_UTC_COLUMNS = """
    * REPLACE (make_timestamp(epoch_us(time)) AS time,
               make_timestamp(epoch_us(loaded_at)) AS loaded_at),
    make_timestamp(epoch_us(time))::DATE AS event_date,
    time_bucket(INTERVAL 15 MINUTES, make_timestamp(epoch_us(time))) AS bucket_start"""

LOG_CTES = f"""
feed AS (SELECT 'feed' AS service, {_UTC_COLUMNS} FROM feed_actions),
messages AS (SELECT 'messenger' AS service, {_UTC_COLUMNS} FROM message_actions),
log AS (FROM feed UNION ALL BY NAME FROM messages)"""

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
FEED_USERS = "count(DISTINCT user_id) FILTER (service = 'feed')"
MESSENGER_USERS = "count(DISTINCT user_id) FILTER (service = 'messenger')"
MESSAGES = "count(*) FILTER (service = 'messenger')"
MONITORED_METRICS_SQL = f"""
    {FEED_USERS} AS feed_users, {VIEWS} AS views, {LIKES} AS likes,
    {MESSENGER_USERS} AS messenger_users, {MESSAGES} AS messages"""

# Unpivot the profile columns into one row per dimension.
DIMENSIONS = """
    unnest(['gender', 'age', 'os']) AS dimension,
    unnest([coalesce(gender::VARCHAR, 'unknown'),
            coalesce(age::VARCHAR, 'unknown'),
            coalesce(os, 'unknown')]) AS dimension_value"""

# CTEs for experiment arms, their feed events, and per-user like and view counts.
EXPERIMENT_UNIT_CTES = f"""
arms AS (
    SELECT experiment_id, start_date, end_date,
           unnest(['control', 'test']) AS arm, unnest([control_group, test_group]) AS exp_group
    FROM experiments
),
arm_rows AS (
    SELECT * FROM arms JOIN feed USING (exp_group)
    WHERE event_date BETWEEN start_date AND coalesce(end_date, event_date)
),
units AS (
    SELECT experiment_id, arm, user_id, {LIKES} AS likes, {VIEWS} AS views
    FROM arm_rows GROUP BY ALL
)"""


def days(start_date: str, end_date: str) -> str:
    """Build a date spine subquery with one ``event_date`` per day of an inclusive range."""
    date_series = (
        f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)"
    )
    return f"(SELECT unnest({date_series})::DATE AS event_date)"


def round_half_even_sql(numerator: str, denominator: str) -> str:
    """Return SQL to divide non-negative integers and round half to even, without floating point."""
    quotient = f"(({numerator}) // nullif({denominator}, 0))"
    twice_remainder = f"(2 * (({numerator}) - {quotient} * ({denominator})))"
    return f"({quotient} + ({twice_remainder} + {quotient} % 2 > {denominator})::INT)"


def format_count_sql(count: str) -> str:
    """Return SQL to format a count with spaces as thousands separators."""
    return f"replace(format('{{:,}}', {count}), ',', ' ')"


def format_thousandths_sql(thousandths: str) -> str:
    """Return SQL to format a ratio, given in thousandths, with one to three decimal places."""
    formatted = f"printf('%d.%03d', {thousandths} // 1000, {thousandths} % 1000)"
    return f"coalesce(regexp_replace({formatted}, '00?$', ''), 'n/a')"


def format_pct_change_sql(value: str, baseline: str) -> str:
    """Return SQL to format the percentage change between two integers with two decimal places."""
    abs_change_bps = round_half_even_sql(f"10000 * abs({value} - {baseline})", baseline)
    sign = f"if({value} < {baseline} AND {abs_change_bps} > 0, '-', '')"
    return f"coalesce({sign} || printf('%d.%02d%%', {abs_change_bps} // 100, {abs_change_bps} % 100), 'n/a')"


def build_series_cte(events_table: str, start: str, end: str) -> str:
    """Build the ``series`` CTE: each monitored metric per 15-minute bucket in ``[start, end)``."""
    return f"""
series AS (
    UNPIVOT (
        SELECT bucket_start, {MONITORED_METRICS_SQL}
        FROM range(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 15 MINUTES) t(bucket_start)
        LEFT JOIN {events_table} USING (bucket_start)
        GROUP BY ALL
    ) ON COLUMNS(* EXCLUDE bucket_start) INTO NAME metric VALUE value
)"""


def build_anomaly_cte(keys: str) -> str:
    """Build the ``judged`` CTE, which adds anomaly bands and an alert flag to ``series``."""
    return f"""
quartiles AS (
    SELECT *, lag(value) OVER w AS previous,
           list_sort(list(value) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)) AS recent,
           if(len(recent) = 5, recent[2], NULL)::DOUBLE AS q25,
           if(len(recent) = 5, recent[4], NULL)::DOUBLE AS q75
    FROM series WINDOW w AS (PARTITION BY {keys} ORDER BY bucket_start)
),
judged AS (
    SELECT *,
           avg(q25 - 4 * (q75 - q25)) OVER behind AS low,
           avg(q75 + 4 * (q75 - q25)) OVER behind AS up,
           avg(q25 - 4 * (q75 - q25)) OVER around AS chart_low,
           avg(q75 + 4 * (q75 - q25)) OVER around AS chart_up,
           coalesce(value < low OR value > up, false) AS is_alert,
           value / nullif(previous, 0) * 100 - 100 AS change_pct
    FROM quartiles
    WINDOW behind AS (PARTITION BY {keys} ORDER BY bucket_start ROWS 2 PRECEDING),
           around AS (PARTITION BY {keys} ORDER BY bucket_start
                      ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)"""


def two_tailed_probability_sql(density: str, lower_bound: str) -> str:
    """Return SQL for twice the integral of a density in ``x`` from ``lower_bound`` to infinity.

    DuckDB has no distribution functions, so this uses double exponential quadrature. Results below
    1e-12 are set to 0.
    """
    nodes = "[k / 64 FOR k IN range(-288, 289)]"
    offset = "exp(pi() / 2 * sinh(s))"
    density_at_node = f"[{density} FOR x IN [{lower_bound} + {offset}]][1]"
    probability = f"list_sum([{density_at_node} * {offset} * pi() * cosh(s) / 64 FOR s IN {nodes}])"
    return f"[if(p < 1e-12, 0, if(p > 1, 1, p)) FOR p IN [{probability}]][1]"


def normal_p_value(z: str) -> str:
    """Return SQL for twice the standard normal tail probability above ``z``, capped at 1."""
    return two_tailed_probability_sql("exp(-x * x / 2) / sqrt(2 * pi())", z)


def student_p_value(t_stat: str, dof: str) -> str:
    """Return SQL for the two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    log_norm_const = (
        f"lgamma(({dof} + 1) / 2) - lgamma({dof} / 2) - ln({dof} * pi()) / 2"
    )
    return two_tailed_probability_sql(
        f"exp({log_norm_const} - ({dof} + 1) / 2 * ln(1 + x * x / {dof}))",
        f"abs({t_stat})",
    )


def snap_to_zero_sql(value: str) -> str:
    """Return SQL to replace a value with 0 if its magnitude is below 1e-9."""
    return f"if(abs({value}) < 1e-9, 0, {value})"
