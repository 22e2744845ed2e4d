"""Test that approximate distinct counts and quartiles stay within their error bounds."""

import numpy as np
import pytest

from metricloom.operators import distributions, sketches
from metricloom.operators.metrics import USERS
from metricloom.plans import experiments, reporting
from metricloom.plans.shared_sql import LIKES, LOG_CTES, VIEWS, days
from tests.results import query_duckdb, rows, to_pandas

parametrize_datasets = pytest.mark.parametrize("data", ["sample", "awkward", "silent"])

EXACT_DAILY_SQL = f"""
WITH {LOG_CTES}
SELECT metric, event_date, count(*) AS row_count, count(DISTINCT id) AS ids
FROM (SELECT 'dau_' || service AS metric, event_date, user_id AS id FROM log
      UNION ALL SELECT 'active_posts', event_date, post_id FROM feed WHERE post_id IS NOT NULL)
GROUP BY ALL
"""
EXACT_SPANS_SQL = f"""
WITH {LOG_CTES},
spans AS (
    SELECT *, unnest(['feed', 'messenger', 'app']) AS service
    FROM (SELECT *, unnest([1, 7, 30]) AS span_days FROM {days("2023-07-03", "2023-09-17")})
)
SELECT s.*, count(user_id) AS row_count, count(DISTINCT user_id) AS ids
FROM spans s LEFT JOIN log l
  ON s.service IN (l.service, 'app')
 AND l.event_date BETWEEN s.event_date - span_days + 1 AND s.event_date
GROUP BY ALL
"""
EXACT_VALUES_SQL = f"""
WITH {LOG_CTES},
users AS (
    SELECT event_date, exp_group, {VIEWS}::DOUBLE AS views, {LIKES} / {VIEWS} AS ctr
    FROM feed WHERE exp_group IS NOT NULL GROUP BY event_date, exp_group, user_id HAVING views > 0
)
SELECT event_date, exp_group, metric, list(value) AS everyone
FROM users UNPIVOT (value FOR metric IN (views, ctr)) GROUP BY ALL
"""


@parametrize_datasets
@pytest.mark.parametrize(
    ("query", "estimate", "sql"),
    [
        (reporting.distinct_approx_daily, "estimate", EXACT_DAILY_SQL),
        (reporting.trailing_audience_approx, "active_users", EXACT_SPANS_SQL),
    ],
    ids=["daily", "trailing"],
)
def test_approx_distinct_counts_are_within_tolerance(
    spark, request, data, query, estimate, sql
):
    source = request.getfixturevalue(data)
    result_df = query(spark, source)
    keys = result_df.drop("row_count", estimate).columns
    approx = to_pandas(result_df, *keys)
    exact = to_pandas(query_duckdb(source, sql), *keys)
    assert approx.row_count.to_dict() == exact.row_count.to_dict()
    assert (abs(approx[estimate] - exact.ids) <= np.maximum(0.05 * exact.ids, 2)).all()


def test_high_cardinality_sketch_is_accurate_and_ignores_order_and_duplicates(spark):
    users_df = spark.range(300_000, numPartitions=1).selectExpr(
        "1 AS day", "id AS user_id"
    )
    duplicated_df = users_df.union(users_df.where("user_id % 3 = 0")).repartition(7)
    baseline, with_duplicates = (
        rows(
            sketches.approximate_distinct(events_df, ["day"], {"users": USERS}),
            "estimate",
        )
        for events_df in (users_df, duplicated_df)
    )
    assert baseline == with_duplicates == [(pytest.approx(300_000, rel=0.03),)]


@parametrize_datasets
def test_approx_quartiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    source = request.getfixturevalue(data)
    keys = ("event_date", "exp_group", "metric")
    approx = to_pandas(experiments.ctr_quartiles_approx(spark, source), *keys)
    exact = to_pandas(query_duckdb(source, EXACT_VALUES_SQL), *keys)
    assert list(approx.index) == list(exact.index)
    for row, values in zip(approx.itertuples(), exact.everyone):
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, probability in distributions.QUARTILES.items():
            quartile = getattr(row, name)
            assert quartile in values
            assert (values < quartile).sum() <= (probability + 0.01) * row.n + 1
            assert (values <= quartile).sum() >= (probability - 0.01) * row.n - 1
