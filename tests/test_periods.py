"""Tests for edge cases in matching events to experiment and campaign periods."""

import pytest

from metricloom.plans import QUERIES, campaigns_sql
from tests.made_up import make_edge_case_tables, day
from tests.results import query_duckdb, assert_same_rows, rows

FEED = make_edge_case_tables()["feed_actions"]


@pytest.mark.parametrize(
    "name",
    ["welch_ttest", "poisson_bootstrap", "campaign_top_posts", "impact_long_term"],
)
def test_returns_no_rows_without_periods(spark, tables, name):
    assert rows(QUERIES[name](spark, tables(feed_actions=FEED))) == []


@pytest.mark.parametrize("name", ["campaign_top_posts", "campaign_audience_split"])
def test_supports_open_ended_campaign(spark, tables, name):
    open_ended_campaign = (
        1,
        None,
        day("2023-07-03"),
        day("2023-08-01"),
        day("9999-12-31"),
    )
    source = tables(feed_actions=FEED, campaigns=[open_ended_campaign])
    expected = query_duckdb(source, getattr(campaigns_sql, name.upper()))
    assert_same_rows(QUERIES[name](spark, source), expected)
