"""Test that every query with DuckDB reference SQL returns the same rows as its reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from metricloom import plans
from metricloom.plans import (
    campaigns_sql,
    experiments_sql,
    forecasts_sql,
    loading_sql,
    monitoring_sql,
    reporting_sql,
    streams_sql,
)
from tests.results import query_duckdb, assert_same_rows

STATEMENTS = {
    name.lower(): sql
    for module in (
        loading_sql,
        reporting_sql,
        monitoring_sql,
        experiments_sql,
        campaigns_sql,
        forecasts_sql,
        streams_sql,
    )
    for name, sql in vars(module).items()
    if name.isupper() and name.lower() in plans.QUERIES
}


@pytest.fixture(scope="module", params=["sample", "awkward", "silent"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, source):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    names = [
        case["name"]
        for case in selected
        if request.getfixturevalue(case["source"]) == source
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, source).toArrow(), plans.QUERIES[name]
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(source, results, name):
    assert_same_rows(results[name].result(), query_duckdb(source, STATEMENTS[name]))
