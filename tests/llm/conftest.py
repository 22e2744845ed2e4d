"""Fixtures for creating corpus tables."""

import pytest

from metricloom.llm.queries import read_table
from tests.llm.corpus import write_tables


@pytest.fixture
def corpus(tmp_path_factory):
    """Return a function that writes rows to tables in a new corpus folder."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("corpus"), **rows_by_table
    )


@pytest.fixture
def frame(spark, corpus):
    """Return a function that writes rows to one table and reads it back as a DataFrame."""
    return lambda rows, table="documents": read_table(
        spark, corpus(**{table: rows}), table
    )
