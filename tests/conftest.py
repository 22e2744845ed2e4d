"""Shared fixtures for the Spark session and test tables."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from metricloom.session import build_session
from tests import made_up

pytest.register_assert_rewrite("tests.results")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        # A large UTC offset and daylight saving time expose any accidental use of local time.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("metricloom-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return a source folder with eleven weeks of typical app traffic."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a folder of small edge-case tables: nulls, duplicates, hot keys, boundary values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def silent(tmp_path_factory) -> str:
    """Return a source folder with populated settings tables and empty logs."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("silent"), **made_up.make_edge_case_settings()
    )


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes rows to a new source folder. Omitted tables are empty."""
    return lambda **rows_by_table: made_up.write_tables(
        tmp_path_factory.mktemp("source"), **rows_by_table
    )


@pytest.fixture
def land(tmp_path):
    """Return a function that adds one file per log to the landing folder and returns its path."""
    file_counter = count()

    def write_landing_files(**events_by_table):
        for table, events in events_by_table.items():
            path = tmp_path / "landing" / table / f"{next(file_counter)}.parquet"
            made_up.write_table(path, table, events)
        return str(tmp_path / "landing")

    return write_landing_files


@pytest.fixture
def target(tmp_path) -> str:
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "target")


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that simulates a job crash on a function's n-th call."""

    @contextmanager
    def inject_failure(owner, name: str, on_call: int = 1):
        original = getattr(owner, name)
        call_counter = count(1)

        def fail_on_nth_call(*args, **kwargs):
            if next(call_counter) == on_call:
                raise OSError("killed")
            return original(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(Exception, match="killed"):
            patch.setattr(owner, name, fail_on_nth_call)
            yield

    return inject_failure
