"""Fetch results from Spark and DuckDB, and compare them."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from metricloom.sources.schemas import SCHEMAS

Result = DataFrame | pa.Table


def query_duckdb(source: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a source folder."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples with naive UTC timestamps."""
    return _sorted_rows(_to_normalized_arrow(df.select(*columns) if columns else df))


def to_pandas(result: Result, *index: str) -> pd.DataFrame:
    """Convert a result to pandas, optionally indexed and sorted by a unique key."""
    pdf = _to_normalized_arrow(result).to_pandas()
    return (
        pdf.set_index(list(index), verify_integrity=True).sort_index() if index else pdf
    )


def list_data_files(folder: str) -> set[str]:
    """List the data files under a folder. Spark names them uniquely, so rewrites change the set."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def get_downstream_operators(plan: str, marker: str) -> str:
    """Return the plan lines downstream of the single operator that contains `marker`."""
    lines = plan.splitlines()
    (marker_index,) = (index for index, line in enumerate(lines) if marker in line)
    operators, depth = [], math.inf
    for line in reversed(lines[: marker_index + 1]):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            operators, depth = [*operators, line], indent
    return "\n".join(operators[1:])


def assert_same_rows(actual: Result, expected: Result) -> None:
    """Assert that columns, types and rows match, ignoring order and floating-point error."""
    left = _to_normalized_arrow(actual)
    right = _to_normalized_arrow(expected)
    assert {f.name: f.type for f in left.schema} == {
        f.name: f.type for f in right.schema
    }

    floats_last = sorted(
        left.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    names = [field.name for field in floats_last]
    for actual_row, expected_row in zip(
        _sorted_rows(left.select(names)), _sorted_rows(right.select(names))
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{names}\nfound  {actual_row}\nwanted {expected_row}"
    assert left.num_rows == right.num_rows


def _to_normalized_arrow(result: Result) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-7, abs_tol=1e-10)
    return ours == theirs
