"""Read the input tables and validate them against their declared schemas.

A *source* specifies where the tables are. It is one of:

* a folder containing ``<table>.parquet`` or ``<table>/``, such as the output of the ingest jobs;
* ``"catalog:<namespace>"``, for tables in any catalog available to the session, including JDBC;
* a mapping from table name to DataFrame, for any other format or layout.
"""

from collections.abc import Collection, Mapping
from functools import partial, reduce
from secrets import randbits
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.clock import utc_day
from metricloom.sources.folders import Folder
from metricloom.sources.schemas import (
    FEED,
    MESSAGES,
    SCHEMAS,
    SERVICES,
    validate_schema,
)

Source = str | Mapping[str, DataFrame]

CATALOG_PREFIX = "catalog:"
# The subfolder where ingest jobs store their bookmark. Its presence marks a log as ingest output.
INGEST_MARKER = "_loaded_through"

# Include size and modification time so that a file overwritten at the same path gets a new id.
_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


class Arrivals(NamedTuple):
    """Events with their source ``file`` id and ``path``, plus the ids of all existing files.

    Filtering on the id prunes whole files. A source that is not file-based is treated as a single
    file that is always new.
    """

    events: DataFrame
    files: DataFrame
    has_files: bool


class _OpenLogs(dict):
    """Logs that have already been validated and converted to events."""


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read the declared columns of a table."""
    return _open(spark, source, table).selectExpr(*SCHEMAS[table])


def read_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Read the feed log as events."""
    return _read_log(spark, source, FEED)


def read_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Read the message log as events."""
    return _read_log(spark, source, MESSAGES)


def read_events(spark: SparkSession, source: Source) -> DataFrame:
    """Union both logs into one events DataFrame, filling missing columns with nulls."""
    feed = read_feed(spark, source)
    messages = read_messages(spark, source)
    return feed.unionByName(messages, allowMissingColumns=True)


def open_logs(spark: SparkSession, source: Source) -> Source:
    """Open both logs as of now, as a source that jobs can share without listing files again."""
    return _OpenLogs({table: _read_log(spark, source, table) for table in SERVICES})


def read_arrivals(
    spark: SparkSession, source: Source, tables: Collection[str] = tuple(SERVICES)
) -> Arrivals:
    """Read the given logs with the file metadata needed for incremental processing."""
    union_all = partial(
        reduce, lambda acc, df: acc.unionByName(df, allowMissingColumns=True)
    )
    if _is_folder(source):
        events, files = zip(*(_read_files(spark, source, table) for table in tables))
        return Arrivals(union_all(events), union_all(files), has_files=True)
    file_columns = {
        "file": F.expr(f"{randbits(63)}L"),
        "path": F.lit(None).cast("string"),
    }
    events = union_all(_read_log(spark, source, table) for table in tables).withColumns(
        file_columns
    )
    return Arrivals(
        events, spark.range(1).withColumns(file_columns).select("file"), has_files=False
    )


def as_events(
    log_df: DataFrame, table: str, is_ingested: bool = False, keep: Collection[str] = ()
) -> DataFrame:
    """Select a log's declared columns plus ``service``, ``event_date`` and ``load_date``.

    The UTC dates are derived from ``time`` and ``loaded_at``, ignoring any existing date columns.
    Only an ingested log's partition columns are used as is, which enables partition pruning.
    """
    date_columns = (
        {}
        if is_ingested
        else {"event_date": utc_day("time"), "load_date": utc_day("loaded_at")}
    )
    events = log_df.withColumns({"service": F.lit(SERVICES[table]), **date_columns})
    return events.selectExpr(
        *SCHEMAS[table], "service", "event_date", "load_date", *keep
    )


def _read_log(spark: SparkSession, source: Source, table: str) -> DataFrame:
    if isinstance(source, _OpenLogs):
        return source[table]
    log_df = _open(spark, source, table)
    return as_events(log_df, table, _is_ingested(log_df, source, table))


def _read_files(
    spark: SparkSession, source: str, table: str
) -> tuple[DataFrame, DataFrame]:
    log_df = _open(spark, source, table)
    folder = _resolve_table_folder(spark, source, table)
    log_df = log_df.withColumns(
        {"file": F.expr(_FILE_ID), "path": F.col("_metadata.file_path")}
    )
    if is_ingested := _is_ingested(log_df, source, table):
        # Skip uncommitted increments, because an ingest retry would overwrite their files.
        last_committed = max((folder / INGEST_MARKER).names(), default="0").partition(
            "_"
        )[0]
        log_df = log_df.filter(f"increment <= {int(last_committed)}")
    files = (
        spark.read.format("binaryFile")
        .load(folder.path)
        .selectExpr(f"{_FILE_ID} AS file")
    )
    events = as_events(log_df, table, is_ingested, keep=("file", "path"))
    return events, files.coalesce(spark.sparkContext.defaultParallelism)


def _is_folder(source: Source) -> bool:
    return not (isinstance(source, Mapping) or str(source).startswith(CATALOG_PREFIX))


def _is_ingested(log_df: DataFrame, source: Source, table: str) -> bool:
    has_date_columns = _is_folder(source) and {"event_date", "load_date"} <= set(
        log_df.columns
    )
    return (
        has_date_columns
        and (
            _resolve_table_folder(log_df.sparkSession, source, table) / INGEST_MARKER
        ).exists()
    )


def _resolve_table_folder(spark: SparkSession, source: str, table: str) -> Folder:
    suffixed_folder = Folder(spark, str(source)) / f"{table}.parquet"
    return (
        suffixed_folder
        if suffixed_folder.exists()
        else Folder(spark, str(source)) / table
    )


def _open(spark: SparkSession, source: Source, table: str) -> DataFrame:
    if isinstance(source, Mapping):
        df = source[table]
    elif str(source).startswith(CATALOG_PREFIX):
        df = spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
    else:
        df = spark.read.parquet(_resolve_table_folder(spark, source, table).path)
    validate_schema(df, SCHEMAS[table], table)
    return df
