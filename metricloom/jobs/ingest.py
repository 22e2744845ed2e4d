"""Validate the raw logs and store them partitioned by day.

Valid rows are written unchanged to ``<target>/<table>``, and invalid rows with their ``status`` to
``<target>/quarantine/<table>``. Every other job can then use the target as its source and prune
partitions by event date or load date.

Each run loads the files that are not yet in its manifest. Each increment writes separate partitions
within a day, so late rows are added without rewriting existing data, and a retry overwrites only
its own rows.

Every row read is stored, so a re-exported log or a live table may gain rows at any position: new
rows are found by subtracting the stored ones. The load fails only if a row has disappeared.
"""

from contextlib import closing
from datetime import date
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.clock import utc_day
from metricloom.operators.validation import (
    STATUS_OK,
    feed_validation_status,
    message_validation_status,
    parse_lines,
)
from metricloom.sources import manifest
from metricloom.sources.folders import Folder
from metricloom.sources.increments import Increment, IncrementTracker
from metricloom.sources.readers import (
    INGEST_MARKER,
    Source,
    as_events,
    read_arrivals,
    read_table,
)
from metricloom.sources.results import run_concurrently
from metricloom.sources.schemas import FEED, MESSAGES, SCHEMAS, SERVICES
from metricloom.sources.tables import Bookmark, replace_partitions

QUARANTINE = "quarantine"


def ingest_feed(spark: SparkSession, source: Source, target: str, launch: date) -> None:
    """Load all new feed rows as one increment.

    A row is quarantined if its event time is before the launch or after its arrival time, if its
    action is neither 'view' nor 'like', or if it has no post.
    """
    folder = Folder(spark, target)
    for increment in _progress(folder, FEED).increments(
        read_arrivals(spark, source, [FEED])
    ):
        _load(increment, feed_validation_status(launch), folder, FEED)


def ingest_messages(
    spark: SparkSession,
    source: Source,
    target: str,
    launch: date,
    max_increments: int | None = None,
) -> None:
    """Load new messages in one increment per arrival month, oldest first.

    A message is quarantined if its event time is before the launch or after its arrival time, or
    if it has no receiver.
    """
    folder = Folder(spark, target)
    messages = read_arrivals(spark, source, [MESSAGES])
    # Close explicitly: garbage collection could run the cleanup during another Spark call.
    with closing(
        _progress(folder, MESSAGES).increments(messages, monthly=True)
    ) as increments:
        for increment in islice(increments, max_increments):
            _load(increment, message_validation_status(launch), folder, MESSAGES)


def audit_ingest(spark: SparkSession, target: str) -> DataFrame:
    """Reconcile rows read against rows stored, per service and load date.

    ``is_intact`` is true if a day's valid and quarantined rows together match the manifest's row
    count and checksum. Run this before letting a day's raw files expire.
    """

    def audit_table(table: str) -> DataFrame:
        manifest_df = (
            _progress(Folder(spark, target), table)
            .manifest()
            .filter("status = 'taken'")
        )
        expected_df = manifest_df.groupBy("load_date").agg(
            F.expr("sum(row_count) AS rows_read"),
            F.expr("sum(checksum) AS checksum_read"),
        )
        log_df = read_ingested_log(spark, target, table)
        actual_df = log_df.groupBy(utc_day("loaded_at").alias("load_date")).agg(
            *manifest.build_count_and_checksum(log_df),
            F.count_if(F.col("status") == STATUS_OK).alias("rows_stored"),
        )
        return expected_df.join(actual_df, "load_date", "full").withColumn(
            "service", F.lit(SERVICES[table])
        )

    audit_df = audit_table(FEED).union(audit_table(MESSAGES)).fillna(0)
    return audit_df.selectExpr(
        *manifest.DAY_KEY,
        "rows_read",
        "rows_stored",
        "row_count - rows_stored AS rows_quarantined",
        "rows_read = row_count AND checksum_read = checksum AS is_intact",
    )


def read_ingested_log(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Read a log's valid and quarantined rows, with ``status`` and ``event_date``."""
    folder = Folder(spark, target)
    schema = SCHEMAS[table]
    valid_df = (folder / table).read(schema).withColumn("status", F.lit(STATUS_OK))
    quarantined_df = (folder / QUARANTINE / table).read({**schema, "status": "string"})
    return valid_df.union(quarantined_df).withColumn("event_date", utc_day("time"))


def parse_exports(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Parse text extracts into typed rows and return the stored result for every line.

    A single pass writes three partitions of ``<target>/parsed_lines``: ``zone=feed``,
    ``zone=messenger`` and ``zone=quarantine``, which keeps raw headers and malformed lines.
    """
    is_valid = F.col("status") == STATUS_OK
    parsed_df = parse_lines(read_table(spark, source, "export_lines")).withColumns(
        {
            "line": F.when(~is_valid, F.col("line")),
            "zone": F.when(is_valid, F.col("service")).otherwise(QUARANTINE),
        }
    )
    return (Folder(spark, target) / "parsed_lines").write(
        parsed_df, partition_by=["zone"]
    )


def _load(increment: Increment, status: Column, folder: Folder, table: str) -> None:
    """Write an increment under its number (stable across retries), then advance the bookmark."""
    metadata_columns = {"status": status, "increment": F.lit(increment.number)}
    events_df = increment.events.drop("service").withColumns(metadata_columns)
    # Write valid rows without a shuffle so that a large day stays distributed across tasks. When
    # the log is ordered by arrival, each task covers only a few days and so writes few files.
    valid_df = events_df.filter(F.col("status") == STATUS_OK).drop("status")
    date_columns = ("event_date", "load_date")
    quarantined_df = (
        events_df.filter(F.col("status") != STATUS_OK)
        .drop(*date_columns)
        .hint("rebalance")
    )
    run_concurrently(
        folder.spark,
        lambda: replace_partitions(
            valid_df, folder / table, *date_columns, "increment"
        ),
        lambda: replace_partitions(
            quarantined_df, folder / QUARANTINE / table, "increment"
        ),
    )
    Bookmark(folder / table / INGEST_MARKER).advance(increment.label)


def _progress(folder: Folder, table: str) -> IncrementTracker:
    label = Bookmark(folder / table / INGEST_MARKER).read()
    return IncrementTracker(
        folder / table / "_manifest",
        label,
        partial(_read_committed_events, folder, table),
    )


def _read_committed_events(folder: Folder, table: str, increments: int) -> DataFrame:
    """Read events through increment number ``increments``, ignoring later partial writes."""
    schema = SCHEMAS[table] | {"increment": "int"}
    valid_df = (folder / table).read(
        schema | {"event_date": "date", "load_date": "date"}
    )
    quarantined_df = (folder / QUARANTINE / table).read(schema)
    is_committed = f"increment <= {increments}"
    events_df = as_events(valid_df.filter(is_committed), table, is_ingested=True)
    return events_df.union(as_events(quarantined_df.filter(is_committed), table))
