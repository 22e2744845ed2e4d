"""Build manifest entries for log files, and identify their rows after a file is rewritten.

A manifest *entry* summarizes rows of one ``file`` that arrived on one ``load_date``. It records
their count, checksum, latest arrival time (``newest``), and two sample row fingerprints
(``witnesses``). Its ``status`` is 'taken' (processed), 'due' (in this run), or 'held' (deferred).
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from metricloom.operators.layout import join_lookup
from metricloom.sources.folders import materialize
from metricloom.sources.schemas import SCHEMAS, SERVICES

FILE_KEY = ("file", "path")
DAY_KEY = ("service", "load_date")
SCHEMA = {
    "file": "bigint",
    "path": "string",
    "service": "string",
    "load_date": "date",
    "status": "string",
    "row_count": "bigint",
    "checksum": "decimal(30,0)",
    "newest": "timestamp",
    "witnesses": "array<bigint>",
}

# Mismatched days are split into at most this many arrival-time windows, regardless of row count.
SPANS = 20_000
# Fingerprints are summed in three chunks of this many bits. A long holds the sum of 2**41 chunks.
_CHECKSUM_CHUNK_BITS = 22


class ChangedHistoryError(ValueError):
    """A rewritten log differs in an already processed range, so new rows cannot be identified."""


def describe(events: DataFrame, status: Column) -> DataFrame:
    """Aggregate events into manifest entries."""
    fingerprinted_df = events.withColumns(
        {"status": status, "fingerprint": _fingerprint(events)}
    )
    sample_fingerprints = F.array(
        F.min("fingerprint"), F.max_by("fingerprint", "loaded_at")
    )
    return fingerprinted_df.groupBy(*FILE_KEY, *DAY_KEY, "status").agg(
        *_aggregate_fingerprints(F.col("fingerprint")),
        F.max("loaded_at").alias("newest"),
        sample_fingerprints.alias("witnesses"),
    )


def build_count_and_checksum(events: DataFrame) -> tuple[Column, Column]:
    """Build the additive, order-independent ``row_count`` and ``checksum`` aggregates."""
    return _aggregate_fingerprints(_fingerprint(events))


def find_moved_files(events: DataFrame, missing_entries: DataFrame) -> DataFrame:
    """Return the entries of missing files that have a sample fingerprint in ``events``.

    These files were compacted, re-exported or moved. Other missing files are treated as expired.
    """
    candidate_entries = missing_entries.join(
        events.select(*DAY_KEY).distinct(), list(DAY_KEY), "left_semi"
    )
    samples_df = materialize(
        candidate_entries.select("file", F.explode("witnesses").alias("fingerprint"))
    )
    if not (count := samples_df.count()):
        return missing_entries.limit(0)
    fingerprints = events.select(_fingerprint(events).alias("fingerprint"))
    matched_df = (
        join_lookup(fingerprints, samples_df, ["fingerprint"], count)
        .select("file")
        .distinct()
    )
    return materialize(candidate_entries.join(matched_df, "file", "left_semi"))


def differing_days(found: DataFrame, listed: DataFrame, added: DataFrame) -> list[Row]:
    """Return the days where ``found`` entries differ from ``listed`` plus the ``added`` rows."""

    def sum_by_day(df: DataFrame, name: str) -> DataFrame:
        return (
            df.groupBy(*DAY_KEY)
            .sum("row_count", "checksum")
            .toDF(*DAY_KEY, name, f"{name}_sum")
        )

    added_totals_df = added.groupBy(*DAY_KEY).agg(*build_count_and_checksum(added))
    expected_df = listed.select(added_totals_df.columns).union(added_totals_df)
    comparison_df = sum_by_day(found, "found").join(
        sum_by_day(expected_df, "expected"), list(DAY_KEY)
    )
    return sorted(
        comparison_df.filter("found != expected OR found_sum != expected_sum").collect()
    )


def find_unstored_events(
    found: DataFrame, stored_df: DataFrame, num_days: int
) -> DataFrame:
    """Subtract ``stored_df`` from ``found`` over ``num_days`` load dates, preserving duplicates.

    Counts and checksums are first compared per cell (service, event date and arrival-time window).
    Only rows in mismatched cells are shuffled and subtracted, however many such cells there are.
    """
    window_id = F.floor(F.unix_seconds("loaded_at") / (num_days * 86_400 // SPANS + 1))
    cell_id = F.xxhash64("service", "event_date", window_id)
    keyed_dfs = [events.withColumn("cell", cell_id) for events in (found, stored_df)]
    source_totals_df, stored_totals_df = (
        df.groupBy("cell").agg(F.struct(*build_count_and_checksum(df)).alias(name))
        for df, name in zip(keyed_dfs, ("now", "before"))
    )
    changed_cells = materialize(
        source_totals_df.join(stored_totals_df, "cell", "left").filter(
            "NOT now <=> before"
        )
    )
    count = changed_cells.count()
    candidates_df, existing_df = (
        join_lookup(df, cells.select("cell"), ["cell"], count).drop("cell")
        for df, cells in zip(
            keyed_dfs, (changed_cells, changed_cells.filter("before IS NOT NULL"))
        )
    )
    return candidates_df.exceptAll(existing_df)


def build_changed_history_error(mismatch: Row) -> ChangedHistoryError:
    """Build the error for a row returned by ``differing_days``."""
    return ChangedHistoryError(
        f"the {mismatch.service} log was rewritten, and its {mismatch.found} rows that arrived on"
        f" {mismatch.load_date} before the last one read are not the {mismatch.expected} that were read;"
        " restore removed rows, and deliver stragglers through the ingest or as files of their own"
    )


def _aggregate_fingerprints(fingerprint: Column) -> tuple[Column, Column]:
    """Build the count and exact sum of fingerprints, avoiding a costly wide decimal per row."""
    base = 1 << _CHECKSUM_CHUNK_BITS
    chunks = (
        F.shiftright(fingerprint, 2 * _CHECKSUM_CHUNK_BITS),
        F.shiftright(fingerprint, _CHECKSUM_CHUNK_BITS).bitwiseAND(base - 1),
        fingerprint.bitwiseAND(base - 1),
    )
    high, middle, low = (F.sum(chunk).cast("decimal(20,0)") for chunk in chunks)
    checksum = ((high * base + middle) * base + low).cast(SCHEMA["checksum"])
    return F.count("*").alias("row_count"), checksum.alias("checksum")


def _fingerprint(events: DataFrame) -> Column:
    schema_columns = {name for table in SERVICES for name in SCHEMAS[table]}
    return F.xxhash64(*sorted(schema_columns.intersection(events.columns)))
