"""Replay historical logs through a streaming job to backfill its state."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import SparkSession

from metricloom.operators.filters import filter_arrival_time_range
from metricloom.sources.folders import scratch_folder
from metricloom.sources.readers import Source, read_table
from metricloom.sources.results import run_concurrently


def replay(
    spark: SparkSession,
    source: Source,
    columns_by_table: Mapping[str, Sequence[str]],
    boundaries: Sequence[datetime],
    newest_first: bool = False,
) -> Iterator[str]:
    """Copy the logs to a temporary landing folder, split by arrival time at ``boundaries``.

    Yields the landing path after each batch so the caller can run its job. ``columns_by_table``
    lists the columns the job reads from each log. Every row is copied once with its values
    unchanged, and batches are published atomically by renaming their folders. The copies are
    removed at the end.
    """
    time_ranges = {
        f"delivery={i}": time_range
        for i, time_range in enumerate(pairwise([None, *boundaries, None]))
    }
    with scratch_folder(spark) as folder:
        staging = folder / "waiting"
        landing = folder / "landing"
        write_tasks = []
        for table, columns in columns_by_table.items():
            log_df = read_table(spark, source, table)
            for name, time_range in time_ranges.items():
                batch_df = filter_arrival_time_range(log_df, *time_range).select(
                    *columns
                )
                write_tasks.append(
                    partial(batch_df.write.parquet, (staging / table / name).path)
                )
        run_concurrently(spark, *write_tasks)

        for name in reversed(time_ranges) if newest_first else time_ranges:
            for table in columns_by_table:
                (staging / table / name).move_to((landing / table).create() / name)
            yield landing.path
