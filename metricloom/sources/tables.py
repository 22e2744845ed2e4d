"""Parquet tables with idempotent, crash-safe writes. Each table supports one writer at a time."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from metricloom.operators.layout import repartition_by_keys
from metricloom.sources.folders import Folder
from metricloom.sources.schemas import Schema, validate_schema

RETAINED_VERSIONS = 3
LAYERS = 16

_PARTITION_PREFIX = "event_date="


def replace_partitions(df: DataFrame, folder: Folder, *partition_columns: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(folder.path)


def get_day_partitions(df: DataFrame) -> list[str]:
    """Return the partition names for the dates in ``df``, so reads can skip listing other dates."""
    dates_df = df.select("event_date").distinct().selectExpr("string(event_date)")
    return [_PARTITION_PREFIX + day for (day,) in dates_df.collect()]


@dataclass(frozen=True)
class Bookmark:
    """A job's progress marker, stored as an empty folder's name so a single rename updates it.

    Labels must increase in lexicographic order as the job progresses.
    """

    folder: Folder

    def read(self) -> str | None:
        """Return the last committed label, if any."""
        return max(self.folder.names(), default=None)

    def advance(self, label: str) -> None:
        """Commit a label. Call this only after the corresponding data is durably written."""
        current_label = self.read()
        if current_label is None:
            (self.folder / label).create()
        elif current_label < label:
            (self.folder / current_label).move_to(self.folder / label)


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table of aggregates, partitioned by ``event_date``."""

    folder: Folder
    schema: Schema

    def read(self) -> DataFrame:
        """Read the table. Returns an empty DataFrame before the first write."""
        return self.folder.read(self.schema)

    def days(self) -> set[date]:
        """Return the dates of the existing partitions."""
        names = (
            name for name in self.folder.names() if name.startswith(_PARTITION_PREFIX)
        )
        return {
            date.fromisoformat(name.removeprefix(_PARTITION_PREFIX)) for name in names
        }

    def replace_days(self, df: DataFrame, days: int | None = None) -> None:
        """Overwrite the date partitions present in ``df``, which holds at most ``days`` dates.

        A failed write leaves the table unchanged.
        """
        validate_schema(df, self.schema, self.folder.path)
        partitioned_df = repartition_by_keys(
            df.select(*self.schema), ["event_date"], days
        )
        replace_partitions(partitioned_df, self.folder, "event_date")

    def replace_day(self, day: date, df: DataFrame) -> None:
        """Overwrite one partition, even if ``df`` is empty. All rows must belong to ``day``."""
        partition = self.folder / f"{_PARTITION_PREFIX}{day}"
        previous_files = partition.names()
        self.replace_days(df, days=1)
        # Every write generates new file names, so unchanged names mean the input was empty.
        if partition.names() == previous_files:
            partition.write(df.drop("event_date").limit(0))

    def merge(
        self,
        label: str,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge changes into the affected partitions, unless this label or a later one was merged.

        ``combine`` aggregates the changes with the existing rows of those partitions. Its result
        is staged before any partition is overwritten, so an interrupted merge recovers from
        staging and never applies a change twice. ``changes_df`` is read twice and should be
        materialized.
        """
        if label <= (self.last_merge() or ""):
            return
        existing_df = self.folder.read(
            self.schema, partitions=get_day_partitions(changes_df)
        )
        self._staging.write(
            combine(existing_df.select(changes_df.columns).union(changes_df))
        )
        self._staged.advance(label)
        self._publish(label)

    def last_merge(self) -> str | None:
        """Return the label of the last merge, completing it first if it was interrupted."""
        label = self._staged.read()
        if label != self._published.read():
            self._publish(label)
        return label

    def _publish(self, label: str) -> None:
        self.replace_days(self._staging.read(self.schema))
        self._published.advance(label)

    @property
    def _staging(self) -> Folder:
        return self.folder / "_merge" / "rows"

    @property
    def _staged(self) -> Bookmark:
        return Bookmark(self.folder / "_merge" / "staged")

    @property
    def _published(self) -> Bookmark:
        return Bookmark(self.folder / "_merge" / "published")


@dataclass(frozen=True)
class SnapshotTable:
    """A table written as full snapshots. Readers always see the last committed version.

    Versions rotate through ``RETAINED_VERSIONS`` folders. This bounds storage and keeps a slow
    reader's version intact while the next ones are written.
    """

    folder: Folder
    schema: Schema

    def latest(self) -> str | None:
        """Return the label of the current version, if any."""
        return self._current()[0]

    def read(self) -> DataFrame:
        """Read the current version. Returns an empty DataFrame if none has been published."""
        return self._version(self._current()[1]).read(self.schema)

    def publish(self, label: str, df: DataFrame) -> None:
        """Write a new version, unless this label or a later one has been published."""
        latest_label, slot = self._current()
        if label <= (latest_label or ""):
            return
        validate_schema(df, self.schema, self.folder.path)
        next_slot = slot % RETAINED_VERSIONS + 1
        self._version(next_slot).write(df.select(*self.schema))
        self._bookmark.advance(f"{label}-in-{next_slot}")

    def _current(self) -> tuple[str | None, int]:
        """Return the current label and version slot. Slot 0 is never written."""
        label, _, slot = (self._bookmark.read() or "0").rpartition("-in-")
        return label or None, int(slot)

    def _version(self, slot: int) -> Folder:
        return self.folder / f"version-{slot}"

    @property
    def _bookmark(self) -> Bookmark:
        return Bookmark(self.folder / "_current")


@dataclass(frozen=True)
class LayeredTable:
    """A large table of mergeable aggregates that appends changes without reading existing data.

    Each change is written as a separate layer, and ``combine`` aggregates to one row per key.
    Every ``LAYERS``-th write compacts all layers into one. Folders are reused after ``2 * LAYERS``
    writes, which bounds storage. Readers always see the last committed state.
    """

    folder: Folder
    schema: Schema
    combine: Callable[[DataFrame], DataFrame]

    def latest(self) -> str | None:
        """Return the label of the last committed change, if any."""
        return self._current()[0]

    def layers(self) -> DataFrame:
        """Read the active layers unmerged, so a key appears once per layer that contains it."""
        _, commit_count = self._current()
        active_layers = range(max(commit_count - 1, 0) // LAYERS * LAYERS, commit_count)
        return self.folder.read(
            self.schema, partitions=list(map(_get_layer_partition, active_layers))
        )

    def read(self) -> DataFrame:
        """Read the table, merging its layers into one row per key."""
        return self.combine(self.layers())

    def add(
        self,
        label: str,
        changes_df: DataFrame,
        first: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Append a change, unless this label or a later one has been committed.

        ``first`` is a pre-commit hook that receives the written change before readers can see it.
        """
        latest_label, commit_count = self._current()
        if label <= (latest_label or ""):
            return
        validate_schema(changes_df, self.schema, self.folder.path)
        layer = self.folder / _get_layer_partition(commit_count)
        should_compact = commit_count and commit_count % LAYERS == 0
        staged_df = (self.folder / "_change" if should_compact else layer).write(
            changes_df.select(*self.schema)
        )
        if first:
            first(staged_df)
        if should_compact:
            layer.write(self.combine(self.layers().union(staged_df)))
        Bookmark(self.folder / "_current").advance(f"{label}-in-{commit_count + 1}")

    def _current(self) -> tuple[str | None, int]:
        """Return the latest label and the number of committed changes."""
        label, _, commit_count = (
            Bookmark(self.folder / "_current").read() or "0"
        ).rpartition("-in-")
        return label or None, int(commit_count)


def _get_layer_partition(number: int) -> str:
    return f"layer={number % (2 * LAYERS)}"
