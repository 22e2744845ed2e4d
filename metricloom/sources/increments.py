"""Read growing logs incrementally, using a persisted manifest of processed files.

Any file missing from the manifest is new, regardless of when it lands or its rows' timestamps.
A fully processed file is never reopened and may expire.

Files may also be compacted, moved or re-exported between runs. Processed rows are then identified
by ``loaded_at`` and validated per day against the manifest's counts and checksums. A source that
is not file-based is validated this way on every run, which requires full scans. If a day fails
validation, a job that stores its processed rows finds the late events by subtracting those rows,
only in the parts of the day whose checksums differ. If the day still does not match, the run raises
``ChangedHistoryError`` and consumes nothing, so no row is silently lost.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from metricloom.functions.clock import as_utc, from_micros, sql_literal
from metricloom.operators.filters import (
    filter_arrival_time_range,
    filter_arrival_date_range,
)
from metricloom.operators.layout import join_lookup
from metricloom.sources import manifest
from metricloom.sources.folders import Folder, materialize, scratch_folder
from metricloom.sources.manifest import DAY_KEY, FILE_KEY
from metricloom.sources.readers import Arrivals
from metricloom.sources.schemas import SERVICES
from metricloom.sources.tables import RETAINED_VERSIONS, Bookmark

# A rewritten file may contain new rows exactly at the previous run's watermark. To distinguish
# them, the rows at the watermark are retained for this many of each log's latest load dates.
OPEN_DAYS = 3

_AFTER_WATERMARK_SQL = "mark IS NULL OR loaded_at > mark"


def to_label(timestamp: datetime) -> str:
    """Format a timestamp as a path-safe label that sorts chronologically."""
    utc = as_utc(timestamp)
    return f"{utc.year:04d}{utc:%m%dT%H%M%S.%f}"


def from_label(label: str | None) -> datetime | None:
    """Parse a label produced by ``to_label``, or return None if there is no label."""
    return as_utc(datetime.fromisoformat(label)) if label else None


class Increment(NamedTuple):
    """A batch of new events, which count as processed only once committed under ``label``."""

    number: int
    label: str
    events: DataFrame


class _Backlog(NamedTuple):
    """Processed manifest entries, and the ``unlisted`` events missing from the stored manifest.

    Unlisted events are new (``fresh``), duplicates from a rewritten file, or late events mixed in
    with those duplicates (``stragglers``).
    """

    taken: DataFrame
    unlisted: DataFrame
    fresh: DataFrame
    stragglers: DataFrame | None = None


@dataclass(frozen=True)
class IncrementTracker:
    """Tracks progress through the logs using the ``label`` of a table's last commit.

    A label encodes the increment number, the manifest version in ``folder``, and the load date
    through which that version's due entries have been processed. A job that stores every event can
    supply ``recall``, which returns the events of all increments up to a given number.
    """

    folder: Folder
    label: str | None
    recall: Callable[[int], DataFrame] | None = None

    @property
    def number(self) -> int:
        """The number of increments processed so far."""
        return self._position[0]

    def manifest(self) -> DataFrame:
        """Return the entries for all opened files, with committed entries marked 'taken'."""
        _, version, end_ordinal = self._position
        is_committed = f"status = 'due' AND load_date <= {sql_literal(date.fromordinal(end_ordinal))}"
        entries = self._stored(version, "entries").read(manifest.SCHEMA)
        return entries.withColumn(
            "status", F.expr(f"if({is_committed}, 'taken', status)")
        )

    def unread(self, logs: Arrivals) -> DataFrame:
        """Return the events that no increment has processed."""
        *_, new_df, late_df = self._backlog(logs)
        return (
            new_df.drop(*FILE_KEY).unionByName(late_df)
            if late_df
            else new_df.drop(*FILE_KEY)
        )

    def increments(
        self, logs: Arrivals, monthly: bool = False, through: datetime | None = None
    ) -> Iterator[Increment]:
        """Yield unprocessed events up to ``through``, in one batch or by load month, oldest first.

        Commit each increment before requesting the next. After a failure, the increment with the
        same number contains the same events, and possibly more.
        """
        with scratch_folder(self.folder.spark) as staging:
            backlog = self._backlog(logs)
            if not logs.has_files:
                # Snapshot a live table so it cannot change between being checksummed and read.
                backlog = backlog._replace(fresh=staging.write(backlog.fresh))
            version = self._position[1] % RETAINED_VERSIONS + 1
            days = self._plan(backlog, version, through)
            due_df = filter_arrival_time_range(backlog.fresh, None, through)
            start_date, late_df = None, backlog.stragglers

            for number, end_date in enumerate(
                self._cuts(days, monthly), self.number + 1
            ):
                events = filter_arrival_date_range(due_df, start_date, end_date).drop(
                    *FILE_KEY
                )
                if monthly:
                    self._begun.advance(f"{number:09d}_{end_date}")
                label = f"{number:09d}_{version}_{end_date.toordinal():07d}"
                yield Increment(
                    number, label, events.unionByName(late_df) if late_df else events
                )
                start_date, late_df = (
                    min((day for day in days if day > end_date), default=None),
                    None,
                )

    def _backlog(self, logs: Arrivals) -> _Backlog:
        entries = self.manifest()
        processed_entries = entries.filter("status = 'taken'")
        if not self.number:
            return _Backlog(processed_entries, logs.events, logs.events)

        progress_df = entries.groupBy("file").agg(
            F.expr("bool_or(status = 'taken') AS is_begun"),
            F.expr("bool_and(status = 'taken') AS is_done"),
        )
        status_df = logs.files.withColumn("is_there", F.lit(True)).join(
            progress_df, "file", "full"
        )
        # Safe to collect: one id per unfinished file is far smaller than Spark's own file listing.
        new_files, partial_files, missing_count = status_df.selectExpr(
            "collect_list(file) FILTER (WHERE is_there AND is_begun IS NOT TRUE)",
            "collect_list(file) FILTER (WHERE is_there AND is_begun AND NOT is_done)",
            "count_if(is_there IS NULL AND is_begun)",
        ).first()

        untracked_df = logs.events.filter(_build_file_filter(new_files))
        backlog = _Backlog(processed_entries, untracked_df, untracked_df)
        if new_files and missing_count:
            backlog = self._without_copies(
                backlog, processed_entries.join(logs.files, "file", "left_anti")
            )
        if not partial_files:
            return backlog
        watermarked_df = _with_watermarks(
            logs.events.filter(_build_file_filter(partial_files)),
            processed_entries.filter(_build_file_filter(partial_files)),
            "file",
        )
        union_remaining = (
            watermarked_df.filter(_AFTER_WATERMARK_SQL).drop("mark").unionByName
        )
        return backlog._replace(
            unlisted=union_remaining(untracked_df), fresh=union_remaining(backlog.fresh)
        )

    def _without_copies(
        self, backlog: _Backlog, missing_entries: DataFrame
    ) -> _Backlog:
        """Deduplicate rows rewritten from missing files, and track them under their new files."""
        moved_entries = manifest.find_moved_files(backlog.fresh, missing_entries)
        if moved_entries.isEmpty():
            return backlog
        watermarked_df = _with_watermarks(backlog.fresh, moved_entries, "service")
        rewritten_df = watermarked_df.filter("loaded_at <= mark")
        rewritten_entries = materialize(manifest.describe(rewritten_df, F.lit("taken")))

        boundary_df = _with_watermarks(
            self._open_rows(backlog.fresh, moved_entries), moved_entries, "service"
        )
        seen_df = boundary_df.filter("loaded_at = mark").drop(*FILE_KEY)
        watermarks = seen_df.select(
            "service", F.unix_micros("mark").alias("newest")
        ).distinct()
        at_watermark_df = rewritten_df.filter(
            _build_timestamp_filter(watermarks.collect())
        ).select(seen_df.columns)
        unseen_df = materialize(at_watermark_df.exceptAll(seen_df).drop("mark"))
        late_df = self._reconciled(
            rewritten_df,
            unseen_df,
            partial(manifest.differing_days, rewritten_entries, moved_entries),
        )

        stale_entries = moved_entries.join(
            rewritten_entries.select(*DAY_KEY), list(DAY_KEY), "left_semi"
        )
        unchanged_entries = backlog.taken.join(
            stale_entries, ["file", *DAY_KEY], "left_anti"
        )
        return backlog._replace(
            taken=unchanged_entries.unionByName(rewritten_entries),
            fresh=watermarked_df.filter(_AFTER_WATERMARK_SQL).drop("mark"),
            stragglers=None if late_df.isEmpty() else late_df,
        )

    def _reconciled(
        self,
        rewritten_df: DataFrame,
        late_df: DataFrame,
        find_mismatches: Callable[[DataFrame], list[Row]],
    ) -> DataFrame:
        """Return all unprocessed events in ``rewritten_df``, given the known ones in ``late_df``.

        Rows are compared only on mismatched days, and the result is verified against the checksums.
        """
        mismatches = find_mismatches(late_df)
        if mismatches and self.recall:
            date_filter = _build_date_filter(mismatches)
            processed_df = self.recall(self.number)
            source_df, stored_df = (
                df.filter(date_filter).select(late_df.columns)
                for df in (rewritten_df, processed_df)
            )
            late_df = late_df.filter(~date_filter).union(
                manifest.find_unstored_events(source_df, stored_df, len(mismatches))
            )
            # Rebalance to avoid small files: the subtraction shuffles each day across all tasks.
            late_df = materialize(late_df.hint("rebalance", "load_date", "event_date"))
            unresolved_keys = {row[: len(DAY_KEY)] for row in find_mismatches(late_df)}
            mismatches = [
                row for row in mismatches if row[: len(DAY_KEY)] in unresolved_keys
            ]
        if mismatches:
            raise manifest.build_changed_history_error(mismatches[0])
        return late_df

    def _plan(
        self, backlog: _Backlog, version: int, through: datetime | None
    ) -> list[date]:
        """Write the next manifest version and return the load dates due for processing."""
        is_due = F.expr(f"loaded_at <= {sql_literal(through)}" if through else "true")
        new_entries = manifest.describe(
            backlog.fresh, F.when(is_due, "due").otherwise("held")
        )
        entries = self._stored(version, "entries").write(
            new_entries.unionByName(backlog.taken)
        )
        agg_exprs = (
            F.expr("bool_or(status = 'due') is_due"),
            F.expr("unix_micros(max(newest)) newest"),
        )
        days = (
            entries.filter("status != 'held'")
            .groupBy(*DAY_KEY)
            .agg(*agg_exprs)
            .collect()
        )
        days.sort(key=lambda day: day.newest)

        due_dates = [day.load_date for day in days if day.is_due]
        if not (due_dates or backlog.stragglers):
            return []
        days_by_service = (
            [day for day in days if day.service == name] for name in SERVICES.values()
        )
        is_boundary = _build_timestamp_filter(
            [
                day
                for service_days in days_by_service
                for day in service_days[-OPEN_DAYS:]
            ]
        )
        previous_boundary_df = self._open_rows(backlog.unlisted, backlog.taken)
        boundary_df = backlog.unlisted.unionByName(previous_boundary_df).filter(
            is_boundary
        )
        self._stored(version, "open-rows").write(boundary_df.hint("rebalance"))
        return due_dates or [days[-1].load_date]

    def _cuts(self, days: list[date], monthly: bool) -> list[date]:
        """Return each increment's end date. A retry extends at least as far as the last attempt."""
        if not monthly:
            return days[-1:]
        number, _, attempted_end_date = (self._begun.read() or "0").partition("_")
        if int(number) > self.number:
            days = [day for day in days if str(day) >= attempted_end_date] or days[-1:]
        return list({(day.year, day.month): day for day in days}.values())

    def _open_rows(self, events: DataFrame, entries: DataFrame) -> DataFrame:
        """Read the stored boundary rows that match an entry's latest arrival time."""
        boundary_df = self._stored(self._position[1], "open-rows").read(
            dict(events.dtypes)
        )
        watermarks = entries.selectExpr("file", "service", "newest AS loaded_at")
        return boundary_df.join(watermarks, watermarks.columns, "left_semi")

    def _stored(self, version: int, table: str) -> Folder:
        return self.folder / f"version-{version}" / table

    @property
    def _position(self) -> tuple[int, ...]:
        return tuple(map(int, (self.label or "0_0_1").split("_")))

    @property
    def _begun(self) -> Bookmark:
        return Bookmark(self.folder / "begun")


def _with_watermarks(
    events: DataFrame, entries: DataFrame, group_column: str
) -> DataFrame:
    """Add a ``mark`` column with the entries' latest arrival per ``group_column`` and load date."""
    join_keys = [group_column, "load_date"]
    watermarks = entries.groupBy(*join_keys).agg(F.max("newest").alias("mark"))
    return join_lookup(events, watermarks, join_keys, watermarks.count(), "left")


def _build_file_filter(file_ids: list[int]) -> str:
    return (
        f"file IN ({', '.join(f'{file_id}L' for file_id in file_ids)})"
        if file_ids
        else "false"
    )


def _build_date_filter(days: list[Row]) -> Column:
    def build_service_filter(service: str) -> Column:
        dates = [day.load_date for day in days if day.service == service]
        return (F.col("service") == service) & F.col("load_date").isin(dates)

    return reduce(or_, map(build_service_filter, SERVICES.values()))


def _build_timestamp_filter(days: list[Row]) -> str:
    watermarks = ((day.service, sql_literal(from_micros(day.newest))) for day in days)
    predicates = (
        f"service = '{service}' AND loaded_at = {ts}" for service, ts in watermarks
    )
    return " OR ".join(predicates) or "false"
