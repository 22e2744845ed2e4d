"""Tests that incremental loads match a full load as source files arrive, move or expire."""

import os
from pathlib import Path

import pytest

from metricloom.jobs import ingest, sightings, slices
from metricloom.plans.app_calendar import LAUNCH
from metricloom.sources.folders import Folder
from metricloom.sources.increments import IncrementTracker
from metricloom.sources.manifest import ChangedHistoryError
from metricloom.sources.readers import read_arrivals, read_table
from metricloom.sources.schemas import FEED, MESSAGES
from metricloom.sources.tables import Bookmark
from tests.made_up import utc_timestamp, make_message, view, write_table
from tests.results import assert_same_rows, rows

CUTOFF = "2023-08-05 10:00:00"


def arrivals(event):
    """Build a log in arrival order, with duplicate on-time and late rows loaded at the cutoff."""
    on_time = event(2, CUTOFF)
    late = event(3, "2023-08-01", loaded_at=CUTOFF)
    cutoff_rows = [on_time, late, on_time, late, event(4, CUTOFF), on_time, late]
    return [event(1, "2023-08-04"), *cutoff_rows, event(5, "2023-08-05 10:00:05")]


def make_logs(build):
    return {
        FEED: build(view),
        MESSAGES: build(
            lambda user, *args, **kwargs: make_message(user, 9, *args, **kwargs)
        ),
    }


LOGS = make_logs(arrivals)


def ingest_feed(spark, source, target):
    ingest.ingest_feed(spark, source, target, LAUNCH)
    return ingest.read_ingested_log(spark, target, FEED)


def ingest_messages(spark, source, target):
    ingest.ingest_messages(spark, source, target, LAUNCH)
    return ingest.read_ingested_log(spark, target, MESSAGES)


def restate_slices(spark, source, target):
    slices.load_on_time_slices(spark, source, target)
    slices.merge_late_slices(spark, source, target)
    return slices.read_restated_slices(spark, target)


# Maps each job to the number of the Bookmark.advance call that commits its first increment.
JOBS = {
    ingest_feed: 1,
    ingest_messages: 2,
    restate_slices: 1,
    sightings.update_first_seen: 2,
    sightings.update_profiles: 2,
}


@pytest.fixture
def take(spark, target):
    """Return a helper that consumes a source's unread feed rows and returns their user IDs."""
    labels = [None]

    def consume_increments(source, **options):
        tracker = IncrementTracker(Folder(spark, target), labels[-1])
        user_ids = []
        for increment in tracker.increments(
            read_arrivals(spark, source, [FEED]), **options
        ):
            user_ids += [user_id for (user_id,) in rows(increment.events, "user_id")]
            labels.append(increment.label)
        return user_ids

    return consume_increments


@pytest.mark.parametrize("job", JOBS)
def test_rows_at_previous_cutoff_are_processed_once(spark, tables, target, crash, job):
    def make_source(num_rows):
        return tables(**{table: log[:num_rows] for table, log in LOGS.items()})

    job(spark, make_source(3), target)
    with crash(Bookmark, "advance", JOBS[job]):
        job(spark, make_source(4), target)
    job(spark, make_source(5), target)
    full_source = make_source(None)
    assert_same_rows(
        job(spark, full_source, target), job(spark, full_source, f"{target}-at-once")
    )


def test_lagging_log_loses_no_rows(spark, tables, target):
    feed = [view(1, "2023-08-09")]
    messages = [make_message(n, 9, f"2023-08-0{n}") for n in (2, 3)]
    for num_messages in range(3):
        source = tables(feed_actions=feed, message_actions=messages[:num_messages])
        profiles = sightings.update_profiles(spark, source, target)
    assert rows(profiles, "user_id", "row_count") == [(1, 1), (2, 1), (3, 1)]


@pytest.mark.parametrize("job", JOBS)
def test_files_are_processed_once_regardless_of_order_or_load_time(
    spark, land, target, crash, job
):
    def land_batch(*load_times):
        def build_events(event):
            return [
                event(n, "2023-08-01", loaded_at=ts) for n, ts in enumerate(load_times)
            ]

        return land(**make_logs(build_events))

    job(spark, land_batch(CUTOFF, "2099-01-01"), target)
    with crash(Bookmark, "advance", JOBS[job]):
        job(spark, land_batch(CUTOFF, "2023-08-06"), target)
    source = land_batch("2023-08-01", "2023-08-05 09:00")
    assert_same_rows(
        job(spark, source, target), job(spark, source, f"{target}-at-once")
    )


def test_partially_processed_file_is_resumed(land, take):
    source = land(
        feed_actions=[
            view(1, "2023-08-05 09:00"),
            view(2, CUTOFF),
            view(3, "2023-09-01"),
        ]
    )
    assert take(source, through=utc_timestamp("2023-08-05 09:30")) == [1]
    land(feed_actions=[view(4, "2023-08-05 08:00")])
    assert take(source, monthly=True) == [2, 4, 3]
    assert take(source) == []


def test_processed_file_is_not_reread(spark, land, target):
    source = land(feed_actions=[view(1, CUTOFF)])
    folder = Folder(spark, target)
    (first,) = IncrementTracker(folder, None).increments(
        read_arrivals(spark, source, [FEED])
    )
    (processed_file,) = Path(source, FEED).iterdir()
    original_stat = processed_file.stat()
    logs = read_arrivals(spark, land(feed_actions=[view(2, CUTOFF)]), [FEED])
    # Corrupt the file, preserving its size and mtime, so that any attempt to read it fails.
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    (second,) = IncrementTracker(folder, first.label).increments(logs)
    assert rows(second.events, "user_id") == [(2,)]
    manifest_rows = rows(
        IncrementTracker(folder, second.label).manifest(), "path", "row_count"
    )
    assert manifest_rows == [
        (f"file:{file}", 1) for file in sorted(Path(source, FEED).iterdir())
    ]


def test_handles_expired_and_compacted_files(land, take):
    expiring, *to_compact = (
        [view(1, "2023-08-05 09:00")],
        [view(2, CUTOFF)],
        [view(3, "2099-01-01")],
    )
    for feed in (expiring, *to_compact):
        source = land(feed_actions=feed)
    assert take(source) == [1, 2, 3]
    Path(source, FEED, "0.parquet").unlink()
    assert take(land(feed_actions=[view(4, "2023-08-05 08:00")])) == [4]

    Path(source, FEED, "1.parquet").unlink()
    compacted = [*to_compact[0] * 2, *to_compact[1], view(5, "2023-08-05 10:30")]
    write_table(Path(source, FEED, "2.parquet"), FEED, compacted)
    assert take(source) == [2, 5]
    assert take(source) == []


@pytest.mark.parametrize("has_files", [True, False], ids=["rewritten file", "no files"])
def test_backdated_rows_in_processed_range_raise_error(spark, tables, take, has_files):
    def make_source(*feed):
        folder = tables(feed_actions=feed)
        return folder if has_files else {FEED: read_table(spark, folder, FEED)}

    feed = [view(1, "2023-08-05 09:00"), view(2, "2099-01-01")]
    assert take(make_source(*feed)) == [1, 2]
    feed += [view(3, CUTOFF), view(4, "2023-07-01")]
    assert take(make_source(*feed)) == [3, 4]
    backdated = view(5, "2023-08-05 08:00")
    for changed_feed in ([*feed, backdated], [backdated, *feed[1:]]):
        with pytest.raises(
            ChangedHistoryError, match="2023-08-05 .* not the 2 that were read"
        ):
            take(make_source(*changed_feed))
    assert take(make_source(*feed, view(6, CUTOFF))) == [6]


@pytest.mark.parametrize(
    ("job", "has_files"),
    [(ingest_feed, False), (ingest_messages, True)],
    ids=["table", "file"],
)
def test_ingest_recovers_backdated_rows_in_processed_range(
    spark, tables, target, crash, job, has_files
):
    def make_source(num_added):
        def build_events(event):
            early = event(1, "2023-08-05 09:00")
            invalid = event(2, "1970-01-01", loaded_at=CUTOFF)
            initial = [
                early,
                invalid,
                event(3, "2023-08-05 11:00"),
                event(4, "2023-09-02 12:00"),
            ]
            added = [
                early,
                event(5, "2023-09-02 08:00"),
                invalid,
                event(6, "2023-09-03"),
            ]
            return initial + added[:num_added]

        folder = tables(**make_logs(build_events))
        return folder if has_files else {FEED: read_table(spark, folder, FEED)}

    job(spark, make_source(0), target)
    with crash(Bookmark, "advance", JOBS[job]):
        job(spark, make_source(2), target)
    job(spark, source := make_source(4), target)
    assert rows(job(spark, source, target), "user_id") == [
        (n,) for n in (1, 1, 2, 2, 3, 4, 5, 6)
    ]
    assert rows(ingest.audit_ingest(spark, target), "is_intact") == [(True,)] * 3


def test_ingest_propagates_recovered_rows_but_fails_on_missing_rows(
    spark, tables, take
):
    feed = [view(1, "2023-08-05 09:00"), view(2, CUTOFF)]
    backdated = view(3, "2023-08-05 08:00")
    ingest_feed(
        spark, source := tables(feed_actions=feed), log_path := f"{source}-ingested"
    )
    assert take(log_path) == [1, 2]
    with pytest.raises(
        ChangedHistoryError, match="2023-08-05 .* not the 2 that were read"
    ):
        ingest_feed(spark, tables(feed_actions=[backdated, feed[1]]), log_path)
    ingest_feed(spark, tables(feed_actions=[backdated, *feed]), log_path)
    assert take(log_path) == [3]


def test_uncommitted_increment_is_not_read_downstream(spark, land, take, crash):
    source = land(feed_actions=[view(1, CUTOFF)])
    ingest.ingest_feed(spark, source, log_path := f"{source}-ingested", LAUNCH)
    with crash(Bookmark, "advance"):
        ingest.ingest_feed(
            spark, land(feed_actions=[view(2, CUTOFF)]), log_path, LAUNCH
        )
    assert take(log_path) == [1]
    ingest.ingest_feed(
        spark, land(feed_actions=[view(3, "2023-08-05 08:00")]), log_path, LAUNCH
    )
    assert take(log_path) == [2, 3]


def test_failed_load_removes_scratch_dir_immediately(
    spark, tables, target, monkeypatch
):
    def fail_write(*_):
        raise OSError("killed")

    def list_scratch_dirs():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch-*"))

    dirs_before = list_scratch_dirs()
    monkeypatch.setattr(ingest, "replace_partitions", fail_write)
    with pytest.raises(OSError) as exc_info:
        ingest_messages(spark, tables(**LOGS), target)
    assert list_scratch_dirs() == dirs_before
    assert exc_info.match("killed")
