"""Keyed streaming state that retains recent buckets and the first poll each row is visible to.

Buckets and polls are integers: poll p runs at the end of bucket p. A *tally* is a row of ``KEYS``
plus one event count per metric. Each key's state is a matrix of tallies, sorted by ``KEYS``.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

KEYS = ("bucket", "user_id", "poll")
_BUCKET, _USER, _POLL = range(len(KEYS))


def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch by ``KEYS`` and ``arrival`` to reduce skew from heavy users."""
    for batch in batches:
        keys, count_columns = (
            batch.column_names[: len(KEYS) + 1],
            batch.column_names[len(KEYS) + 1 :],
        )
        groups = pa.table(batch).group_by(keys, use_threads=False)
        sums = groups.aggregate([(name, "sum") for name in count_columns])
        yield from sums.rename_columns(batch.column_names).to_batches()


@dataclass(frozen=True)
class RecentBucketsProcessor:
    """Stateful processor that retains a bucket for its own poll and the next ``memory`` polls.

    The watermark lags the last closed poll by ``memory`` buckets. An event-time timeout fires for
    each key whenever it advances, and a key's state is removed once all its buckets have expired.
    """

    is_distinct: Mapping[str, bool]
    memory: int
    bucket_millis: int

    def update(
        self, _key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Merge new tallies into the state and emit increments per bucket and closed poll."""
        columns = [*KEYS, *self.is_distinct]
        watermark = state.getCurrentWatermarkMs()
        stored_tallies = np.frombuffer(state.get[0] if state.exists else b"", np.int64)
        chunks = [stored_tallies.reshape(-1, len(columns))]
        for batch in batches:
            chunks.append(batch[columns].to_numpy(np.int64))
            if sum(map(len, chunks)) > 2 * len(chunks[0]):
                chunks = [_sum_by(np.concatenate(chunks), len(KEYS))]
        tallies = _sum_by(np.concatenate(chunks), len(KEYS))

        last_closed_poll = watermark // self.bucket_millis + self.memory
        if len(
            retained := tallies[tallies[:, _BUCKET] + self.memory > last_closed_poll]
        ):
            state.update((retained.tobytes(),))
            state.setTimeoutTimestamp(watermark + 1)
        else:
            state.remove()
        # A zero-count heartbeat row reports the last closed poll even when there are no events.
        increments = [self._gains(tallies[tallies[:, _POLL] <= last_closed_poll])]
        increments.append(
            [[last_closed_poll, last_closed_poll, *(0 for _ in self.is_distinct)]]
        )
        output = np.insert(np.concatenate(increments), 0, last_closed_poll, axis=1)
        yield pd.DataFrame(
            output, columns=["closed", "bucket", "poll", *self.is_distinct]
        )

    def _gains(self, tallies: np.ndarray) -> np.ndarray:
        """Count the new events and new distinct users that each poll adds to each bucket."""
        increments = np.delete(tallies, _USER, axis=1)
        for metric_idx in np.flatnonzero(list(self.is_distinct.values())):
            counts = increments[:, len(KEYS) - 1 + metric_idx]
            nonzero_idx = np.flatnonzero(counts)
            counts[nonzero_idx] = _is_group_start(tallies[nonzero_idx, :_POLL])
        return _sum_by(increments, len(KEYS) - 1)


def _sum_by(rows: np.ndarray, keys: int) -> np.ndarray:
    """Sort and group rows by the first ``keys`` columns, and sum the remaining columns."""
    rows = rows[np.lexsort(rows[:, :keys].T[::-1])]
    group_starts = np.flatnonzero(_is_group_start(rows[:, :keys]))
    return np.hstack(
        [rows[group_starts, :keys], np.add.reduceat(rows[:, keys:], group_starts)]
    )


def _is_group_start(rows: np.ndarray) -> np.ndarray:
    return np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)]
