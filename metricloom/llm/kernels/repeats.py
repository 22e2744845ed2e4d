"""Find duplicate byte windows by shuffling messages between document blocks and suffix buckets.

A *message* is one row sent from a block to a bucket or back, with its entries in list columns.
``stop`` is its destination, and each entry has a ``route``. Initially these are the entry's sender
and receiver. Each hop swaps one digit between the two, until ``stop`` is the receiver and ``route``
the sender. This limits each block or bucket to ``fan_out`` messages per hop, regardless of how
many blocks and buckets there are.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from metricloom.llm.kernels import arrays, suffixes
from metricloom.llm.kernels.suffixes import Stretches

_MAX_ID = np.iinfo(np.int64).max
# Blocks report each anchor's window count in units of _UNIT. Reaching _CEILING marks it as hot.
_UNIT, _CEILING = 32, 127
# Target number of suffixes per sort. A chunk may be larger to keep an anchor's suffixes together.
_SORT_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class RepeatSearch:
    """The five search stages in execution order, plus the relay that routes between them."""

    depth: int
    buckets: int
    hot_windows: int
    fan_out: int

    def list_anchors(self, documents: pa.Table) -> pa.Table:
        """Emit a block's distinct anchors with their ``load``, negated if in only one document."""
        _, spans = self._stretches(documents)
        run_starts, _ = arrays.runs(spans.anchors)
        loads = np.minimum(
            -(-np.add.reduceat(spans.windows, run_starts) // _UNIT), _CEILING
        )
        min_ids, max_ids = (
            op.reduceat(spans.doc_ids, run_starts) for op in (np.minimum, np.maximum)
        )
        anchors = spans.anchors[run_starts]
        loads = np.where(min_ids < max_ids, loads, -loads)
        entries = {"tag": anchors.astype(np.int32), "load": loads.astype(np.int8)}
        return self._send(documents, anchors >> 32, entries)

    def find_shared(self, messages: pa.Table) -> pa.Table:
        """Send each block its anchors that occur in multiple documents, flagging the hot ones."""
        blocks, tags, loads = _flatten_entries(messages, "route", "tag", "load")
        order = np.argsort(tags, stable=True)
        run_starts, n_blocks = arrays.runs(tags[order])
        units = np.abs(loads[order]).astype(np.int64)
        reported_windows = np.where(units < _CEILING, units * _UNIT, self.hot_windows)
        totals = np.add.reduceat(reported_windows, run_starts)
        is_shared = np.repeat(n_blocks > 1, n_blocks) | (loads[order] > 0)
        order = order[is_shared]
        is_hot = np.repeat(totals >= self.hot_windows, n_blocks)[is_shared]
        return self._send(
            messages, blocks[order], {"tag": tags[order], "is_hot": is_hot}
        )

    def send_suffixes(self, documents: pa.Table, messages: pa.Table) -> pa.Table:
        """Send the bytes of each span with a shared anchor to that anchor's bucket.

        For hot anchors, windows are deduplicated and bucketed by a hash of all their bytes.
        """
        data, spans = self._stretches(documents)
        cold, hot = self._split_shared(spans, messages)
        parts = [cold, *(self._delegates(data, chunk)[0] for chunk in self._steps(hot))]
        outgoing = Stretches(*map(np.concatenate, zip(*parts)))
        outgoing = outgoing.take(np.argsort(outgoing.anchors, stable=True))
        entries = {
            "lane": outgoing.anchors.astype(np.int8),
            "start": outgoing.starts.astype(np.int32),
            "windows": outgoing.windows.astype(np.int32),
            "doc_id": outgoing.doc_ids,
        }
        return self._send(
            documents, outgoing.anchors >> 32, entries, text=(data, outgoing)
        )

    def sort_suffixes(self, messages: pa.Table) -> pa.Table:
        """Sort a bucket's suffixes and send back the window runs also found under a lower id."""
        blocks, starts = _flatten_entries(messages, "route", "start")
        data, received = self._unpacked(messages)
        order = np.argsort(received.anchors, stable=True)
        received = received.take(order)

        dup_runs, chunk_offset = [], 0
        for chunk in self._steps(received, whole_anchors=True):
            chunk_data, positions, ids = self._suffixes_of(data, chunk)
            dup_idx = np.flatnonzero(
                suffixes.first_occurrences(chunk_data, positions, ids, self.depth) < ids
            )
            span_idx = arrays.segment_ids(chunk.windows)[dup_idx]
            run_starts, lengths = arrays.runs(
                dup_idx + span_idx - np.arange(len(dup_idx))
            )
            run_offsets = (
                dup_idx[run_starts]
                - arrays.lengths_to_offsets(chunk.windows)[span_idx[run_starts]]
            )
            entry_idx = order[chunk_offset + span_idx[run_starts]]
            dup_runs.append(
                (blocks[entry_idx], starts[entry_idx] + run_offsets, lengths)
            )
            chunk_offset += len(chunk.starts)
        blocks, starts, windows = (
            np.concatenate(part).astype(np.int32) for part in zip(*dup_runs)
        )
        return self._send(messages, blocks, {"start": starts, "windows": windows})

    def cut(self, documents: pa.Table, messages: pa.Table) -> pa.Table:
        """Return each document's merged duplicate byte spans and the bytes outside them.

        ``messages`` holds duplicates from ``sort_suffixes`` and hot anchors from ``find_shared``.
        """
        documents, data, offsets, _ = _sort_block_by_id(documents)
        starts, windows = _flatten_entries(messages, "start", "windows")
        is_marked = np.zeros(len(data), bool)
        for rows in arrays.chunk_slices(windows, _SORT_CHUNK_SIZE):
            is_marked[arrays.concat_ranges(starts[rows], windows[rows])] = True
        if messages["tag"].null_count < len(messages):
            _, hot = self._split_shared(self._stretches(documents)[1], messages)
            for chunk in self._steps(hot):
                distinct, inverse = self._delegates(data, chunk)
                has_higher_id = (
                    np.repeat(chunk.doc_ids, chunk.windows) > distinct.doc_ids[inverse]
                )
                is_duplicate = has_higher_id | is_marked[distinct.starts[inverse]]
                is_marked[arrays.concat_ranges(chunk.starts, chunk.windows)] = (
                    is_duplicate
                )
        spans, kept_bytes = _remove_marked_spans(data, offsets, is_marked, self.depth)
        columns = [
            documents["doc_id"],
            np.diff(offsets),
            spans,
            kept_bytes,
            documents["count"],
        ]
        return pa.table(columns, ["doc_id", "n_bytes", "spans", "kept", "count"])

    def relay(self, hop: int, messages: pa.Table) -> pa.Table:
        """Regroup the entries received at one ``stop`` into messages for the next hop."""
        names = [
            name for name in messages.column_names if name not in ("stop", "packed")
        ]
        entries = dict(zip(names, _flatten_entries(messages, *names)))
        text = self._unpacked(messages) if "packed" in messages.column_names else None
        return self._send(messages, entries.pop("route"), entries, text, hop)

    def _send(
        self,
        source: pa.Table,
        routes: np.ndarray,
        entries: Mapping[str, np.ndarray],
        text: tuple[np.ndarray, Stretches] | None = None,
        hop: int = 0,
    ) -> pa.Table:
        """Build one message per value of the next route digit, with its ``text`` compressed."""
        stop = source["stop"][0].as_py()
        stride = self.fan_out**hop
        deltas = (
            routes // stride % self.fan_out - stop // stride % self.fan_out
        ) * stride
        order = np.argsort(deltas, stable=True)
        starts, counts = arrays.runs(deltas[order])
        lists = {"route": (routes - deltas).astype(np.int32), **entries}
        columns = {
            name: arrays.as_lists(counts, values[order])
            for name, values in lists.items()
        }
        if text:
            (data, spans), compress = text, zstandard.ZstdCompressor(1).compress
            parts = (
                spans.take(order[start : start + n]) for start, n in zip(starts, counts)
            )
            payloads = [compress(self._bytes_of(data, part)) for part in parts]
            columns["packed"] = pa.array(payloads, pa.binary())
        return pa.table(
            {"stop": (stop + deltas[order[starts]]).astype(np.int32), **columns}
        )

    def _unpacked(self, messages: pa.Table) -> tuple[np.ndarray, Stretches]:
        """Return the decompressed text and each entry's span, using ``lane`` as its anchor."""
        lanes, windows, doc_ids = _flatten_entries(
            messages, "lane", "windows", "doc_id"
        )
        decompress = zstandard.ZstdDecompressor().decompress
        data = np.frombuffer(
            b"".join(decompress(row.as_py()) for row in messages["packed"]), np.uint8
        )
        starts = arrays.lengths_to_offsets(windows + self.depth - 1)[:-1]
        return data, Stretches(starts, windows, lanes, doc_ids)

    def _stretches(self, documents: pa.Table) -> tuple[np.ndarray, Stretches]:
        """Return a block's bytes and its spans sorted by anchor (a bucket and a 32-bit tag)."""
        _, data, offsets, doc_ids = _sort_block_by_id(documents)
        spans = suffixes.split_by_minimizer(data, offsets, doc_ids, self.depth)
        spans = spans._replace(anchors=self._addressed(spans.anchors))
        return data, spans.take(np.argsort(spans.anchors))

    def _addressed(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def _split_shared(
        self, spans: Stretches, messages: pa.Table
    ) -> tuple[Stretches, Stretches]:
        """Split spans with a shared anchor into cold and hot, with the hot ones in text order."""
        responses = messages.filter(messages["tag"].is_valid())
        buckets, tags, is_hot = _flatten_entries(responses, "route", "tag", "is_hot")
        shared_anchors = buckets.astype(np.int64) << 32 | tags.view(np.uint32)

        def select_spans(anchors: np.ndarray) -> Stretches:
            starts, ends = (
                spans.anchors.searchsorted(anchors, side) for side in ("left", "right")
            )
            return spans.take(arrays.concat_ranges(starts, ends - starts))

        hot = select_spans(shared_anchors[is_hot])
        return select_spans(np.sort(shared_anchors[~is_hot])), hot.take(
            np.argsort(hot.starts)
        )

    def _delegates(
        self, data: np.ndarray, chunk: Stretches
    ) -> tuple[Stretches, np.ndarray]:
        """Deduplicate windows. Return the first occurrences and each window's index into them."""
        chunk_data, positions, ids = self._suffixes_of(data, chunk)
        members, sizes = suffixes.group_equal_prefixes(
            chunk_data, positions, self.depth
        )
        first_idx = np.arange(len(positions))
        group_starts = arrays.lengths_to_offsets(sizes)[:-1]
        first_idx[members] = np.repeat(
            np.minimum.reduceat(members, group_starts), sizes
        )
        distinct, inverse = np.unique(first_idx, return_inverse=True)
        ones = np.ones(len(distinct), np.int64)
        hashes = arrays.hash_spans(chunk_data, positions[distinct], ones * self.depth)
        starts = arrays.concat_ranges(chunk.starts, chunk.windows)[distinct]
        return Stretches(starts, ones, self._addressed(hashes), ids[distinct]), inverse

    def _steps(
        self, spans: Stretches, whole_anchors: bool = False
    ) -> Iterator[Stretches]:
        starts = (
            arrays.runs(spans.anchors)[0]
            if whole_anchors
            else np.arange(len(spans.starts))
        )
        bounds = np.append(starts, len(spans.starts))
        for chunk in arrays.chunk_slices(
            np.add.reduceat(spans.windows, starts), _SORT_CHUNK_SIZE
        ):
            yield spans.take(slice(bounds[chunk.start], bounds[chunk.stop]))

    def _bytes_of(self, data: np.ndarray, spans: Stretches) -> bytes:
        view = memoryview(data)
        ends = spans.starts + spans.windows + self.depth - 1
        return b"".join(
            [view[a:b] for a, b in zip(spans.starts.tolist(), ends.tolist())]
        )

    def _suffixes_of(
        self, data: np.ndarray, spans: Stretches
    ) -> tuple[np.ndarray, ...]:
        """Return the spans' concatenated bytes, with each window's offset in them and doc id."""
        span_data = np.frombuffer(self._bytes_of(data, spans), np.uint8)
        starts = arrays.lengths_to_offsets(spans.windows + self.depth - 1)[:-1]
        return (
            span_data,
            arrays.concat_ranges(starts, spans.windows),
            np.repeat(spans.doc_ids, spans.windows),
        )


def _sort_block_by_id(
    documents: pa.Table,
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Sort a block by document id so that byte offsets are deterministic across reads."""
    documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    data, offsets = arrays.text_bytes(documents["text"].combine_chunks())
    return documents, data, offsets, documents["doc_id"].fill_null(_MAX_ID).to_numpy()


def _remove_marked_spans(
    data: np.ndarray, offsets: np.ndarray, is_marked: np.ndarray, depth: int
) -> tuple:
    """Merge windows starting at marked offsets. Return each text's spans and remaining bytes."""
    edges = np.flatnonzero(np.diff(is_marked, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2] + depth - 1
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    is_start = arrays.run_start_mask(text_idx) | (starts > np.roll(ends, 1))
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    text_idx = text_idx[is_start]

    spans = arrays.as_struct(
        start=starts - offsets[text_idx], end=ends - offsets[text_idx]
    )
    n_texts = len(offsets) - 1
    kept_lengths = np.diff(offsets) - np.bincount(
        text_idx, ends - starts, n_texts
    ).astype(np.int64)
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    buffers = [
        None,
        pa.py_buffer(arrays.lengths_to_offsets(kept_lengths).astype(np.int32)),
        pa.py_buffer(kept_bytes),
    ]
    return (
        arrays.as_lists(np.bincount(text_idx, minlength=n_texts), spans),
        pa.Array.from_buffers(pa.binary(), n_texts, buffers),
    )


def _flatten_entries(messages: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten the named list columns of the messages into NumPy arrays."""
    columns = (messages[name].combine_chunks() for name in names)
    return [column.flatten().to_numpy(zero_copy_only=False) for column in columns]
