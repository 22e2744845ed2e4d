"""Minimizer anchors for byte windows, and a depth-limited radix sort of suffixes."""

from typing import NamedTuple

import numpy as np

from metricloom.llm.kernels import arrays

# Windows per chunk, which also caps the number of windows in a span.
_CHUNK_SIZE = 1 << 15


class Stretches(NamedTuple):
    """Spans of consecutive windows with the same anchor, each within one text."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    doc_ids: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Stretches":
        """Return the spans selected by ``rows``."""
        return Stretches(*(column[rows] for column in self))


def split_by_minimizer(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, depth: int
) -> Stretches:
    """Group the sliding windows of ``depth`` bytes into spans with the same anchor.

    A window's *anchor* is its minimizer: the smallest hash among its substrings of about half its
    length (Schleimer et al. 2003). It depends only on the window's bytes, and adjacent windows
    usually share it.
    """
    uint64_view = arrays.uint64_windows(data)
    n_windows = max(len(data) - depth + 1, 0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - depth + 1, 0)] = True
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for begin in range(0, n_windows, _CHUNK_SIZE):
        minimizers = _minimizer_hashes(
            uint64_view[begin:], min(_CHUNK_SIZE, n_windows - begin), depth
        )
        run_starts = np.flatnonzero(
            arrays.run_start_mask(minimizers)
            | is_boundary[begin : begin + len(minimizers)]
        )
        starts.append(run_starts + begin)
        anchors.append(arrays.mix64(minimizers[run_starts]))
    starts = np.concatenate(starts)
    text_idx = arrays.segment_ids(np.diff(np.searchsorted(starts, offsets)))
    spans = Stretches(
        starts,
        np.diff(starts, append=n_windows),
        np.concatenate(anchors),
        doc_ids[text_idx],
    )
    return spans.take(starts + depth <= offsets[text_idx + 1])


def group_equal_prefixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Group suffixes by their first ``depth`` bytes using an MSD radix sort.

    Each pass sorts the tied groups by their next digit (as many bytes as fit in a 64-bit key next
    to the group id) and drops singleton groups. Returns the indices into ``suffixes`` of those
    still tied, in sorted order, and the sizes of their groups.
    """
    uint64_view = arrays.uint64_windows(data)
    offset = 0
    members = np.arange(len(suffixes))
    group_ids = np.ones(len(suffixes), np.uint64)
    while offset < depth and len(members):
        width = min((64 - int(group_ids[-1]).bit_length()) // 8, depth - offset)
        digits = uint64_view[offset:][suffixes[members]].byteswap(inplace=True) >> (
            64 - 8 * width
        )
        keys = group_ids << (8 * width) | digits
        # After the first pass the keys are nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, stable=offset > 0)
        is_first = arrays.run_start_mask(keys[order])
        is_tied = ~(is_first & np.append(is_first[1:], True))
        members = members[order[is_tied]]
        group_ids = np.cumsum(is_first[is_tied], dtype=np.uint64)
        offset += width
    return members, arrays.runs(group_ids)[1]


def first_occurrences(
    data: np.ndarray, suffixes: np.ndarray, doc_ids: np.ndarray, depth: int
) -> np.ndarray:
    """For each suffix, return the minimum doc id among those sharing its first ``depth`` bytes."""
    members, sizes = group_equal_prefixes(data, suffixes, depth)
    min_ids = doc_ids.copy()
    starts = arrays.lengths_to_offsets(sizes)[:-1]
    min_ids[members] = np.repeat(np.minimum.reduceat(doc_ids[members], starts), sizes)
    return min_ids


def _minimizer_hashes(
    uint64_view: np.ndarray, n_windows: int, depth: int
) -> np.ndarray:
    ngram_size = max(depth // 2 - 1, 1)
    hashes = np.zeros(n_windows + depth - ngram_size, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes += uint64_view[offset : offset + len(hashes)] << 8 * max(
            offset + 8 - ngram_size, 0
        )
        hashes *= arrays.GOLDEN_RATIO_64
    width = 1
    while step := min(width, len(hashes) - n_windows):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes
