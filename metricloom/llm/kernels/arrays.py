"""Helpers for ragged data stored as flat NumPy arrays with offsets, including Arrow conversion."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per chunk, sized to keep the working arrays in the CPU cache.
CHUNK_BYTES = 1 << 19
# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls count as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size is at most ``limit`` plus one row."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return np.asarray(pc.binary_length(texts).fill_null(0), np.int64)


def iter_text_chunks(batches: Iterable, limit: int = CHUNK_BYTES) -> Iterator:
    """Split text arrays, or record batches with ``text``, into chunks of about ``limit`` bytes."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        yield from (batch[rows] for rows in chunk_slices(byte_lengths(texts), limit))


def iter_list_chunks(
    batches: Iterable[pa.ListArray], limit: int = CHUNK_BYTES
) -> Iterator:
    """Split list arrays into chunks of about ``limit`` elements."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in chunk_slices(batch.value_lengths().fill_null(0), limit)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def as_lists(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from segment lengths and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def row_products(
    matrix: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the pairwise dot products of the rows selected by ``left_rows`` and ``right_rows``.

    When both operands are the same array, NumPy exploits symmetry to compute each pair only once.
    """
    left = matrix[left_rows]
    return (
        left @ (left if np.array_equal(left_rows, right_rows) else matrix[right_rows]).T
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers bijectively so that each output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    return values ^ (values >> 29)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    block_counts = (lengths + 7) >> 3
    byte_offsets = concat_ranges(0, block_counts) << 3
    remaining_bytes = np.repeat(lengths, block_counts) - byte_offsets
    excess_bits = (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
    blocks = (
        uint64_windows(data)[np.repeat(starts, block_counts) + byte_offsets]
        << excess_bits
    )
    return np.add.reduceat(
        mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(block_counts)[:-1],
    )
