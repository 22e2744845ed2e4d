"""Vectorized word tokenization and shingling for batches of texts.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from metricloom.llm.kernels import arrays

SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
).lower()


class Words(NamedTuple):
    """The words of a batch, stored as byte spans into a buffer of space-separated texts."""

    written: np.ndarray
    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        return arrays.hash_spans(self.folded, self.starts, self.ends - self.starts)

    def spellings(self) -> pa.Array:
        """Return the normalized bytes of each word."""
        parts = (
            arrays.lengths_to_offsets(self.ends - self.starts),
            self.folded[self.folded != SPACE],
        )
        buffers = [None, *map(pa.py_buffer, parts)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as positive IDs, comparable only within this batch."""
        return _dictionary_encode(self.spellings()) + 1

    def phrase(self, start: int, end: int) -> str:
        """Join the words from ``start`` to ``end`` (exclusive) with single spaces."""
        phrase_bytes = self.folded[self.starts[start] : self.ends[end - 1]].tobytes()
        return b" ".join(phrase_bytes.split()).decode(errors="replace")


def split(texts: pa.Array, translation_table: bytes = _NORMALIZATION_TABLE) -> Words:
    """Tokenize the texts into words. A null text has no words.

    ``translation_table`` maps each byte to its normalized form, or to a space if it is a delimiter.
    """
    data, offsets = arrays.text_bytes(texts)
    raw = np.insert(data, offsets, SPACE)
    normalized = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    starts, ends = (
        (np.flatnonzero(np.diff(normalized != SPACE)) + 1).reshape(-1, 2).T.copy()
    )
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return Words(raw, normalized, starts, ends, counts)


def hash_shingles(
    hashes: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``size``-word shingles, and the shingle count per text."""
    num_windows = max(len(hashes) - size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(size):
        combined *= arrays.GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    starts, shingle_counts = _shingle_starts(counts, size)
    return arrays.mix64(combined[starts]), shingle_counts


def pad_short_texts(
    values: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad texts with 1 to ``size`` - 1 words so that each yields exactly one shingle."""
    padding = np.maximum(size - counts, 0) * (counts > 0)
    return np.insert(values, np.repeat(np.cumsum(counts), padding), 0), counts + padding


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text, shingle) ID pairs. Shingles are dictionary-encoded, not hashed."""
    words = split(texts)
    word_ids, counts = pad_short_texts(words.numbers(), words.counts, size)
    if not len(word_ids):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, shingle_counts = _shingle_starts(counts, size)
    buffer = pa.py_buffer(
        np.ascontiguousarray(sliding_window_view(word_ids, size)[starts])
    )
    shingles = pa.Array.from_buffers(
        pa.binary(size * word_ids.itemsize), len(starts), [None, buffer]
    )
    pairs = np.sort(
        arrays.segment_ids(shingle_counts) << 32 | _dictionary_encode(shingles)
    )
    return np.divmod(pairs[arrays.run_start_mask(pairs)], 1 << 32)


def _shingle_starts(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    shingle_counts = np.maximum(counts - size + 1, 0)
    return (
        arrays.concat_ranges(arrays.lengths_to_offsets(counts)[:-1], shingle_counts),
        shingle_counts,
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return np.asarray(values.dictionary_encode().indices)
