"""Convert texts to sparse feature vectors of hashed words, stems and word shapes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from metricloom.llm.kernels import arrays, words

BUCKET_BITS = 22
_LONG_WORD = 12
_STEM_BYTES = 5
# Minimum word count used for normalization, so very short texts provide only weak evidence.
_SHORT_TEXT_WORDS = 30


class SparseFeatures(NamedTuple):
    """Sparse matrix with one row per text, storing non-zero entries in row-major order."""

    sizes: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with the bucket weights, or 0 for an empty row."""
        products = np.zeros(len(self.sizes))
        is_nonempty = self.sizes > 0
        starts = arrays.lengths_to_offsets(self.sizes)[:-1][is_nonempty]
        products[is_nonempty] = np.add.reduceat(
            weights[self.buckets] * self.values, starts
        )
        return products


def featurize(texts: pa.Array) -> SparseFeatures:
    """Return the square root of each text's length-normalized term frequency per hash bucket."""
    tokens = words.split(texts)
    hashes = tokens.hashes()
    row_keys = arrays.segment_ids(tokens.counts) << BUCKET_BITS
    has_stem = tokens.ends - tokens.starts >= _STEM_BYTES
    feature_hashes = np.concatenate(
        [hashes, _hash_word_shapes(tokens, hashes), _hash_stems(tokens, has_stem)]
    )
    feature_row_keys = np.concatenate([row_keys, row_keys, row_keys[has_stem]])
    entries = np.sort(
        (feature_hashes >> (64 - BUCKET_BITS)).view(np.int64) | feature_row_keys
    )
    starts, counts = arrays.runs(entries)
    rows = entries[starts] >> BUCKET_BITS
    buckets = entries[starts] & ((1 << BUCKET_BITS) - 1)
    sizes = np.bincount(rows, minlength=len(texts))
    return SparseFeatures(
        sizes,
        buckets,
        np.sqrt(counts / np.maximum(tokens.counts, _SHORT_TEXT_WORDS)[rows]),
    )


def _hash_stems(tokens: words.Words, mask: np.ndarray) -> np.ndarray:
    """Hash each selected word's prefix, so unseen word forms share a feature with known ones."""
    prefixes = arrays.uint64_windows(tokens.folded)[tokens.starts[mask]] << (
        64 - 8 * _STEM_BYTES
    )
    return arrays.mix64(prefixes)


def _hash_word_shapes(tokens: words.Words, hashes: np.ndarray) -> np.ndarray:
    """Hash the shape of each word.

    The shape covers capitalization, whether the next word is identical, and the first three bytes
    of the separator between them. If that is a single space and the word is not repeated, the word
    length is used instead of the separator.
    """
    gaps = np.minimum(np.roll(tokens.starts, -1) - tokens.ends, 3)
    is_repeated = hashes == np.roll(hashes, -1)
    last_indices = np.cumsum(tokens.counts)[tokens.counts > 0] - 1
    gaps[last_indices], is_repeated[last_indices] = 0, False
    shapes = arrays.uint64_windows(tokens.written)[tokens.ends].view(np.int64) & (
        (1 << 8 * gaps) - 1
    )
    lengths = np.minimum(tokens.ends - tokens.starts, _LONG_WORD) << 24
    shapes = (
        np.where((shapes == words.SPACE) & ~is_repeated, lengths, shapes) << 1
        | is_repeated
    )
    for positions in (tokens.starts, tokens.ends - 1):
        shapes = shapes << 1 | (tokens.written[positions] != tokens.folded[positions])
    return arrays.mix64(shapes.view(np.uint64) + arrays.GOLDEN_RATIO_64)
