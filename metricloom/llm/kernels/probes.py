"""Scan texts for shingles that pass a Bloom filter. A *token* is the hash of a shingle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from metricloom.llm.kernels import arrays, words

# A token's low bits select a 64-bit filter cell. Its 6-bit fields at these shifts select the bits.
BIT_SHIFTS = (40, 46, 52)


def phrase_tokens(phrases: pa.Array) -> pa.Array:
    """Hash each phrase as a single shingle and return the tokens."""
    tokenized = words.split(phrases)
    hashes = tokenized.hashes()
    tokens = np.zeros(len(phrases), np.uint64)
    for size in np.unique(tokenized.counts):
        size_mask = tokenized.counts == size
        word_hashes = hashes[np.repeat(size_mask, tokenized.counts)]
        tokens[size_mask], _ = words.hash_shingles(
            word_hashes, tokenized.counts[size_mask], size
        )
    return pa.array(tokens.view(np.int64))


def count_tokens(
    batches: Iterator[pa.RecordBatch], cells: Broadcast, sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the tokens that pass the Bloom filter."""
    for batch in arrays.iter_text_chunks(batches):
        for tokens, _, _ in _probe_bloom_filter(
            words.split(batch["text"]), cells.value, sizes
        ):
            yield pa.record_batch(
                list(np.unique_counts(tokens)), ["token", "frequency"]
            )


def sight_tokens(
    batches: Iterator[pa.RecordBatch],
    cells: Broadcast,
    sizes: Sequence[int],
    reach: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one null-token row per text, plus one row per shingle that passes the Bloom filter.

    A shingle's ``context`` covers every window of ``reach`` words that contains the shingle.
    """
    for batch in arrays.iter_text_chunks(batches):
        tokenized = words.split(batch["text"])
        texts = pa.record_batch({"key": batch["key"], "n_words": tokenized.counts})
        nulls = pa.nulls(len(batch), pa.int64())
        yield _build_match_batch(texts, nulls, nulls, nulls, [None] * len(batch))

        offsets = arrays.lengths_to_offsets(tokenized.counts)
        for size, (tokens, text_idx, positions) in zip(
            sizes, _probe_bloom_filter(tokenized, cells.value, sizes)
        ):
            starts = np.maximum(positions + size - reach, 0)
            ends = np.minimum(positions + reach, tokenized.counts[text_idx])
            for rows in arrays.chunk_slices(ends - starts, arrays.CHUNK_BYTES):
                base = offsets[text_idx[rows]]
                contexts = list(
                    map(tokenized.phrase, base + starts[rows], base + ends[rows])
                )
                matched = texts.take(text_idx[rows])
                yield _build_match_batch(
                    matched, tokens[rows], positions[rows], starts[rows], contexts
                )


def _probe_bloom_filter(
    tokenized: words.Words, cells: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple]:
    """For each shingle size, yield the passing tokens, their text indices and word positions."""
    hashes = tokenized.hashes()
    for size in sizes:
        tokens, shingle_counts = words.hash_shingles(hashes, tokenized.counts, size)
        cell = cells[(tokens & (len(cells) - 1)).view(np.int64)]
        hits = np.flatnonzero(cell)
        for shift in BIT_SHIFTS:
            hits = hits[cell[hits] >> (tokens[hits] >> shift & 63) & 1 == 1]
        offsets = arrays.lengths_to_offsets(shingle_counts)
        text_idx = np.searchsorted(offsets, hits, side="right") - 1
        yield tokens[hits].view(np.int64), text_idx, hits - offsets[text_idx]


def _build_match_batch(
    texts: pa.RecordBatch, tokens, positions, context_starts, contexts
) -> pa.RecordBatch:
    columns = [
        *texts.columns,
        tokens,
        positions,
        context_starts,
        pa.array(contexts, pa.string()),
    ]
    names = [*texts.column_names, "token", "position", "context_start", "context"]
    return pa.record_batch(columns, names)
