"""Compute MinHash signatures and exact Jaccard similarity over word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from metricloom.llm.kernels import arrays, words

SKETCH_BITS = 128
PATH_BITS = 63
# Number of cells of the text-by-shingle incidence matrix held in memory at a time.
_MATRIX_CELLS = 1 << 21


def sign(
    texts: pa.Array, size: int, num_trees: int, depth: int, seed: int
) -> pa.StructArray:
    """Return each text's LSH forest paths, its 1-bit MinHash sketch, and whether it has words.

    A path packs one label per level into an integer, with the first level in the highest bits.
    Sorted paths therefore form a prefix trie, and right-shifting a path gives an ancestor.
    """
    shingles, counts = _hashed_shingles(texts, size)
    values = (shingles >> 32).astype(np.uint32)
    starts = arrays.lengths_to_offsets(counts)[:-1][counts > 0]
    coeffs = np.random.default_rng(seed).integers(
        2**32, size=max(num_trees * depth, SKETCH_BITS)
    )
    minhashes = np.zeros((len(texts), len(coeffs)), np.uint64)
    permuted = np.empty_like(values)
    minhashes[counts > 0] = np.transpose(
        [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in coeffs.astype(np.uint32) | 1
        ]
    )

    labels = arrays.mix64(minhashes)
    bits = PATH_BITS // depth
    levels = labels[:, : num_trees * depth].reshape(len(texts), num_trees, depth) >> (
        64 - bits
    )
    paths = (levels.view(np.int64) << bits * np.arange(depth)[::-1]).sum(axis=2)
    sketch = np.packbits(labels[:, :SKETCH_BITS] & 1 == 1, axis=1).view(np.int64)
    return arrays.as_struct(
        paths=arrays.as_lists(np.full(len(texts), num_trees), paths.ravel()),
        sketch_low=sketch[:, 0],
        sketch_high=sketch[:, 1],
        has_words=counts > 0,
    )


def hash_deep_paths(
    texts: pa.Array, size: int, num_trees: int, depth: int, seed: int
) -> pa.Array:
    """Hash each text's path down to ``depth`` in every tree. All texts must contain words.

    The trees are independent of those in ``sign`` and too deep to pack a path into one integer.
    """
    shingles, counts = _hashed_shingles(texts, size)
    values = (shingles >> 32).astype(np.uint32)
    starts = arrays.lengths_to_offsets(counts)[:-1]
    coeffs = np.random.default_rng([seed, depth]).integers(
        2**32, size=(num_trees, depth)
    )
    nodes = np.zeros((num_trees, len(texts)), np.uint64)
    permuted = np.empty_like(values)
    for node, multipliers in zip(nodes, coeffs.astype(np.uint32) | 1, strict=True):
        for multiplier in multipliers:
            minhashes = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
            node[:] = arrays.mix64(node + minhashes)
    return arrays.as_lists(
        np.full(len(texts), num_trees), nodes.T.ravel().view(np.int64)
    )


def count_shingles(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each shingle in the ``texts`` column.

    Each row also has one ``item`` containing the shingle and its ``total`` distinct shingle count.
    """
    for batch in arrays.iter_text_chunks(batches):
        shingles, counts = _hashed_shingles(batch["text"], size)
        order = np.argsort(shingles, stable=True)
        hashes = shingles[order].view(np.int64)
        text_ids = arrays.segment_ids(counts)[order]
        is_first = arrays.run_start_mask(hashes) | arrays.run_start_mask(text_ids)
        hashes = hashes[is_first]
        text_ids = text_ids[is_first]
        starts, doc_freqs = arrays.runs(hashes)
        first_ids = text_ids[starts]
        columns = [
            hashes[starts],
            doc_freqs,
            batch["item"].take(first_ids),
            np.bincount(text_ids)[first_ids],
        ]
        yield pa.record_batch(columns, ["shingle", "texts", "item", "total"])


def jaccard_of_pairs(left: pa.Array, right: pa.Array, size: int) -> np.ndarray:
    """Return the row-wise Jaccard similarity of two text arrays. All texts must contain words."""
    similarities = np.zeros(len(left))
    sizes = arrays.byte_lengths(left) + arrays.byte_lengths(right)
    for rows in arrays.chunk_slices(sizes, arrays.CHUNK_BYTES):
        text_ids, shingles = words.shingle_sets(
            pa.concat_arrays([left[rows], right[rows]]), size
        )
        keys = np.sort(text_ids % len(left[rows]) << 32 | shingles)
        union_sizes = np.bincount(keys[arrays.run_start_mask(keys)] >> 32)
        similarities[rows] = (np.bincount(keys >> 32) - union_sizes) / union_sizes
    return similarities


def jaccard_matrix(
    texts: pa.Array, first: np.ndarray, second: np.ndarray, size: int
) -> np.ndarray:
    """Return the Jaccard similarity matrix between the texts indexed by ``first`` and ``second``.

    Entries that compare a text with itself are not valid.
    """
    text_ids, shingles = words.shingle_sets(texts, size)
    sizes = np.bincount(text_ids)
    is_shared = np.bincount(shingles) > 1
    text_ids = text_ids[is_shared[shingles]]
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    intersection = np.zeros((len(first), len(second)))
    width = max(_MATRIX_CELLS // len(texts), 1)
    for start in range(0, is_shared.sum(), width):
        in_chunk = (columns >= start) & (columns < start + width)
        incidence = np.zeros(
            (len(texts), min(width, is_shared.sum() - start)), np.float32
        )
        incidence[text_ids[in_chunk], columns[in_chunk] - start] = 1
        intersection += arrays.row_products(incidence, first, second)
    return intersection / (sizes[first, None] + sizes[second] - intersection)


def _hashed_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    tokens = words.split(texts)
    return words.hash_shingles(
        *words.pad_short_texts(tokens.hashes(), tokens.counts, size), size
    )
