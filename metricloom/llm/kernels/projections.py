"""Random hyperplane LSH (Charikar 2002) and exact cosine similarity of finite, non-zero vectors."""

import numpy as np
import pyarrow as pa

from metricloom.llm.kernels import arrays

# Number of vector components and projection values held in memory at a time.
_CELLS_PER_CHUNK = 1 << 21
# Number of hash codes whose hyperplanes are held in memory at a time.
_CODES_PER_CHUNK = 32


def hash_codes(vectors: pa.Array, n_codes: np.ndarray, seed: int) -> pa.Array:
    """Return ``n_codes[i]`` 64-bit codes for vector ``i``. Each bit is its side of a hyperplane."""
    dims = np.asarray(vectors.value_lengths())
    codes = np.zeros((len(vectors), n_codes.max(initial=0)), np.int64)
    for start in range(0, codes.shape[1], _CODES_PER_CHUNK):
        chunk = codes[:, start : start + _CODES_PER_CHUNK]
        for dim in np.unique(dims[n_codes > start]):
            rng = np.random.default_rng([seed, start])
            planes = rng.standard_normal((64 * chunk.shape[1], dim), np.float32)
            indices = np.flatnonzero((dims == dim) & (n_codes > start))
            for rows in arrays.chunk_slices(
                dims[indices] + len(planes), _CELLS_PER_CHUNK
            ):
                matrix = (
                    _rescale_vectors(vectors.take(indices[rows]))
                    .reshape(-1, dim)
                    .astype(np.float32)
                )
                chunk[indices[rows]] = np.packbits(matrix @ planes.T > 0, axis=1).view(
                    np.int64
                )
    return arrays.as_lists(n_codes, codes[np.arange(codes.shape[1]) < n_codes[:, None]])


def collision_probability(cosines: np.ndarray | float) -> np.ndarray:
    """Return the probability that vectors with this cosine share a side of a random hyperplane."""
    return 1 - np.arccos(np.clip(cosines, -1, 1)) / np.pi


def agreement_of_pairs(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the row-wise ``collision_probability``. Paired vectors must have equal dimensions."""
    return collision_probability(cosine_of_pairs(left, right))


def cosine_of_pairs(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the row-wise cosine similarity. Paired vectors must have equal dimensions."""
    a = _rescale_vectors(left)
    b = _rescale_vectors(right)
    starts = arrays.lengths_to_offsets(left.value_lengths())[:-1]
    ab, aa, bb = (np.add.reduceat(x * y, starts) for x, y in ((a, b), (a, a), (b, b)))
    return ab / np.sqrt(aa * bb)


def cosine_matrix(
    vectors: pa.Array, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the cosines between rows ``first`` and ``second`` of equal-dimension vectors."""
    matrix = _rescale_vectors(vectors).reshape(len(vectors), -1)
    squared_norms = np.vecdot(matrix, matrix)
    products = arrays.row_products(matrix, first, second)
    return products / np.sqrt(np.outer(squared_norms[first], squared_norms[second]))


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Flatten to float64, scaling each vector by a power of two so squaring cannot overflow."""
    values = np.asarray(vectors.flatten(), np.float64)
    lengths = np.asarray(vectors.value_lengths())
    _, exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), arrays.lengths_to_offsets(lengths)[:-1])
    )
    return np.ldexp(values, -np.repeat(exponents, lengths))
