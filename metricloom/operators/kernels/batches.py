"""Adapt Arrow columns of series to vectorized NumPy functions that fit many series at once."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa

# Per-call limits on the number of series and on total values across columns, to bound memory use.
CHUNK, CHUNK_VALUES = 128, 1 << 17


def fit_in_chunks(
    fit_fn: Callable[..., Mapping[str, np.ndarray]], **options
) -> Callable:
    """Wrap ``fit_fn`` as a function from Arrow columns to a struct column.

    The first column holds the series. ``fit_fn`` receives chunks of equal-length series, with list
    columns converted to matrices and nulls to NaN, and returns arrays with one row per series.
    """

    def fit_series(*columns: pa.Array) -> pa.Array:
        lengths = np.asarray(columns[0].value_lengths())
        order = np.argsort(lengths, kind="stable")
        chunk_results = []
        for length_group in np.split(
            order, np.flatnonzero(np.diff(lengths[order])) + 1
        ):
            values_per_series = sum(
                _to_numpy(column.take(length_group[:1])).size for column in columns
            )
            chunk_size = min(CHUNK, 1 + CHUNK_VALUES // max(values_per_series, 1))
            for indices in np.split(
                length_group, range(chunk_size, len(length_group), chunk_size)
            ):
                result = fit_fn(
                    *(_to_numpy(column.take(indices)) for column in columns), **options
                )
                fields = [_to_arrow(values) for values in result.values()]
                chunk_results.append(pa.StructArray.from_arrays(fields, list(result)))
        return pa.concat_arrays(chunk_results).take(np.argsort(order))

    return fit_series


def _to_numpy(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return np.asarray(column.flatten(), dtype=float).reshape(len(column), -1)
    return np.asarray(column)


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values, from_pandas=True)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets, _to_arrow(values.reshape(-1, *values.shape[2:]))
    )
