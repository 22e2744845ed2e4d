"""Seeded random sampling, aggregated to partial sums per replicate."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def poisson_sums(batches: Batches, keys: Sequence[str], replicates: int) -> Batches:
    """Yield Poisson bootstrap likes and views per batch and arm. Replicate 0 is the observed data."""
    for batch in batches:
        arms = {}
        for row_idx, row in enumerate(batch.to_pylist()):
            arms.setdefault(tuple(row[key] for key in keys), (row_idx, []))[1].append(
                row
            )
        for row_idx, outcomes in arms.values():
            likes, views = np.zeros((2, replicates + 1), np.int64)
            for row in outcomes:
                weights = _make_rng(row["seed"]).poisson(row["users"], replicates + 1)
                weights[0] = row["users"]
                likes += weights * row["likes"]
                views += weights * row["views"]
            yield _build_replicate_batch(
                batch.select(keys).slice(row_idx, 1),
                0,
                weighted_likes=likes,
                weighted_views=views,
            )


def subsample_sums(batches: Batches, keys: Sequence[str]) -> Batches:
    """Yield the sum, sum of squares, min and max of each page's sampled values per replicate."""
    for batch in batches:
        for row_idx, row in enumerate(batch.drop_columns("entries").to_pylist()):
            offsets, counts, values = map(
                np.asarray, batch["entries"][row_idx].values.flatten()
            )
            rng = _make_rng(row["seed"])
            positions = np.stack(
                [
                    rng.choice(
                        row["n"], row["sample_size"], replace=False, shuffle=False
                    )
                    for _ in range(row["first"], row["last"] + 1)
                ]
            )
            positions.sort()
            on_page = (positions >= offsets[0]) & (positions < offsets[-1] + counts[-1])
            samples = values[np.searchsorted(offsets, positions, side="right") - 1]
            yield _build_replicate_batch(
                batch.select(keys).slice(row_idx, 1),
                row["first"],
                total=samples.sum(axis=1, where=on_page),
                squares=np.square(samples).sum(axis=1, where=on_page),
                low=samples.min(axis=1, where=on_page, initial=np.inf),
                high=samples.max(axis=1, where=on_page, initial=-np.inf),
            )


def _make_rng(seed: int) -> np.random.Generator:
    return np.random.default_rng(seed % 2**64)


def _build_replicate_batch(
    key_row: pa.RecordBatch, start: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build one row per replicate, numbered from ``start``, repeating ``key_row`` in each."""
    n_replicates = len(next(iter(columns.values())))
    batch = key_row.take(np.zeros(n_replicates, np.int32))
    new_columns = {
        "replicate": np.arange(start, start + n_replicates, dtype=np.int32),
        **columns,
    }
    for name, values in new_columns.items():
        batch = batch.append_column(name, pa.array(values))
    return batch
