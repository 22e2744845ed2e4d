"""Build an FP-tree (Han et al. 2000) of term rows and compute pairwise distance corrections.

A row's ``path`` lists the sources that use a term, in source order, each with its ``count``, the
resulting ``share``, and the share of an ``absent`` term. ``terms`` is the number of terms with
that exact path. Rows with a common prefix share nodes, so each node-ancestor pair is evaluated
once for all the terms that pass through the node.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from metricloom.llm.kernels import arrays


class Tree(NamedTuple):
    """Per-node arrays: the entry that created the node, its parent or -1, and its term count."""

    entry: np.ndarray
    parent: np.ndarray
    weight: np.ndarray


def build_tree(lengths: np.ndarray, items: np.ndarray, row_weights: np.ndarray) -> Tree:
    """Build a prefix tree in which each row shares its common prefix with the previous row.

    Sorted rows give maximal prefix sharing. Any other order is valid but shares fewer nodes.
    """
    row = arrays.segment_ids(lengths)
    depth = arrays.concat_ranges(0, lengths)
    prev_length = np.append(0, lengths[:-1])[row]
    differs = (depth >= prev_length) | (
        items != items[np.arange(len(items)) - prev_length]
    )
    prefix_len = np.minimum.reduceat(
        np.where(differs, depth, len(items)), np.flatnonzero(depth == 0)
    )

    # In level order, entries that share a node are contiguous.
    level_order = np.argsort(depth, kind="stable")
    is_new = (depth >= prefix_len[row])[level_order]
    node_ids = np.empty_like(level_order)
    node_ids[level_order] = np.cumsum(is_new) - 1
    entry = level_order[is_new]
    weight = np.add.reduceat(row_weights[row[level_order]], np.flatnonzero(is_new))
    return Tree(entry, np.where(depth[entry] > 0, node_ids[entry - 1], -1), weight)


def pair_corrections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the correction ``value`` from shared terms for each (``group``, ``other``) pair."""
    for batch in filter(len, batches):
        group, count, share, absent = map(np.asarray, batch["path"].flatten().flatten())
        groups, group_idx = np.unique(group, return_inverse=True)
        items = np.unique(count, return_inverse=True)[1] * len(groups) + group_idx
        lengths = np.asarray(batch["path"].value_lengths(), np.int64)
        tree = build_tree(lengths, items, np.asarray(batch["terms"]))

        pair_keys = np.zeros(0, np.int64)
        values = np.zeros((0, 2), np.int64)
        for nodes, ancestors in _iter_ancestor_pairs(tree):
            a, b = tree.entry[nodes], tree.entry[ancestors]
            shares = (share[a], absent[a]), (share[b], absent[b])
            corrections = np.column_stack(
                [_correction(*shares), _correction(*shares[::-1])]
            )
            pair_keys, values = _sum_by_key(
                np.concatenate([pair_keys, group_idx[a] * len(groups) + group_idx[b]]),
                np.concatenate([values, corrections * tree.weight[nodes, None]]),
            )
        group_pairs = groups[np.column_stack(np.divmod(pair_keys, len(groups)))]
        columns = {"group": group_pairs, "other": group_pairs[:, ::-1], "value": values}
        yield pa.record_batch(
            {name: column.ravel() for name, column in columns.items()}
        )


def _iter_ancestor_pairs(tree: Tree, chunk_size: int = 1 << 20) -> Iterator[np.ndarray]:
    """Yield all (node, ancestor) pairs in chunks of about ``chunk_size``."""
    frontier, buffered = np.stack([np.arange(len(tree.parent)), tree.parent]), []
    while frontier.size:
        frontier = frontier[:, frontier[1] >= 0]
        buffered.append(frontier)
        if not frontier.size or sum(level.shape[1] for level in buffered) >= chunk_size:
            yield np.hstack(buffered)
            buffered = []
        frontier = np.stack([frontier[0], tree.parent[frontier[1]]])


def _correction(
    shares: tuple[np.ndarray, ...], other_shares: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return a term's true distance minus that counted by assuming it absent on either side."""
    (p, p0), (q, q0) = shares, other_shares
    return _distance(p, q) - _distance(p, q0) - _distance(p0, q) + _distance(p0, q0)


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    run_starts, _ = arrays.runs(keys[order])
    return keys[order[run_starts]], np.add.reduceat(values[order], run_starts)
