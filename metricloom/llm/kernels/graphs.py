"""Find candidate pairs, similarity edges and connected components within a single task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

NO_GROUP = -1
# Number of group IDs compared per chunk, across all linked pairs.
_GROUPS_PER_CHUNK = 1 << 16


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def contract(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Contract chunks of about ``limit`` edges to one edge from each node to its component root."""
    buffered = []
    for batch in batches:
        buffered.append(np.stack([batch["node"], batch["root"]]))
        if sum(edges.shape[1] for edges in buffered) >= limit:
            yield _contract_to_stars(np.hstack(buffered))
            buffered = []
    if buffered:
        yield _contract_to_stars(np.hstack(buffered))


def find_candidate_pairs(
    batches: Iterator[pa.RecordBatch], window: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Pair rows of the same section that are at most ``window`` apart and have similar sketches.

    Sketches must be within a Hamming distance of ``max_distance``. The input must be sorted, with
    columns for the section, the item and the two halves of the sketch.
    """
    rows = np.zeros((4, 0), np.uint64)
    for batch in batches:
        overlap = rows[:, -window:]
        rows = np.hstack([overlap, np.stack(batch.columns).view(np.uint64)])
        section, item, low, high = rows
        right = np.arange(overlap.shape[1], len(item))
        for lag in range(1, window + 1):
            right = right[right >= lag]
            right = right[section[right] == section[right - lag]]
            left = right - lag
            distance = sum(
                np.bitwise_count(half[right] ^ half[left]) for half in (low, high)
            )
            pairs = np.sort(
                item[np.stack([left, right])[:, distance <= max_distance]], axis=0
            )
            if pairs.size:
                yield pa.record_batch(
                    list(pairs.astype(np.int64, order="C")), ["left", "right"]
                )


def link_tile(tile: pa.Table, similarity_fn: Callable, threshold: float) -> pa.Table:
    """Compare a block with itself or another block, and aggregate the edges assigned to this tile.

    A pair is assigned to the first round in which both items share a group. For each item with such
    edges, return its neighbors' total copy count and a ``partner`` that preserves connectivity.
    """
    tile = tile.sort_by("item")
    item, copies, side = (tile[name].to_numpy() for name in ("item", "copies", "side"))
    contents = tile["content"].combine_chunks()
    first = np.flatnonzero(side <= 0)
    second = np.flatnonzero(side >= 0)
    adjacency = np.zeros((len(first), len(second)), bool)
    if adjacency.size:
        adjacency = similarity_fn(contents, first, second) >= threshold
    if not side.any():
        adjacency = np.triu(adjacency, 1)

    rows, columns = np.nonzero(adjacency)
    groups = np.asarray(tile["groups"].combine_chunks().flatten()).reshape(
        len(tile), -1
    )
    left, right = _pairs_without_shared_group(
        first[rows], second[columns], groups[:, : tile["round"][0].as_py()]
    )
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = item[find_component_roots(len(tile), left, right)]
    return pa.table({"item": item, "partner": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _pairs_without_shared_group(
    left: np.ndarray, right: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that do not share a group in any column."""
    while len(left) and groups.size:
        step = max(_GROUPS_PER_CHUNK // len(left), 1)
        left_groups = groups[left, :step]
        right_groups = groups[right, :step]
        groups = groups[:, step:]
        is_disjoint = ((left_groups != right_groups) | (left_groups == NO_GROUP)).all(
            axis=1
        )
        left = left[is_disjoint]
        right = right[is_disjoint]
    return left, right


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
    return pa.record_batch({"node": nodes, "root": roots})
