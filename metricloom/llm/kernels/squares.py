"""Find the periodic runs of a word sequence with a suffix automaton and a link-cut tree.

The automaton's suffix links form a tree, in which the suffixes of the current prefix are the path
from the newest state to the root. A state's ``colour`` is the end position of its last occurrence.
States with the same end position form a preferred path, which the link-cut tree stores as one splay
tree. Appending a word updates the whole path to the root, and visits amortized O(log n) preferred
paths (Sleator and Tarjan 1983).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metricloom.llm.kernels import arrays, words

_NONE, _ROOT = 0, 1
# Words are split on ASCII whitespace and compared without normalization.
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class LastOccurrences:
    """Link-cut tree over the automaton's states. Each splay root stores its path's end position."""

    def __init__(self):
        self.up, self.left, self.right, self.colour = ([_NONE, _NONE] for _ in range(4))

    def add_leaf(self, parent: int) -> None:
        """Add a new state under ``parent`` as its own preferred path."""
        self.up.append(parent)
        self.left.append(_NONE)
        self.right.append(_NONE)
        self.colour.append(0)

    def insert_above(self, state: int) -> None:
        """Insert a new state between ``state`` and its parent, on the same preferred path."""
        self._splay(state)
        new_state = len(self.up)
        left_child = self.left[state]
        self.add_leaf(state)
        self.left[new_state], self.left[state], self.up[left_child] = (
            left_child,
            new_state,
            new_state,
        )

    def access(self, state: int, end_pos: int) -> list[tuple[int, int]]:
        """Set ``end_pos`` up to the root. Return each old preferred path's last state and end."""
        paths, merged_root = [], _NONE
        while state:
            self._splay(state)
            paths.append((state, self.colour[state]))
            # Deeper states are detached from the path and keep the old end position.
            self.colour[self.right[state]] = self.colour[state]
            self.right[state] = merged_root
            merged_root, state = state, self.up[state]
        self.colour[merged_root] = end_pos
        return paths

    def _splay(self, state: int) -> None:
        up, left, right = self.up, self.left, self.right
        while left[parent := up[state]] == state or right[parent] == state:
            if (
                left[grandparent := up[parent]] == parent
                or right[grandparent] == parent
            ):
                is_zig_zig = (left[grandparent] == parent) == (left[parent] == state)
                self._rotate(parent if is_zig_zig else state)
            self._rotate(state)

    def _rotate(self, state: int) -> None:
        up, left, right = self.up, self.left, self.right
        parent = up[state]
        grandparent = up[parent]
        same_side, opposite_side = (
            (left, right) if left[parent] == state else (right, left)
        )
        inner_child = opposite_side[state]
        same_side[parent], opposite_side[state] = inner_child, parent
        up[inner_child], up[parent], up[state] = parent, state, grandparent
        if left[grandparent] == parent:
            left[grandparent] = state
        elif right[grandparent] == parent:
            right[grandparent] = state
        else:
            self.colour[state] = self.colour[parent]


class SuffixAutomaton:
    """Online suffix automaton (Blumer et al. 1985) that keeps its link-cut tree in sync."""

    def __init__(self):
        self.edges = [{}, {}]
        self.link = [_NONE, _NONE]
        self.longest = [0, 0]
        self.tree, self.last = LastOccurrences(), _ROOT

    def append(self, word: int) -> list[tuple[int, int]]:
        """Add a word. Return the length and previous end of each visited path's longest suffix."""
        edges = self.edges
        link = self.link
        max_len = self.longest
        state, pending_states = self.last, []
        while state and word not in edges[state]:
            pending_states.append(state)
            state = link[state]
        new_state = len(link)
        self._add_state({}, _ROOT, max_len[self.last] + 1)
        self.tree.add_leaf(_ROOT)
        for source in pending_states:
            edges[source][word] = new_state
        if state:
            link[new_state] = self.tree.up[new_state] = self._exact_successor(
                state, word
            )
        self.last = new_state
        return [
            (max_len[deepest], end)
            for deepest, end in self.tree.access(new_state, max_len[new_state])[1:]
        ]

    def _exact_successor(self, state: int, word: int) -> int:
        """Get or clone the state whose longest string is that of ``state`` plus ``word``."""
        edges = self.edges
        link = self.link
        max_len = self.longest
        target = edges[state][word]
        if max_len[target] == max_len[state] + 1:
            return target
        clone = len(link)
        self._add_state(dict(edges[target]), link[target], max_len[state] + 1)
        self.tree.insert_above(target)
        link[target] = clone
        while state and edges[state][word] == target:
            edges[state][word] = clone
            state = link[state]
        return clone

    def _add_state(self, edges: dict[int, int], link: int, max_len: int) -> None:
        self.edges.append(edges)
        self.link.append(link)
        self.longest.append(max_len)


def maximal_runs(sequence: Iterable[int]) -> Iterator[tuple[int, int, int]]:
    """Return the start, length and smallest period of every run of at least two full periods.

    If a suffix last ended no more than its length ago, the two occurrences overlap or are adjacent.
    Their distance is then the smallest period, since a smaller one would imply a later occurrence.
    The suffix is the longest on its preferred path and cannot be extended to the left, so it gives
    the same run start at every later word of the run.
    """
    automaton, run_ends = SuffixAutomaton(), {}
    for end, word in enumerate(sequence, 1):
        for length, previous_end in automaton.append(word):
            if end - previous_end <= length:
                run_ends[previous_end - length, end - previous_end] = end
    return (
        (start, end - start, period)
        for (start, period), end in sorted(run_ends.items())
    )


def find_candidate_spans(
    word_ids: np.ndarray, counts: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[int, int]]:
    """Return the word spans that could contain a long run. No span crosses a text boundary.

    Each bigram of a run occurs once per period, except that the last period may lack the second
    word. A run therefore contains only bigrams that are at least that frequent in its text.
    """
    text_idx = arrays.segment_ids(counts)
    bigram_hashes = text_idx[:-1].view(np.uint64)
    for ids in (word_ids[:-1], word_ids[1:]):
        # Hash collisions are safe because they can only lengthen a candidate span.
        bigram_hashes = bigram_hashes * arrays.GOLDEN_RATIO_64 + ids.astype(np.uint64)
    _, inverse, frequencies = np.unique(
        bigram_hashes, return_inverse=True, return_counts=True
    )
    is_frequent = (frequencies[inverse] >= min_repeats - 1) & (
        text_idx[:-1] == text_idx[1:]
    )
    starts, lengths = arrays.runs(is_frequent)
    is_candidate = is_frequent[starts] & (lengths + 1 >= min_words)
    return zip(
        starts[is_candidate].tolist(), (starts + lengths + 1)[is_candidate].tolist()
    )


def find_runs(texts: pa.Array, min_words: int, min_repeats: int) -> pa.StructArray:
    """Return each text's ``n_words``, long ``runs``, and words with runs cut to one period."""
    tokenized = words.split(texts, _WHITESPACE_TO_SPACE)
    word_ids = tokenized.numbers()
    offsets = arrays.lengths_to_offsets(tokenized.counts)
    runs = [
        (span_start + start, length, period)
        for span_start, span_end in find_candidate_spans(
            word_ids, tokenized.counts, min_words, min_repeats
        )
        for start, length, period in maximal_runs(
            word_ids[span_start:span_end].tolist()
        )
        if length >= max(min_words, min_repeats * period)
    ]
    keep_mask = np.ones(len(word_ids), bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    kept_words = arrays.as_lists(
        np.diff(arrays.lengths_to_offsets(keep_mask)[offsets]),
        tokenized.spellings().filter(keep_mask),
    )

    starts, lengths, periods = np.array(runs, np.int64).reshape(-1, 3).T
    runs_per_text = np.diff(np.searchsorted(starts, offsets))
    starts = starts - np.repeat(offsets[:-1], runs_per_text)
    return arrays.as_struct(
        n_words=tokenized.counts,
        runs=arrays.as_lists(
            runs_per_text,
            arrays.as_struct(start=starts, length=lengths, period=periods),
        ),
        collapsed=pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary())).cast(
            pa.binary()
        ),
    )
