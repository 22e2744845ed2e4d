"""Byte-level BPE backed by a task-local DuckDB database."""

import heapq
from collections.abc import Callable, Mapping

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from metricloom.llm.kernels import arrays

# Each row holds one token of a word, its position and the next token. Every iteration joins these
# pairs to the merge table and merges each word's leftmost lowest-rank pair. A word with no matching
# pair has reached its fixpoint: it is emitted once more as done and skipped in later iterations.
MERGE_UNTIL_FIXPOINT = """
WITH RECURSIVE state(word, place, token, successor, done) AS (
    SELECT word, place, token, successor, false FROM letters
    UNION ALL
    SELECT word,
           (place - coalesce(place > spot, false)::INTEGER)::INTEGER,
           CASE WHEN place = spot + 1 THEN merged ELSE token END,
           CASE WHEN place = spot - 1 THEN merged ELSE successor END,
           spot IS NULL
    FROM state
    LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS spot
        FROM (
            SELECT word, min(rank + place) AS best
            FROM state JOIN merges ON pair = token * 4294967296 + successor
            WHERE NOT done
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT done AND place IS DISTINCT FROM spot
)
SELECT word, place, token FROM state WHERE done
"""

DECODE_IN_ORDER = """
SELECT text, list(spelling ORDER BY place) AS spellings
FROM encoded JOIN vocabulary USING (token)
GROUP BY text
"""

# One merge per iteration is quadratic in word length. By default, words longer than this many
# bytes use the equivalent heap-based algorithm.
MAX_SQL_WORD_LENGTH = 128
# A code point that Unicode will never assign.
UNASSIGNED = "\uffff"
# Rows per query, to bound DuckDB's memory usage.
_QUERY_ROWS = 1 << 18
_MAX_CACHE_BYTES = 16 << 20


def build_merge_table(ranks: Mapping[bytes, int]) -> pa.Table:
    """Return every mergeable token ``pair``, with the merged ID in the high 32 bits of ``rank``."""
    rows = [
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank << 32)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, 2).T.copy()), ["pair", "rank"]
    )


class Codec:
    """BPE encoder and decoder for Arrow columns. Use as a context manager to close its database."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        merges: pa.Table,
        pattern: str,
        new_char_pattern: str,
        longest_queried_word: int | None = MAX_SQL_WORD_LENGTH,
    ):
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.too_new = new_char_pattern
        self.longest_queried = (
            np.inf if longest_queried_word is None else longest_queried_word
        )
        self.known_phrases = _TokenCache()
        self.known_words = _TokenCache()
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        tokens = pa.array(ranks.values(), pa.int32())
        token_bytes = list(ranks)
        self._load("vocabulary", pa.table({"token": tokens, "spelling": token_bytes}))
        self._load("merges", merges)

    def __enter__(self) -> "Codec":
        return self

    def __exit__(self, *_) -> None:
        self.database.close()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, reusing cached phrase and word encodings."""
        return self.known_phrases.encode(
            _split_before_spaces(texts), self._encode_phrases
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if it contains an unknown ID."""
        counts = np.asarray(token_ids.value_lengths().fill_null(0))
        tokens = token_ids.flatten()
        text_ids = arrays.segment_ids(counts).astype(np.int32)
        chunks = [[] for _ in counts]
        matched_counts = np.zeros(len(counts), np.int64)
        for start in range(0, len(tokens), _QUERY_ROWS):
            rows = slice(start, start + _QUERY_ROWS)
            positions = np.arange(len(text_ids[rows]), dtype=np.int32)
            encoded = pa.table(
                {"text": text_ids[rows], "place": positions, "token": tokens[rows]}
            )
            matched_ids, token_bytes = self._ask(
                DECODE_IN_ORDER, "encoded", encoded
            ).columns
            matched_counts[matched_ids.to_numpy()] += pc.list_value_length(
                token_bytes
            ).to_numpy()
            for text_id, decoded in zip(
                matched_ids.to_pylist(), pc.binary_join(token_bytes, b"")
            ):
                chunks[text_id].append(decoded.as_py())
        return pa.array(
            list(map(b"".join, chunks)), pa.binary(), mask=matched_counts < counts
        )

    def _encode_phrases(self, phrases: pa.Array) -> pa.ListArray:
        words = pa.concat_arrays(
            map(self._split, arrays.iter_text_chunks([phrases], _QUERY_ROWS))
        )
        return self.known_words.encode(words, self._encode_words)

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text, treating characters that match ``too_new`` as unassigned."""
        words, offsets = [], [0]
        new_char_mask = pc.match_substring_regex(texts, self.too_new)
        for text, has_new_chars in zip(
            np.asarray(texts), np.asarray(new_char_mask).tolist()
        ):
            if has_new_chars:
                matches = self.pattern.finditer(
                    regex.sub(self.too_new, UNASSIGNED, text)
                )
                words += [text[match.start() : match.end()] for match in matches]
            else:
                words += self.pattern.findall(text)
            offsets.append(len(words))
        return pa.ListArray.from_arrays(offsets, pa.array(words, pa.string()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        chunks = arrays.iter_text_chunks([words.cast(pa.binary())], _QUERY_ROWS)
        return pa.concat_arrays(map(self._merge, chunks))

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word. Words already in the vocabulary skip merging."""
        data, offsets = arrays.text_bytes(words)
        lengths = np.diff(offsets)
        word_bytes = np.asarray(words)
        vocab_ids = np.array(
            [self.ranks.get(word, -1) for word in word_bytes], np.int32
        )
        slots = np.full(len(data), -1, np.int32)
        slots[offsets[:-1]] = vocab_ids
        for word_idx in np.flatnonzero(
            (vocab_ids < 0) & (lengths > self.longest_queried)
        ):
            tokens = merge_from_heap(word_bytes[word_idx], self.ranks)
            slots[offsets[word_idx] : offsets[word_idx] + len(tokens)] = tokens

        successors = np.roll(self.byte_tokens[data], -1)
        successors[offsets[1:] - 1] = -1
        byte_columns = {
            "word": arrays.segment_ids(lengths).astype(np.int32),
            "place": arrays.concat_ranges(0, lengths).astype(np.int32),
            "token": self.byte_tokens[data],
            "successor": successors,
        }
        use_sql = np.repeat(
            (vocab_ids < 0) & (lengths <= self.longest_queried), lengths
        )
        merged = self._ask(
            MERGE_UNTIL_FIXPOINT, "letters", pa.table(byte_columns).filter(use_sql)
        )
        word_idx, position, token = (column.to_numpy() for column in merged.columns)
        slots[offsets[word_idx] + position] = token
        return arrays.as_lists(
            np.add.reduceat(slots >= 0, offsets[:-1]), slots[slots >= 0]
        )

    def _load(self, table_name: str, rows: pa.Table) -> None:
        self.database.register("given", rows)
        self.database.execute(f"CREATE OR REPLACE TABLE {table_name} AS FROM given")
        self.database.unregister("given")

    def _ask(self, query: str, table_name: str, rows: pa.Table) -> pa.Table:
        # Materialize the rows so the planner can use their count to pick the hash join build side.
        self._load(table_name, rows)
        return pa.table(self.database.sql(query))


class _TokenCache:
    """Cache of token IDs by string, cleared when it exceeds its size limit."""

    def __init__(self):
        self.strings = pa.array([], pa.string())
        self.tokens = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, parts: pa.ListArray, encoder: Callable[[pa.Array], pa.Array]
    ) -> pa.ListArray:
        """Return each row's concatenated tokens. Each uncached string is encoded only once."""
        if self.strings.nbytes + self.tokens.nbytes > _MAX_CACHE_BYTES:
            self.strings, self.tokens = self.strings[:0], self.tokens[:0]
        distinct = parts.values.dictionary_encode()
        matches = np.asarray(
            pc.index_in(self.strings, distinct.dictionary).fill_null(-1)
        )
        cache_indices = np.full(len(distinct.dictionary), -1, np.int32)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if len(misses := distinct.dictionary.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self.strings) + np.arange(
                len(misses)
            )
            self.strings = pa.concat_arrays([self.strings, misses])
            self.tokens = pa.concat_arrays([self.tokens, encoder(misses)])
        # Otherwise Arrow's allocator retains the memory of every earlier copy of the two arrays.
        pa.default_memory_pool().release_unused()
        tokens = self.tokens.take(cache_indices).take(distinct.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(parts.offsets), tokens.values
        )


def merge_from_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a word in O(n log n), with the same result as the recursive query."""
    ends = {start: start + 1 for start in range(len(word))}
    starts = {end: start for start, end in ends.items()}
    heap = []

    def push_candidate(middle: int) -> None:
        if 0 < middle < len(word):
            start, end = starts[middle], ends[middle]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

    for middle in range(len(word)):
        push_candidate(middle)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends.get(start) == middle and ends.get(middle) == end:
            del ends[middle], starts[middle]
            ends[start], starts[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in ends.items()]


def _split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split each text into phrases wherever a space follows a visible ASCII character."""
    data, offsets = arrays.text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    phrases = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return arrays.as_lists(
        np.diff(np.searchsorted(bounds, offsets.astype(np.int32))), phrases
    )
