"""Tests comparing substring deduplication with a brute-force index of all byte windows."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricloom.llm import repeats
from metricloom.llm.kernels.repeats import RepeatSearch
from metricloom.llm.kernels.suffixes import group_equal_prefixes
from metricloom.llm.queries import read_table, repeated_passages
from metricloom.llm.repeats import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_row_counts,
    sha256_digest,
    replace_words,
    generate_text,
)


def brute_force_remove_repeats(documents, size=50):
    ranked = [
        (float("inf") if n is None else n, n, (text or "").encode())
        for n, text in documents
    ]
    min_rank_by_window = {}
    for rank, doc_id, data in sorted(ranked, key=lambda row: row[0]):
        mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if min_rank_by_window.setdefault(data[start : start + size], rank) < rank:
                mask[start : start + size] = b"\1" * size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), mask.__getitem__)
            if is_removed
        ]
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        yield doc_id, len(data), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), deduplicated


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 0, 255]), max_size=200).map(bytes),
    st.integers(1, 30),
)
def test_radix_sort_returns_only_duplicate_windows_in_order(data, depth):
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    offsets, group_sizes = group_equal_prefixes(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    duplicates = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[offset] for offset in offsets] == duplicates
    assert list(group_sizes) == list(Counter(duplicates).values())


def test_sample_and_edge_case_rows_match_brute_force(spark, sample, corpus):
    window = "".join(chr(48 + n) for n in range(50))
    long_text = generate_text(1, 60_000)
    injected_texts = [
        *(
            window,
            f"é{window}é",
            window[1:],
            window[:25],
            window[25:],
            window * 2,
            f"{window}~{window}",
        ),
        *(long_text, replace_words(long_text, 1, 3000), generate_text(2, 30) * 3),
        *("a" * 70_000, "a" * 49, "ab" * 999 + "a" * 50),
    ]
    sample_rows = (
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    documents = [*sample_rows, *enumerate(injected_texts, 5000), *EDGE_CASE_DOCUMENTS]
    assert to_row_counts(
        repeated_passages(spark, corpus(documents=documents))
    ) == Counter(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256_digest(deduplicated),
        )
        for doc_id, size, spans, deduplicated in brute_force_remove_repeats(documents)
    )


@pytest.mark.parametrize(
    "size, hot_windows", [(50, 1), (50, 2000), (7, 300), (2, 10**6)]
)
def test_hot_anchors_and_small_blocks_match_brute_force(frame, size, hot_windows):
    footer = generate_text(1, 25)
    ids = random.Random(1).sample(range(-300, 300), 600)
    texts = [
        f"{generate_text(n % 400, 12)} {footer[n % 9 :]} {generate_text(-n, n % 5)}"
        for n in range(600)
    ]
    documents = [
        *zip(ids, texts),
        (ids[0], texts[1]),
        (None, footer),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = remove_duplicate_substrings(
        frame(documents), size, 10_000, hot_windows
    ).collect()
    actual = Counter(
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )
    assert actual == Counter(brute_force_remove_repeats(documents, size))


def test_multi_stage_shuffle_and_hot_duplicates_match_brute_force(frame):
    footer = generate_text(1, 25)
    documents = [
        (n, f"{generate_text(n % 150, 12)} {footer[n % 9 :]}") for n in range(200)
    ]
    documents += [documents[70]] * 100 + EDGE_CASE_DOCUMENTS
    rows = remove_duplicate_substrings(
        frame(documents), 50, 4_000, 2_000, fan_out=3
    ).collect()
    actual = Counter(
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )
    assert actual == Counter(brute_force_remove_repeats(documents))
    collapsed_df, _, _ = repeats._collapse_hot_duplicates(
        frame(documents).select("doc_id", "text"), 1_000
    )
    assert to_row_counts(collapsed_df.filter("doc_id = 70"), "count") == {(101,): 1}


def test_fan_out_limits_batches_per_block_regardless_of_bucket_count():
    block = pa.table(
        {"doc_id": [1], "text": [generate_text(1, 50_000).encode()], "stop": [123_456]}
    )
    batches = RepeatSearch(50, 10**6, 1 << 19, fan_out=100).list_anchors(block)
    assert (
        len(batches) == 100 and len(batches["tag"].combine_chunks().flatten()) > 10_000
    )


def test_handles_empty_input_and_null_or_empty_text(spark, corpus):
    assert repeated_passages(spark, corpus()).collect() == []
    result_df = repeated_passages(spark, corpus(documents=[(1, None), (2, "")]))
    assert to_row_counts(result_df) == Counter(
        (n, 0, 0, 0, sha256_digest("")) for n in (1, 2)
    )
