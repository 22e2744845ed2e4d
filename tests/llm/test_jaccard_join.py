"""Tests for near-duplicate text detection against brute-force pairwise Jaccard similarity."""

import random

import pytest

from metricloom.llm import crowds
from metricloom.llm.components import connected_components
from metricloom.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_clusters,
    depth_for_recall,
)
from metricloom.llm.queries import near_duplicate_classes, read_table
from metricloom.operators import layout
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_row_counts,
    replace_words,
    brute_force_components,
    generate_text,
    split_words,
)

COLUMNS = "doc_id", "n_links", "class_id"


def brute_force_jaccard_components(documents):
    def get_shingles(words):
        return {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }

    def are_linked(a, b):
        overlap = len(shingles[a] & shingles[b])
        return overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        )

    shingles = [get_shingles(split_words(text)) for _, text in documents]
    return brute_force_components([doc_id for doc_id, _ in documents], are_linked)


def test_matches_brute_force_on_sample_and_edge_cases(spark, sample, corpus):
    long_text = generate_text(1, 100_000)
    words = [f"w{n}" for n in range(200)]
    synthetic_texts = [
        long_text,
        replace_words(long_text, 1, 900),
        long_text[:300_000] + generate_text(2, 50_000),
        *(" ".join(words[:length]) for length in (14, 12, 11)),
        *(" ".join(words[start : start + 100]) for start in range(20, 100, 8)),
        "Two words",
        "two, WORDS!",
        "two words more",
        " \n\t?!",
    ]
    documents = [
        *read_table(spark, sample, "documents").select("doc_id", "text").collect(),
        *enumerate(synthetic_texts, 5000),
        *EDGE_CASE_DOCUMENTS,
        (None, "two words"),
    ]
    result_df = near_duplicate_classes(spark, corpus(documents=documents))
    assert to_row_counts(result_df, *COLUMNS) == brute_force_jaccard_components(
        documents
    )
    assert result_df.filter("kept != (doc_id <=> class_id)").isEmpty()


def test_finds_all_links_in_large_clusters_without_broadcast(frame, monkeypatch):
    monkeypatch.setattr(crowds, "BLOCK_ITEMS", 64)
    monkeypatch.setattr(layout, "BROADCAST_ROWS", 0)
    original = generate_text(1, 150)
    footer = generate_text(2, 60)
    texts = [
        *(replace_words(original, n, n % 6) for n in range(400)),
        *(f"{generate_text(n, n % 30)} {footer}" for n in range(10, 250)),
    ]
    documents = list(enumerate(texts))
    assert to_row_counts(
        jaccard_clusters(frame(documents)), *COLUMNS
    ) == brute_force_jaccard_components(documents)


def test_texts_that_share_only_a_footer_are_not_compared(frame, monkeypatch):
    compared_texts = []
    original_count_links = crowds.count_links

    def count_links_spy(candidates_df, *args):
        compared_texts.extend(row.content for row in candidates_df.collect())
        return original_count_links(candidates_df, *args)

    monkeypatch.setattr(crowds, "count_links", count_links_spy)
    # The footer has 80 shingles, so adding 20 unique words puts the similarity at the threshold.
    unique_words = [[f"w{n}x{index}" for index in range(n % 40)] for n in range(200)]
    documents = [
        (n, " ".join([*words, generate_text(1, 84)]))
        for n, words in enumerate(unique_words)
    ]
    assert to_row_counts(
        jaccard_clusters(frame(documents)), *COLUMNS
    ) == brute_force_jaccard_components(documents)
    assert {len(text.split()) - 84 for text in compared_texts} == set(range(21))


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(frame):
    text = generate_text(1, 100)
    duplicates = [(3, text), (2, replace_words(text, 1, 1)), (None, text), (9005, text)]
    deduplicated_df = drop_near_duplicates(frame([*duplicates, *EDGE_CASE_DOCUMENTS]))
    assert to_row_counts(deduplicated_df) == to_row_counts(
        frame([duplicates[1], *set(EDGE_CASE_DOCUMENTS)])
    )


def test_prefix_depth_decreases_with_higher_recall_or_lower_threshold():
    assert [
        depth_for_recall(0.8, 32, recall) for recall in (0.99, 0.9999, 0.99999)
    ] == [8, 6, 5]
    assert depth_for_recall(0.5, 32, 0.999) == 2
    with pytest.raises(ValueError, match="cannot reach"):
        depth_for_recall(0.5, 2, 0.999)


def test_connected_components_span_partitions_for_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (2000, 2001),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task=100
    )
    expected = {0: range(200), 500: [*range(500, 700), 999], 2000: [2000, 2001]}
    assert dict(roots_df.collect()) == {
        n: root for root, nodes in expected.items() for n in nodes
    }


def test_empty_input_returns_no_rows(spark, corpus):
    assert near_duplicate_classes(spark, corpus()).collect() == []
