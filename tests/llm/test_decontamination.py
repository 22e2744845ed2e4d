"""Tests for benchmark contamination detection against a brute-force sliding window search."""

from collections import Counter

from metricloom.llm import decontamination
from metricloom.llm.decontamination import drop_contaminated, find_contamination
from metricloom.llm.queries import benchmark_contamination, read_table
from metricloom.operators import layout
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_row_counts,
    sha256_digest,
    replace_words,
    generate_text,
    split_words,
)

BENCHMARK_ITEM = generate_text(1, 40)
BENCHMARK = [
    (2, BENCHMARK_ITEM),
    (2, BENCHMARK_ITEM),
    (10, f"{generate_text(2, 5)} {' '.join(BENCHMARK_ITEM.split()[10:25])}"),
    (11, "Short, item!"),
    (12, "漢字"),
    (13, "la " * 12),
    (14, "one two one two one two one two one three"),
    (15, None),
    (16, "?!"),
    (None, "an item without any id"),
]
DOCUMENTS = [
    (1, f"{generate_text(3, 50)}\n{BENCHMARK_ITEM.upper()}. {generate_text(4, 50)}"),
    (2, BENCHMARK_ITEM.replace(" ", " -- ")),
    (3, " ".join(BENCHMARK_ITEM.split()[:9])),
    (4, " ".join(BENCHMARK_ITEM.split()[9:19])),
    (5, "short item short ITEM, but not short or item"),
    (6, "la " * 9),
    (7, "la " * 3000),
    (8, "two one two one two one two one three one"),
    (9, f"{generate_text(5, 200_000)} {BENCHMARK_ITEM}"),
    (10, "here is an item without any id"),
    *EDGE_CASE_DOCUMENTS,
]


def brute_force_contamination(documents, benchmark) -> Counter:
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    expected = Counter()
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in documents:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids - {None}
        ids_digest = sha256_digest(",".join(sorted(map(str, item_ids))))
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            len(item_ids),
            ids_digest,
            bool(hit_positions),
        ] += 1
    return expected


def test_matches_brute_force_on_edge_cases(spark, corpus):
    result_df = benchmark_contamination(
        spark, corpus(documents=DOCUMENTS, benchmark=BENCHMARK)
    )
    assert to_row_counts(result_df) == brute_force_contamination(DOCUMENTS, BENCHMARK)


def test_matches_brute_force_on_sample(spark, sample):
    documents = (
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    expected = brute_force_contamination(
        documents, read_table(spark, sample, "benchmark").collect()
    )
    assert to_row_counts(benchmark_contamination(spark, sample)) == expected
    assert any(row[-1] for row in expected)


def test_matches_brute_force_when_benchmark_exceeds_filter_and_broadcast_limits(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(decontamination, "FILTER_BITS", 0)
    monkeypatch.setattr(layout, "BROADCAST_ROWS", 0)
    result_df = benchmark_contamination(
        spark, corpus(documents=DOCUMENTS[:8], benchmark=BENCHMARK)
    )
    assert to_row_counts(result_df) == brute_force_contamination(
        DOCUMENTS[:8], BENCHMARK
    )


def test_fuzzy_match_finds_edited_item_within_item_sized_window(frame):
    item = generate_text(6, 100)
    halves = " ".join(item.split()[:50]), " ".join(item.split()[46:])
    documents = [
        *(
            (
                n,
                f"{generate_text(n, 30)} {replace_words(item, n, n - 10)} {generate_text(-n, 30)}",
            )
            for n in range(10, 20)
        ),
        (20, f"{halves[0]} {generate_text(7, 200)} {halves[1]}"),
        (21, " ".join(item.split()[10:95])),
    ]

    def get_shingles(words):
        return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}

    item_shingles = get_shingles(item.split())
    expected = {}
    for doc_id, text in documents:
        words = text.split()
        windows = [
            (n, min(n + 100, len(words))) for n in range(max(len(words) - 99, 1))
        ]
        overlaps = [
            len(get_shingles(words[a:b]) & item_shingles) / len(item_shingles)
            for a, b in windows
        ]
        expected[doc_id] = [
            window for window, overlap in zip(windows, overlaps) if overlap >= 0.8
        ]
    result_df = find_contamination(
        frame(documents), frame([(1, item)], "benchmark"), None, 0.8
    )
    assert {
        row.doc_id: list(map(tuple, row.spans)) for row in result_df.collect()
    } == expected
    assert expected[12] and expected[21] and not expected[19] and not expected[20]


def test_duplicate_rows_are_distributed_across_partitions(frame):
    result_df = find_contamination(
        frame([(1, BENCHMARK_ITEM)] * 900), frame([(1, BENCHMARK_ITEM)], "benchmark")
    )
    partition_sizes = to_row_counts(
        result_df.filter("size(spans) = 31").selectExpr("spark_partition_id()")
    )
    assert partition_sizes.total() == 900 and max(partition_sizes.values()) < 450


def test_drop_contaminated_keeps_clean_rows_and_all_columns(frame):
    documents_df = frame(
        [
            (1, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (9005, BENCHMARK_ITEM),
            *EDGE_CASE_DOCUMENTS,
        ]
    )
    clean_df = drop_contaminated(
        documents_df, frame([(1, BENCHMARK_ITEM)], "benchmark")
    )
    assert to_row_counts(clean_df) == to_row_counts(frame(EDGE_CASE_DOCUMENTS))


def test_empty_inputs_return_no_rows_or_no_matches(spark, corpus):
    assert benchmark_contamination(spark, corpus(benchmark=BENCHMARK)).collect() == []
    result_df = benchmark_contamination(spark, corpus(documents=EDGE_CASE_DOCUMENTS))
    assert to_row_counts(result_df) == brute_force_contamination(
        EDGE_CASE_DOCUMENTS, []
    )
