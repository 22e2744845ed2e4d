"""Tests for the source divergence audit, using synthetic texts.

Results are compared with a brute-force sum over every source pair and term.
"""

import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from metricloom.llm import divergence
from metricloom.llm.kernels import terms
from metricloom.llm.kernels.pattern_tree import build_tree
from metricloom.llm.queries import source_divergence
from metricloom.llm.queries_sql import SOURCE_DIVERGENCE
from metricloom.operators import layout
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_row_counts,
    get_physical_plan,
    generate_text,
)


def compute_divergence_in_duckdb(folder: str) -> Counter:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return Counter(connection.sql(SOURCE_DIVERGENCE).fetchall())


def make_edge_case_documents() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 20 + [None, "", "Z", "é", "😀", "￿", *map(str, range(30))]
    rows = [
        (
            n,
            generate_text(n, rng.randint(0, 80)),
            rng.choice(["en", "de", None]),
            rng.choice(sources),
        )
        for n in range(400)
    ]
    rows += [(500, generate_text(0, 50_000), "en", "long"), (501, None, "en", "silent")]
    rows += [(502, "Ab1ab_AB É é", "de", "cased")] * 3
    rows += [(503 + n, "too rare", "xx", f"s{n}") for n in range(2)]
    return rows + [(506, "one source", "yy", "alone")] * 3 + EDGE_CASE_DOCUMENTS


def test_matches_reference_sql_on_sample(spark, sample):
    assert to_row_counts(
        source_divergence(spark, sample)
    ) == compute_divergence_in_duckdb(sample)


@pytest.mark.parametrize(
    "is_cramped", [False, True], ids=["usual", "cut into small pieces"]
)
def test_matches_reference_sql_on_edge_cases(spark, corpus, monkeypatch, is_cramped):
    folder = corpus(documents=make_edge_case_documents())
    session = spark.newSession()
    if is_cramped:
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
        monkeypatch.setattr(layout, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(terms, "HELD_ROWS", 50)
    assert to_row_counts(
        source_divergence(session, folder)
    ) == compute_divergence_in_duckdb(folder)


def test_matches_hand_computed_divergence(frame):
    # Term probabilities are 3/4 and 1/4 in 'a', 1/4 and 3/4 in 'b', and 1/2 in 'c' and overall.
    rows = [(1, "x x", "en", "a"), (2, "y y", "en", "b"), (3, "", "en", "c")]
    audit_df = divergence.audit_sources(frame(rows), min_documents=1)
    p_high = 750_000_001
    p_half = 500_000_001
    p_low = 250_000_001
    small_sq_diff = (p_high - p_half) ** 2
    large_sq_diff = (p_high - p_low) ** 2
    assert set(to_row_counts(audit_df.filter("source != 'b'").drop("lang"))) == {
        ("a", "pair", "b", large_sq_diff // p_low + large_sq_diff // p_high, 1),
        ("a", "pair", "c", 2 * (small_sq_diff // p_half), 2),
        ("a", "term", "x", small_sq_diff // p_half, 1),
        ("c", "pair", "a", small_sq_diff // p_low + small_sq_diff // p_high, 1),
        ("c", "pair", "b", small_sq_diff // p_low + small_sq_diff // p_high, 2),
    }


def test_empty_input_returns_no_rows(spark, corpus):
    assert source_divergence(spark, corpus()).collect() == []


def test_smoothed_share_is_exact_for_large_counts(spark):
    count, total = 10**15 + 7, 3 * 10**15 + 1
    (share,) = spark.sql(
        f"SELECT {divergence._smoothed_share_sql(str(count), str(total))}"
    ).first()
    assert share == 1 + divergence.SCALE * (count + 1) // total


def test_tree_has_one_node_per_prefix_weighted_by_row_count():
    rng = random.Random(2)
    path_counts = Counter(
        tuple(sorted(rng.sample(range(8), rng.randint(1, 6)))) for _ in range(300)
    )
    paths, expected = sorted(path_counts), Counter()
    for path in paths:
        expected.update(
            {path[: depth + 1]: path_counts[path] for depth in range(len(path))}
        )

    items = np.concatenate(paths)
    tree = build_tree(
        np.array([*map(len, paths)]), items, np.array([*map(path_counts.get, paths)])
    )

    def get_prefix(node):
        return (
            ()
            if node < 0
            else (*get_prefix(tree.parent[node]), items[tree.entry[node]])
        )

    assert len(tree.weight) == len(expected)
    assert {
        get_prefix(node): weight for node, weight in enumerate(tree.weight)
    } == expected


def test_top_k_term_limit_is_applied_before_shuffle(spark, sample):
    plan = get_physical_plan(source_divergence(spark, sample))
    assert "row_number(), 200, Partial" in plan
    assert (
        "Cartesian" not in plan
        and "NestedLoop" not in plan
        and "SinglePartition" not in plan
    )
