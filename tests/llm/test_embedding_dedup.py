"""Tests for near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import numpy as np

from metricloom.llm import crowds
from metricloom.llm.embedding_dedup import embedding_components, required_passes
from metricloom.llm.queries import embedding_duplicates
from tests.llm.corpus import to_row_counts, brute_force_components

COLUMNS = "vec_id", "n_links", "component_id"


def make_vector_cluster(seed: int, size: int, noise: float) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    vectors = rng.standard_normal(32) + noise * rng.standard_normal((size, 32))
    return vectors.astype(np.float32).tolist()


def brute_force_cosine_components(rows):
    def normalize(vector):
        values = np.array(vector or [0], float)
        return (
            values / np.linalg.norm(values)
            if np.isfinite(values).all() and values.any()
            else []
        )

    def are_linked(a, b):
        same_label = rows[a][2] is not None and rows[a][2] == rows[b][2]
        return (
            same_label
            and len(unit_vectors[a]) == len(unit_vectors[b])
            and np.dot(unit_vectors[a], unit_vectors[b]) >= 0.98
        )

    unit_vectors = [normalize(vector) for _, vector, _ in rows]
    return brute_force_components([row[0] for row in rows], are_linked)


def test_matches_brute_force_near_threshold_and_on_edge_cases(spark, corpus):
    arc_vectors = [
        [float(np.float32(f(step / 6))) for f in (np.cos, np.sin)] for step in range(12)
    ]
    vectors = [
        vector for seed in range(150) for vector in make_vector_cluster(seed, 3, 0.14)
    ] + arc_vectors
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *((n, vector, n // 100) for n, vector in enumerate(vectors)),
        *((600 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)),
        *((vec_id, vectors[0], 0) for vec_id in (-5, 700, 700, None)),
        *((710 + n, vectors[0], label) for n, label in enumerate((None, None, 77))),
        (700, vectors[30], 0),
        (720, [2.0**100, 0.0], 4),
    ]
    result_df = embedding_duplicates(spark, corpus(embeddings=rows))
    assert to_row_counts(result_df, *COLUMNS) == brute_force_cosine_components(rows)
    assert result_df.filter("kept != (vec_id <=> component_id)").isEmpty()


def test_finds_all_links_in_clusters_larger_than_window(frame, monkeypatch):
    monkeypatch.setattr(crowds, "BLOCK_ITEMS", 64)
    vectors = (
        make_vector_cluster(1, 300, 0.02)
        + make_vector_cluster(1, 150, 0.16)
        + make_vector_cluster(2, 200, 0.13)
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors + vectors[:1] * 200)]
    rows += rows[400:401] * 425
    assert to_row_counts(
        embedding_components(frame(rows, "embeddings"), window=4), *COLUMNS
    ) == (brute_force_cosine_components(rows))


def test_longer_prefixes_require_more_passes():
    assert required_passes(1.0, 16, 0.9999) == 1
    assert required_passes(0.98, 16, 0.9999) == 22 < required_passes(0.98, 30, 0.9999)


def test_empty_input_returns_no_rows(spark, corpus):
    assert embedding_duplicates(spark, corpus()).collect() == []
