"""Tests that LSH prefix search links highly similar items exactly without comparing all pairs."""

import random
from collections import Counter
from math import comb

import numpy as np
import pytest

from metricloom.llm import linking, prefixes
from metricloom.llm.embedding_dedup import embedding_components
from metricloom.llm.jaccard_join import jaccard_clusters
from metricloom.llm.kernels import projections
from metricloom.llm.prefixes import SearchConfig, tune_prefix_lengths
from tests.llm.corpus import to_row_counts, generate_text

COSINE_SEARCH = SearchConfig(
    float(projections.collision_probability(0.98)), miss=1e-4, shortest=8
)


def make_correlated_vectors(size: int, cosine: float = 0.85) -> np.ndarray:
    """Generate vectors with the given mean cosine similarity; 5% have a neighbor at about 0.98."""
    rng = np.random.default_rng(size)
    vectors = (cosine**0.5 + (1 - cosine) ** 0.5 * rng.standard_normal((size, 64))) / 8
    vectors[::40] = vectors[1::40] + 0.025 * rng.standard_normal((size // 40, 64))
    return vectors.astype(np.float32)


def make_templated_texts(size: int) -> list[str]:
    """Generate texts from one template with eight placeholders of 20 possible values each.

    Some texts are near duplicates of the previous one, with only a few placeholders resampled.
    """
    rng = random.Random(size)
    words = generate_text(1, 120).split()
    texts = []
    placeholders = range(7, 120, 15)
    for i in range(size):
        for position in (
            rng.sample(placeholders, rng.randint(1, 3)) if i % 20 == 1 else placeholders
        ):
            words[position] = f"blank{position}way{rng.randrange(20)}"
        texts.append(" ".join(words))
    return texts


def find_cosine_neighbors(vectors: np.ndarray) -> list[np.ndarray]:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    blocks = (
        block @ unit_vectors.T >= 0.98 for block in np.array_split(unit_vectors, 20)
    )
    return [np.flatnonzero(row) for block in blocks for row in block]


def find_jaccard_neighbors(texts: list[str]) -> list[np.ndarray]:
    shingle_sets = [
        {tuple(w[n : n + 5]) for n in range(len(w) - 4)} for w in map(str.split, texts)
    ]
    shingle_index = {shingle: n for n, shingle in enumerate(set().union(*shingle_sets))}
    incidence = np.zeros((len(shingle_sets), len(shingle_index)), np.float32)
    for row, shingles in zip(incidence, shingle_sets, strict=True):
        row[[shingle_index[shingle] for shingle in shingles]] = 1
    neighbors, sizes = [], incidence.sum(axis=1)
    for block in np.array_split(incidence, 20):
        intersection = block @ incidence.T
        union = block.sum(axis=1, keepdims=True) + sizes - intersection
        neighbors += map(np.flatnonzero, 5 * intersection >= 4 * union)
    return neighbors


def classes(neighbors: list[np.ndarray]) -> Counter:
    """Compute connected components as a Counter of (node, degree, smallest node in component).

    Each adjacency list in ``neighbors`` must include the node itself.
    """
    labels = np.arange(len(neighbors))
    while not np.array_equal(
        new_labels := [labels[row].min() for row in neighbors], labels
    ):
        labels = np.array(new_labels)
    return Counter((n, len(row) - 1, labels[n]) for n, row in enumerate(neighbors))


@pytest.fixture
def comparisons(spark, monkeypatch):
    """Count exact comparisons in an accumulator. A block self-join counts each pair once."""
    accumulator = spark.sparkContext.accumulator(0)
    find_links = linking.find_links

    def count_comparisons(compare):
        def wrapper(contents, *args):
            similarities = compare(contents, *args)
            is_self_join = len(args) == 2 and np.array_equal(*args)
            accumulator.add(
                comb(len(similarities) + 1, 2) if is_self_join else similarities.size
            )
            return similarities

        return wrapper

    def find_links_spy(*args):
        *other_args, measure = args
        wrappers = {
            name: count_comparisons(getattr(measure, name))
            for name in ("of_pairs", "of_blocks")
        }
        return find_links(*other_args, measure._replace(**wrappers))

    monkeypatch.setattr(linking, "find_links", find_links_spy)
    return accumulator


def test_correlated_vectors_avoid_all_pairs_comparison(frame, comparisons):
    vectors = make_correlated_vectors(4000)
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    result_df = embedding_components(frame(rows, "embeddings"))
    assert to_row_counts(result_df, "vec_id", "n_links", "component_id") == classes(
        find_cosine_neighbors(vectors)
    )
    assert 0 < comparisons.value < len(rows) ** 2 / 20


def test_templated_texts_avoid_all_pairs_comparison(frame, comparisons):
    texts = make_templated_texts(4000)
    # This many near duplicates form an oversized bucket at any prefix length.
    texts += [f"{texts[0]} signed{n}" for n in range(100)]
    result_df = jaccard_clusters(frame(list(enumerate(texts))))
    assert to_row_counts(result_df, "doc_id", "n_links", "class_id") == classes(
        find_jaccard_neighbors(texts)
    )
    assert 0 < comparisons.value < len(texts) ** 2 / 20


def test_prefix_length_is_tuned_per_family(frame):
    families = [
        make_correlated_vectors(2000),
        make_correlated_vectors(2000, 0.0),
        make_correlated_vectors(2000, 0.999),
        make_correlated_vectors(40)[:30],
    ]
    labelled = [
        (vector, n) for n, vectors in enumerate(families) for vector in vectors.tolist()
    ]
    items = frame(
        [(n, *row) for n, row in enumerate(labelled)], "embeddings"
    ).selectExpr("vec_id AS item", "embedding AS content", "label AS family")
    plans = tune_prefix_lengths(
        items, projections.agreement_of_pairs, COSINE_SEARCH, capacity=32
    )
    family_keys = items.selectExpr("family", "xxhash64(family) AS kin").distinct()
    correlated, uncorrelated = (
        plans.join(family_keys, "kin").orderBy("family").collect()
    )
    assert (correlated.family, uncorrelated.family) == (0, 1)
    assert correlated.length > 2 * uncorrelated.length
    assert all(
        plan.rounds == COSINE_SEARCH.rounds(plan.length)
        for plan in (correlated, uncorrelated)
    )


def test_rounds_preserve_recall_and_grow_sublinearly_with_family_size():
    sizes = 1000 * 2 ** np.arange(30)
    pairs = np.zeros((30, 257))
    pairs[:, round(256 * projections.collision_probability(0.85))] = 1
    lengths, rounds = COSINE_SEARCH.cheapest(sizes, pairs)
    assert (
        (1 - COSINE_SEARCH.link_chance**lengths) ** rounds <= COSINE_SEARCH.miss
    ).all()
    assert (rounds[1:] < 1.4 * rounds[:-1]).all()
    assert lengths[-1] > 64 and rounds[-1] <= prefixes.MAX_ROUNDS


def test_supports_prefixes_longer_than_64_bits(frame):
    vectors = make_correlated_vectors(400)
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    result_df = embedding_components(frame(rows, "embeddings"), prefix_bits=66)
    assert to_row_counts(result_df, "vec_id", "n_links", "component_id") == classes(
        find_cosine_neighbors(vectors)
    )
