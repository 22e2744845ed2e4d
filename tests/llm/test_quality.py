"""Tests for the ordinal quality model on synthetic grades and held-out labels."""

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from metricloom.llm import ordinal, quality
from metricloom.llm.kernels.features import SparseFeatures, featurize
from metricloom.llm.queries import quality_grades, read_table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_row_counts, generate_text


def make_rated_text(seed: int, grade: int, length: int = 80) -> str:
    """Generate synthetic junk, toxic or clean text for the given grade."""
    text = generate_text(seed, length)
    return [text.upper().replace(" ", "!! "), text + " nitwit" * (length // 20), text][
        grade
    ]


RATED_DOCUMENTS = [(n, make_rated_text(n, n % 3)) for n in range(240)]
LABELS = [(n, int(n % 3 > 0), int(n % 3 == 1)) for n in range(240)]


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.5, -3.0, 3.0])
    buckets = rng.integers(4, size=20_000)
    values = rng.uniform(0, 1.5, 20_000)
    grades = np.searchsorted(
        [-1, 0.5, 2], true_weights[buckets] * values + rng.logistic(size=20_000)
    )
    model = ordinal.fit(
        SparseFeatures(np.ones(20_000, int), buckets, values), grades, 4, penalty=0.01
    )
    assert model.weights == pytest.approx(true_weights, abs=0.2)
    assert model.thresholds == pytest.approx((-1, 0.5, 2), abs=0.15)


def test_hashed_features_match_reference_implementation():
    def compute_reference_features(text):
        tokens = re.findall(
            rb"([0-9A-Za-z\x80-\xff]+)([^0-9A-Za-z\x80-\xff]*)", text.encode()
        )
        counts = Counter()
        for (word, separator), next_word in zip(
            tokens, [*(word for word, _ in tokens[1:]), b""]
        ):
            is_repeated = word.lower() == next_word.lower()
            separator = separator[:3] if next_word else b""
            shape = (
                min(len(word), 12)
                if separator == b" " and not is_repeated
                else separator
            )
            counts[word.lower()] += 1
            counts["stem", word.lower()[:5]] += len(word) >= 5
            counts[shape, is_repeated, word[:1].isupper(), word[-1:].isupper()] += 1
        return {
            name: (count / max(len(tokens), 30)) ** 0.5
            for name, count in counts.items()
        }

    texts = [make_rated_text(n, n % 3, 10 * n) for n in range(9)] + [
        "So so, SO... Ünïcödé 😀!"
    ]
    reference = list(map(compute_reference_features, texts))
    hashed = featurize(pa.array(texts))
    columns = np.unique(hashed.buckets, return_inverse=True)[1]
    matrix = np.zeros((10, 5_000))
    matrix[np.repeat(np.arange(10), hashed.sizes), columns] = hashed.values
    dot_products = [
        [sum(a[name] * b.get(name, 0) for name in a) for a in reference]
        for b in reference
    ]
    assert matrix @ matrix.T == pytest.approx(np.array(dot_products))


def test_fit_locally_maximizes_log_likelihood():
    rng = np.random.default_rng(2)
    buckets = rng.integers(3, size=2_000)
    values = rng.uniform(0, 1.5, 2_000)
    grades = np.searchsorted(
        [-1, 1], (3.0 * buckets - 4) * values + rng.logistic(size=2_000)
    )

    def log_likelihood(parameters):
        scores = parameters[buckets] * values
        thresholds = np.array([-99, *parameters[3:], 99])
        p_at_least, p_above = (
            1 / (1 + np.exp(thresholds[grades + n] - scores)) for n in (0, 1)
        )
        return np.log(p_at_least - p_above).sum()

    model = ordinal.fit(
        SparseFeatures(np.ones(2_000, int), buckets, values), grades, 3, penalty=1e-3
    )
    fitted = np.array([*model.weights, *model.thresholds])
    perturbed = fitted + rng.choice([-0.3, 0.3], (100, 5))
    assert log_likelihood(fitted) > max(map(log_likelihood, perturbed))


def test_holdout_predictions_match_labels(spark, sample):
    data_dir = str(Path(sample).with_name("sf0.1"))
    documents = read_table(spark, data_dir, "documents")
    ratings = quality.grades_from_labels(read_table(spark, data_dir, "labels"))
    model = quality.fit_quality_model(documents, ratings.where("doc_id % 4 > 0"))
    holdout_df = documents.join(ratings.where("doc_id % 4 = 0"), "doc_id")
    graded_df = quality.grade_documents(holdout_df, model)
    means = (
        graded_df.select("grade", "kept", "expected_grade")
        .toPandas()
        .groupby("grade")
        .mean()
    )
    assert means.kept[quality.CLEAN] >= 0.99
    assert means.kept[quality.TOXIC] <= 0.12 and means.kept[quality.JUNK] <= 0.02
    assert means.expected_grade.to_list() == pytest.approx([0, 1, 2], abs=0.35)


def test_detects_toxic_words_with_unseen_suffixes(frame):
    def make_text(n: int) -> str:
        # A synthetic insult with a different suffix in each text.
        insults = [
            f"nitwit{n}{suffix}" if n % 2 else f"{n}{suffix}cousin" for suffix in "abc"
        ]
        return " ".join([generate_text(n, 40), *insults, generate_text(-n, 40)])

    documents = frame([(n, make_text(n)) for n in range(100, 340)])
    labels = frame([(n, 1, n % 2) for n in range(100, 300)], "labels")
    model = quality.fit_quality_model(documents, quality.grades_from_labels(labels))
    unlabeled_df = documents.where("doc_id >= 300")
    assert to_row_counts(
        quality.filter_by_quality(unlabeled_df, model)
    ) == to_row_counts(unlabeled_df.where("doc_id % 2 = 0"))


def test_grades_edge_case_rows_and_long_texts(spark, corpus):
    trailing_junk = (
        f"{generate_text(1, 2000)} {make_rated_text(2, quality.JUNK, 100_000)}"
    )
    documents = [
        *RATED_DOCUMENTS,
        *EDGE_CASE_DOCUMENTS,
        (500, generate_text(3, 100_000)),
        (501, trailing_junk),
    ]
    labels = [
        *LABELS,
        LABELS[0],
        (None, 1, 0),
        (9001, 1, 0),
        (500, None, None),
        (777, 0, 0),
    ]
    rows = quality_grades(spark, corpus(documents=documents, labels=labels)).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(documents)
    assert all(
        rows_by_id[n].kept == (n % 3 == quality.CLEAN) for n, _ in RATED_DOCUMENTS
    )
    assert all(rows_by_id[n][1:] == (None, 0, 0, False) for n in (9001, 9002, 9003))
    assert rows_by_id[500].kept and not rows_by_id[501].kept


def test_training_sample_is_bounded_and_independent_of_row_order(frame, monkeypatch):
    samples = []
    monkeypatch.setattr(ordinal, "fit", lambda examples, *_: samples.append(examples))
    documents = frame(RATED_DOCUMENTS)
    ratings = quality.grades_from_labels(frame(LABELS, "labels"))
    quality.fit_quality_model(documents, ratings, max_examples=30)
    quality.fit_quality_model(
        documents.repartition(3), ratings.repartition(2), max_examples=30
    )
    quality.fit_quality_model(documents, ratings, max_entries=1000)
    assert len(samples[0].sizes) == 30 and np.array_equal(
        samples[0].buckets, samples[1].buckets
    )
    assert 800 < len(samples[2].buckets) <= 1000


def test_filter_accepts_custom_minimum_grade_and_preserves_columns(frame):
    documents = frame(RATED_DOCUMENTS)
    ratings = quality.grades_from_labels(frame(LABELS, "labels"))
    model = quality.fit_quality_model(documents, ratings)
    filtered_df = quality.filter_by_quality(documents, model, least_grade=quality.TOXIC)
    assert to_row_counts(filtered_df) == to_row_counts(
        documents.where("doc_id % 3 > 0")
    )


@pytest.mark.parametrize("labels", [[], [(2, 1, 0)]])
def test_keeps_all_non_blank_texts_without_negative_examples(spark, corpus, labels):
    graded_df = quality_grades(
        spark, corpus(documents=[*RATED_DOCUMENTS[:3], (3, None)], labels=labels)
    )
    assert {row.doc_id for row in graded_df.collect() if row.kept} == {0, 1, 2}


def test_empty_input_returns_no_rows(spark, corpus):
    assert quality_grades(spark, corpus(labels=LABELS)).collect() == []
