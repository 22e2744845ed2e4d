"""Grade and filter documents by quality using ordinal regression on hashed text features.

A single weight vector maps a text to a score, and ordered thresholds map the score to the
probability of reaching each grade. The model is trained on a bounded sample of rated documents.
Grading reads the full text of every document and requires no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm import ordinal
from metricloom.llm.frames import limit_arrow_batches, require, materialize
from metricloom.llm.kernels import arrays
from metricloom.llm.kernels.features import BUCKET_BITS, SparseFeatures, featurize
from metricloom.llm.ordinal import OrdinalModel

JUNK, TOXIC, CLEAN = GRADES = range(3)
MAX_EXAMPLES = 20_000
MAX_ENTRIES = 6_000_000
REGULARIZATION = 0.03

_FEATURES_SCHEMA = "struct<buckets: array<int>, values: array<float>>"


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map ``quality`` and ``toxic`` flags to a ``grade``: junk, well-formed but toxic, or clean.

    The grade is null when a flag needed to determine it is missing.
    """
    grade_expr = f"""CASE WHEN quality = 0 THEN {JUNK}
                     WHEN quality = 1 AND toxic = 1 THEN {TOXIC}
                     WHEN quality = 1 AND toxic = 0 THEN {CLEAN} END"""
    return labels.selectExpr("doc_id", f"{grade_expr} AS grade")


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    levels: int = len(GRADES),
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
    penalty: float = REGULARIZATION,
) -> OrdinalModel:
    """Fit a model to ``ratings``, which map a ``doc_id`` to a ``grade`` from 0 to ``levels`` - 1.

    Sampling is hash-based and independent of row order. To bound training memory, the sample holds
    at most ``max_examples`` full texts and ``max_entries`` feature entries in total. Ratings with
    an invalid grade, or whose document is missing or has no words, are skipped. Duplicate ratings
    count once, and conflicting ones all count. If no examples remain, the model assigns the top
    grade to every text.
    """
    require(
        levels > 1 and penalty > 0, "levels must be 2 or more, and the penalty positive"
    )
    limit_arrow_batches(documents)
    valid_ratings = ratings.select("doc_id", "grade").filter(
        F.col("grade").isin(*range(levels))
    )
    matched_ratings = valid_ratings.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_ratings = matched_ratings.orderBy(F.xxhash64("doc_id", "grade")).limit(
        max_examples
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_ratings), "doc_id"
    )
    sample_hash = F.xxhash64("doc_id", "grade", "text").alias("draw")
    examples = materialize(
        texts.select(sample_hash, "grade", _extract_features("text").alias("own")),
        "examples",
    )

    feature_counts = (
        examples.selectExpr("draw", "size(own.buckets) AS size")
        .filter("size > 0")
        .distinct()
    )
    sizes = feature_counts.orderBy("draw").limit(max_examples).toArrow()
    selected_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_entries
    ]
    if not len(selected_hashes):
        return OrdinalModel(
            np.zeros(0, np.int64), np.zeros(0), (-np.inf,) * (levels - 1)
        )
    sample = examples.select("draw", "grade", "own.*").filter(
        F.col("draw") <= int(selected_hashes[-1])
    )
    matrix, grades = _collect_training_data(
        sample.filter("size(buckets) > 0").dropDuplicates(["draw"])
    )
    pa.default_memory_pool().release_unused()
    return ordinal.fit(matrix, grades, levels, penalty)


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel,
    least_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` columns.

    The tail probability is P(grade >= ``least_grade``), using the top grade by default. ``kept``
    is true when it is at least ``min_probability``.

    A text that is null or has no words gets a null score and grade 0 with probability 1, so it is
    not kept. Long texts are not truncated. Rows are graded independently, including duplicates,
    and empty input yields empty output. Existing columns with the four output names are
    overwritten, and all others are preserved.
    """
    score = F.col("score")
    tail_prob = _tail_probability(score, _get_grade_threshold(model, least_grade))
    return documents.withColumn("score", _score(documents, model)).withColumns(
        {
            "expected_grade": sum(
                _tail_probability(score, threshold) for threshold in model.thresholds
            ),
            "tail_probability": tail_prob,
            "kept": tail_prob >= min_probability,
        }
    )


def filter_by_quality(
    documents: DataFrame,
    model: OrdinalModel,
    least_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``grade_documents`` marks as ``kept``, with their columns unchanged."""
    tail_prob = _tail_probability(
        _score(documents, model), _get_grade_threshold(model, least_grade)
    )
    return documents.filter(tail_prob >= min_probability)


def _collect_training_data(sample: DataFrame) -> tuple[SparseFeatures, np.ndarray]:
    """Collect the feature matrix and grades to the driver, ordered by sampling hash."""
    table = sample.toArrow()
    order = np.argsort(table["draw"].to_numpy())
    buckets, values = (
        [np.asarray(table[name][row].values) for row in order.tolist()]
        for name in ("buckets", "values")
    )
    matrix = SparseFeatures(
        np.array(list(map(len, buckets))), np.hstack(buckets), np.hstack(values)
    )
    return matrix, table["grade"].to_numpy()[order].astype(np.int64)


def _get_grade_threshold(model: OrdinalModel, least_grade: int | None) -> float:
    max_grade = len(model.thresholds)
    require(
        least_grade is None or 0 < least_grade <= max_grade,
        f"least_grade must be from 1 to {max_grade}",
    )
    return model.thresholds[(least_grade or max_grade) - 1]


def _tail_probability(score: Column, threshold: float) -> Column:
    return F.coalesce(1 / (1 + F.exp(threshold - score)), F.lit(0.0))


def _extract_features(text_col: str) -> Column:
    @F.arrow_udf(_FEATURES_SCHEMA)
    def text_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sizes, buckets, values in map(featurize, arrays.iter_text_chunks(batches)):
            yield arrays.as_struct(
                buckets=arrays.as_lists(sizes, buckets.astype(np.int32)),
                values=arrays.as_lists(sizes, values.astype(np.float32)),
            )

    return text_features(text_col)


def _score(documents: DataFrame, model: OrdinalModel) -> Column:
    limit_arrow_batches(documents)
    # Safe to broadcast: the model has at most one weight per bucket, regardless of corpus size.
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.buckets, model.weights)
    )

    @F.arrow_udf("double")
    def text_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << BUCKET_BITS, np.float32)
        np.put(weights, *broadcast_model.value)
        for features in map(featurize, arrays.iter_text_chunks(batches)):
            yield pa.array(features.times(weights), mask=features.sizes == 0)

    return text_score("text")
