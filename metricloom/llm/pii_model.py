"""Estimate labeler reliabilities and train a span classifier from weak labels alone.

Spans with the same votes and traits are indistinguishable to both models, so training uses counts
per distinct pattern. There are at most a few thousand patterns per kind, regardless of corpus size.
The classifier's hashed feature weights are fitted in Spark, yielding ``SLOTS`` weights per kind.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.arrays import array_sum, dot
from metricloom.llm.frames import materialize
from metricloom.llm.ordinal import minimize, sigmoid
from metricloom.operators.layout import join_lookup

# Prior labeler accuracy, and the strength of that prior as a pseudo-count of spans.
PRIOR_RELIABILITY, PRIOR_SPANS = 0.85, 20
# Log odds that a candidate is PII when all labelers abstain.
BACKGROUND_LOG_ODDS = -0.8
# Number of hash slots shared by a kind's hashed features, and the smoothing pseudo-count per slot.
SLOTS, PRIOR_USES = 4096, 4
_ROUNDS, _PRECISION = 500, 1e-7


class KindModel(NamedTuple):
    """Fitted model parameters for one entity kind.

    A span is PII if the sum of ``bias``, its votes and traits times ``weights``, and its hashed
    feature weights is positive. ``slot_tenths`` stores the hashed feature weights as integer
    tenths to keep query plans small.
    """

    reliabilities: tuple[float, ...]
    bias: float
    weights: tuple[float, ...]
    slot_tenths: tuple[int, ...] = ()

    def log_odds(self, signals: Column, slots: Column) -> Column:
        """Return the log odds that a span is PII, given its votes, traits and hashed features."""
        base_score = self.bias + dot(signals, _array_literal(self.weights))
        if not any(self.slot_tenths):
            return base_score
        quantized_weights = F.transform(
            slots, lambda slot: _array_literal(self.slot_tenths, "int")[slot]
        )
        return base_score + array_sum(quantized_weights) / 10


def fit_kind(
    votes: np.ndarray, traits: np.ndarray, is_certain: np.ndarray, counts: np.ndarray
) -> KindModel:
    """Estimate labeler reliabilities and train the classifier on the inferred labels.

    The classifier is a logistic regression initialized from the weighted vote. Spans are weighted
    by label confidence, so traits learned from confident examples resolve ties and conflicts.
    """
    reliabilities = estimate_reliabilities(votes, is_certain, counts)
    initial_params = np.concatenate(
        [[BACKGROUND_LOG_ODDS], _logit(reliabilities), np.zeros(traits.shape[1])]
    )
    features = np.column_stack([np.ones(len(votes)), votes, traits])
    pii_prob = np.where(is_certain, 1, sigmoid(features @ initial_params))
    # Log-scale the counts so that repeated boilerplate, such as a footer, does not dominate the fit.
    labels = np.sign(pii_prob - 0.5)
    sample_weight = np.log1p(counts) * np.abs(2 * pii_prob - 1)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        margin = labels * (features @ params)
        delta = params - initial_params
        loss = (
            sample_weight @ np.logaddexp(0, -margin) + PRIOR_SPANS * (delta @ delta) / 2
        )
        return (
            loss,
            PRIOR_SPANS * delta
            - (sample_weight * labels * sigmoid(-margin)) @ features,
        )

    bias, *weights = minimize(compute_loss_and_gradient, initial_params).tolist()
    return KindModel(tuple(reliabilities.tolist()), bias, tuple(weights))


def fit_hashed_features(
    patterns: DataFrame, models: Mapping[str, KindModel], num_features: int
) -> dict[str, KindModel]:
    """Fit each kind's hashed feature weights to the labels inferred from the votes.

    ``patterns`` has the ``count`` of spans per ``kind``, ``signals`` and ``slots``. The hashed
    features predict the label without the votes, so they generalize to spans with no votes. They
    are fitted stagewise: each slot is updated by the log ratio of its observed odds to the odds
    predicted by earlier features. Unlabeled spans use that prediction as their target.
    """
    votes = F.slice(
        "signals", 1, max(len(model.reliabilities) for model in models.values())
    )
    vote_weights = {
        kind: _array_literal(_logit(np.array(model.reliabilities)))
        for kind, model in models.items()
    }
    spans = patterns.withColumns(
        {"vote": dot(votes, _select_by_kind(vote_weights)), "learned": F.lit(0.0)}
    )
    vote = F.col("vote")
    predicted = 1 / (1 + F.exp(-BACKGROUND_LOG_ODDS - F.col("learned")))
    target = (
        F.when(vote + BACKGROUND_LOG_ODDS > 0, 1.0)
        .when(vote < 0, 0.0)
        .otherwise(predicted)
    )

    def aggregate_log_odds(probability: Column) -> Column:
        positives, negatives = (
            F.sum(F.log1p("count") * p) for p in (probability, 1 - probability)
        )
        return F.log((positives + PRIOR_USES) / (negatives + PRIOR_USES))

    weights = {kind: np.zeros(SLOTS) for kind in models}
    key_cols = ["kind", "slot"]
    step = (aggregate_log_odds(target) - aggregate_log_odds(predicted)).alias("step")
    for feature_index in range(num_features):
        spans = spans.withColumn("slot", F.col("slots")[feature_index])
        updates = materialize(spans.groupBy(*key_cols).agg(step), "slot-steps")
        for kind, slot, delta in updates.collect():
            weights[kind][slot] += delta
        joined = join_lookup(spans, updates, key_cols, len(models) * SLOTS)
        spans = joined.withColumn("learned", F.expr("learned + step")).drop("step")
    quantized_weights = {
        kind: tuple(np.rint(10 * w).astype(int).tolist()) for kind, w in weights.items()
    }
    return {
        kind: model._replace(slot_tenths=quantized_weights[kind])
        for kind, model in models.items()
    }


def estimate_reliabilities(
    votes: np.ndarray, is_certain: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximization.

    Labeler errors are assumed to be independent (Dawid and Skene 1979). Uncertain spans with a
    single vote are uninformative and ignored. Accuracies are clipped to a minimum of 0.5.
    """
    informative_counts = counts * (is_certain | (np.abs(votes).sum(axis=1) > 1))
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_ROUNDS):
        pii_prob = np.where(is_certain, 1, sigmoid(votes @ _logit(reliabilities)))
        correct = (informative_counts * pii_prob) @ (votes > 0) + (
            informative_counts * (1 - pii_prob)
        ) @ (votes < 0)
        accuracy = (correct + PRIOR_RELIABILITY * PRIOR_SPANS) / (
            informative_counts @ np.abs(votes) + PRIOR_SPANS
        )
        previous = reliabilities
        reliabilities = np.maximum(accuracy, 0.5)
        if np.abs(reliabilities - previous).max() < _PRECISION:
            break
    return reliabilities


def _select_by_kind(values: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind, value) for kind, value in values.items())
    )


def _array_literal(values: Iterable[float], dtype: str = "double") -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(f"array<{dtype}>")


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
