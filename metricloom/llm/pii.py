"""Detect and redact personal data (PII) with weak supervision, using only built-in Spark functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. The first
pass counts vote patterns across all documents, from which ``pii_model`` learns the labelers'
reliabilities and a span classifier. The classifier also uses a span's shape, prefix and preceding
word, so it can detect spans the labelers miss. The second pass applies it as column expressions.
Texts are never shuffled.

*Base* spans count as PII regardless of the classifier: email addresses, IPv4 addresses, card
numbers that pass the Luhn check, and international phone numbers. The classifier only adds spans.
"""

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.columns import (
    let,
    find_matches_with_offsets,
    replace_spans,
    running,
)
from metricloom.llm.frames import materialize, temporary_tables
from metricloom.llm.pii_labelers import (
    KINDS,
    LABELERS,
    OPEN_FEATURES,
    TRAITS,
    EntityKind,
)
from metricloom.llm.pii_model import SLOTS, KindModel, fit_hashed_features, fit_kind

CONTEXT_CHARACTERS = 32

SpanModel = Mapping[str, KindModel]


def fit_span_model(documents: DataFrame) -> SpanModel:
    """Fit one model per entity kind on all texts, without labels.

    If a kind has no candidates, as with empty input, its labelers are weighted equally.
    """

    def extract_features(kind: EntityKind, match: Column) -> Column:
        signals = _signals(kind, match).alias("signals")
        slots = _hash_feature_slots(match).alias("slots")
        return F.struct(F.lit(kind.name).alias("kind"), signals, slots)

    candidates = documents.select(F.inline(_candidates(extract_features)))
    with temporary_tables(documents.sparkSession):
        pattern_counts = materialize(
            candidates.groupBy(*candidates.columns).count(), "span-patterns"
        )
        return fit_hashed_features(
            pattern_counts, _fit_votes(pattern_counts), len(OPEN_FEATURES)
        )


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add the PII ``spans`` found in each ``text``, sorted by start and then by ``KINDS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, ``is_base`` and the
    classifier's ``probability``. Base spans of different kinds may overlap; any other span is
    dropped if earlier spans cover it. A malformed match of a base kind that the classifier accepts
    gets a 'likely_' prefix, e.g. 'likely_card' for a mistyped card number.

    Null and empty texts have no spans, and long texts are not truncated. Rows are scored
    independently, including duplicates, and empty input gives empty output. An existing ``spans``
    column is overwritten; all other columns pass through.
    """
    return documents.withColumn("spans", _detect_spans(model))


def redact_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with its kind, e.g. ``[EMAIL]``.

    Overlapping spans merge into one placeholder. Null texts stay null; other columns are unchanged.
    """

    def build_placeholder(span: Column) -> Column:
        return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

    redacted = let(
        _detect_spans(model),
        lambda spans: replace_spans(F.col("text"), spans, build_placeholder),
    )
    return documents.withColumn("text", redacted)


def _fit_votes(pattern_counts: DataFrame) -> SpanModel:
    # Safe to collect: at most 3 x 2^6 vote patterns times 2^4 trait patterns per kind.
    totals = sorted(pattern_counts.groupBy("kind", "signals").sum("count").collect())
    model = {}
    for kind in KINDS:
        kind_rows = [
            (*signals, count) for name, signals, count in totals if name == kind.name
        ]
        table = np.array(kind_rows, float).reshape(-1, len(LABELERS) + len(TRAITS) + 1)
        (votes, traits), counts = (
            np.hsplit(table[:, :-1], [len(LABELERS)]),
            table[:, -1],
        )
        model[kind.name] = fit_kind(
            votes, traits, (votes[:, 0] > 0) & kind.is_base, counts
        )
    return model


def _candidates(transform_match: Callable[[EntityKind, Column], Column]) -> Column:
    """Apply ``transform_match`` to every match of every entity kind, returning one array column."""
    text = F.col("text")
    prefilters = sorted({kind.sign for kind in KINDS})

    def match_kind(kind: EntityKind, prefilter_hits: Column) -> Column:
        matches = find_matches_with_offsets(text, kind.pattern, CONTEXT_CHARACTERS)
        transformed = F.transform(matches, lambda match: transform_match(kind, match))
        return F.when(prefilter_hits[prefilters.index(kind.sign)], transformed)

    def match_all_kinds(prefilter_hits: Column) -> Column:
        return F.flatten(
            F.array_compact(
                F.array(*(match_kind(kind, prefilter_hits) for kind in KINDS))
            )
        )

    return let(F.array(*map(text.rlike, prefilters)), match_all_kinds)


def _signals(kind: EntityKind, match: Column) -> Column:
    """Return an array of the labeler votes (format vote first) followed by the trait flags."""
    votes = (labeler(kind, match) for labeler in LABELERS.values())
    traits = (
        match[field].rlike(pattern).cast("int") for field, pattern in TRAITS.values()
    )
    return F.array(*votes, *traits)


def _hash_feature_slots(match: Column) -> Column:
    hashes = (
        F.xxhash64(F.lit(i), feature_fn(match))
        for i, feature_fn in enumerate(OPEN_FEATURES)
    )
    return F.array(*(F.pmod(hashed, F.lit(SLOTS)).cast("int") for hashed in hashes))


def _detect_spans(model: SpanModel) -> Column:
    def classify_match(kind: EntityKind, match: Column) -> Column:
        def classify_signals(signals: Column) -> Column:
            log_odds = model[kind.name].log_odds(signals, _hash_feature_slots(match))
            return let(
                log_odds, lambda logit: _span_if_personal(kind, match, signals, logit)
            )

        return let(_signals(kind, match), classify_signals)

    def drop_covered_spans(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return (
                span["is_base"]
                | (index == 0)
                | (span["end"] > F.get(max_ends, index - 1))
            )

        return F.transform(
            F.filter(spans, should_keep), lambda span: span.dropFields("order")
        )

    def prune_spans(spans: Column) -> Column:
        return let(
            running(spans["end"], F.greatest),
            lambda max_ends: drop_covered_spans(spans, max_ends),
        )

    return let(F.sort_array(F.array_compact(_candidates(classify_match))), prune_spans)


def _span_if_personal(
    kind: EntityKind, match: Column, signals: Column, log_odds: Column
) -> Column:
    """Return the match as a span struct, or null if it is not PII."""
    is_base = (signals[0] > 0) & F.lit(kind.is_base)
    predicted_kind = f"likely_{kind.name}" if kind.is_base else kind.name
    span = F.struct(
        match["start"].alias("start"),
        F.lit(KINDS.index(kind)).alias("order"),
        match["end"].alias("end"),
        F.when(is_base, kind.name).otherwise(predicted_kind).alias("kind"),
        is_base.alias("is_base"),
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )
    return F.when(is_base | (log_odds > 0), span)
