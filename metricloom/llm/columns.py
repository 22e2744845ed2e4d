"""String and array column expressions whose cost is near-linear in row size."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to a value, evaluating it once however often the body or its lambdas use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the cumulative sums, or maxima, of an array of non-negative numbers.

    Uses a prefix scan (Hillis and Steele 1986): each step combines an element with the one 2^step
    positions before it. Appending to an array in a fold would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        def combine_with_preceding(value: Column, index: Column) -> Column:
            preceding = F.get(acc, index - F.call_function("shiftleft", F.lit(1), step))
            return combine(value, F.coalesce(preceding, F.lit(0)))

        return F.transform(acc, combine_with_preceding)

    last_step = F.length(F.bin(F.greatest(F.size(values) - 1, F.lit(0)))) - 1
    return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)


def find_matches_with_offsets(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping matches of a pattern, or null if there are none.

    The pattern must not match the empty string. Each match has its ``value``, its ``start`` and
    ``end`` in code points, and up to ``context_chars`` characters ``before`` and ``after`` it,
    truncated at adjacent matches.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            return F.struct(
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                F.substring(gaps[index], -context_chars, context_chars).alias("before"),
                F.substring(gaps[index + 1], 1, context_chars).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(let(segment_lengths, running), build_match)

    def locate_matches_or_null(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return F.when(F.size(values) > 0, matches)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches_or_null)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans, which must be sorted by ``start``. Overlapping spans get one replacement.

    The text is sliced as fixed-width UTF-32, which gives constant-time access to any code point.
    """

    def rebuild_text(utf32_bytes: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte order mark, so prepend one to preserve the content.
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            segment = F.concat(
                slice_text(previous_end, span["start"]), replacement(span)
            )
            return F.when(span["start"] >= previous_end, segment)

        suffix = slice_text(F.element_at(running_max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    bindings = F.struct(
        F.encode(text, "UTF-32").alias("fixed_width"),
        running(spans["end"], F.greatest).alias("covered"),
    )
    replaced_text = let(
        bindings, lambda bound: rebuild_text(bound["fixed_width"], bound["covered"])
    )
    return F.when(F.size(spans) > 0, replaced_text).otherwise(text)
