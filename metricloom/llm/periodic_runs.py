"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

A suffix automaton consumes the words while a link-cut tree tracks where each suffix last ended.
A suffix that recurs within its own length forms a square (tandem repeat), which later words extend
to a run. Word ranges in which no pair recurs often enough cannot contain a run, so they skip the
automaton. Each text is scanned independently, so no shuffle is needed.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.frames import limit_arrow_batches, require
from metricloom.llm.kernels import arrays, squares

MIN_WORDS = 6
MIN_REPEATS = 4

_RESULT_SCHEMA = """n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
            collapsed binary"""


def find_periodic_runs(
    documents: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add the periodic ``runs`` of each ``text``, its ``n_words``, and the ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. A run has a ``start``, ``length`` and
    minimal ``period`` in words, and cannot be extended in either direction. It spans at least
    ``min_words`` words and ``min_repeats`` periods. Runs may overlap or nest, and are sorted by
    start, then period. The collapsed text drops every word after the first period of a run and
    joins the rest with single spaces.

    Null and empty texts have no words, no runs and an empty collapsed text. Long texts are scanned
    in full in O(n log n) time, with no limit on the period. Rows are scanned independently,
    including duplicates, and empty input gives empty output. The three output columns overwrite
    any of the same name; all other columns pass through, including nulls.
    """
    require(min_repeats >= 2, "a run takes at least two periods")
    limit_arrow_batches(documents)

    @F.arrow_udf(_RESULT_SCHEMA)
    def detect_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_chunks(batches):
            yield squares.find_runs(texts, min_words, min_repeats)

    return documents.withColumn("runs", detect_runs("text")).withColumns(
        {
            "runs": F.col("runs.runs"),
            "n_words": F.col("runs.n_words"),
            "collapsed": F.col("runs.collapsed").cast("string"),
        }
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if none."""

    def select_most_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), select_most_repeated)
