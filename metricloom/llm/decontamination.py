"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Benchmark items are split into *passages*, each represented as a set of word shingles. A document
window that contains ``needed`` of a passage's n shingles must contain at least one of any
n - needed + 1 of them (Chaudhuri et al. 2006; Xiao et al. 2008). Only that many, the rarest in the
corpus, are therefore joined to the documents. Length and position filters prune the candidates
further, and the rest are verified against the actual words.

The corpus is scanned twice, once to count and once to join, and its texts are never shuffled: a
size-bounded Bloom filter discards shingles that the join would drop anyway.
"""

from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.frames import (
    ROW_KEY,
    document_key,
    limit_arrow_batches,
    join_documents_by_key,
    require,
    materialize,
    replicate_rows,
)
from metricloom.llm.kernels import probes
from metricloom.operators.layout import join_lookup

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PASSAGE_WORDS = 10
SHINGLE_WORDS = 5
# Cap the Bloom filter at 2^22 blocks (32 MB). Saturation only lets more rows reach the join.
FILTER_BITS = 22

_SIGHTING = f"""key {ROW_KEY}, n_words bigint, token bigint, position bigint,
                context_start bigint, context string"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    passage_words: int | None = PASSAGE_WORDS,
    containment: float = 1.0,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, matched ``spans`` and their ``item_ids``.

    A passage is any ``passage_words`` consecutive words of an item, or the whole item if it is
    shorter or the parameter is ``None``. A document window of the same length matches if it
    contains at least the fraction ``containment`` of the passage's shingles; at 1 it must also have
    the same words in order. Spans are zero-based, end-exclusive word ranges and may overlap.

    Null and empty texts have no words, and long texts are not truncated. Every input row gets a
    result, even with a null or duplicate id. Items with a null id match but are not listed, and
    duplicate items are listed once. An empty benchmark matches nothing. Other columns are ignored.
    """
    overlaps = _find_overlaps(
        documents, benchmark, passage_words, containment, shingle_words
    )
    return replicate_rows(overlaps, "key").selectExpr(
        "key.id AS doc_id", "n_words", "spans", "item_ids"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    passage_words: int | None = PASSAGE_WORDS,
    containment: float = 1.0,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    overlaps = _find_overlaps(
        documents, benchmark, passage_words, containment, shingle_words
    )
    contaminated_keys = materialize(
        overlaps.filter("size(spans) > 0").select("key"), "contaminated"
    )
    return join_documents_by_key(documents, contaminated_keys, "left_anti")


def _find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    passage_words: int | None,
    containment: float,
    shingle_words: int,
) -> DataFrame:
    require(0 < containment <= 1, "containment must be above 0 and at most 1")
    require(
        passage_words is None or passage_words > 0, "passage_words must be positive"
    )
    require(shingle_words > 0, "shingle_words must be positive")
    limit_arrow_batches(documents)
    texts = documents.select(document_key(documents).alias("key"), "text")
    passages = materialize(_extract_passages(benchmark, passage_words), "passages")
    sizes, max_length, passage_rows = passages.selectExpr(
        f"collect_set(least(length, {shingle_words}))",
        "max(length)",
        _normalized_row_count_sql(),
    ).first()

    shingles = materialize(_extract_shingles(passages, shingle_words), "shingles")
    count_fn = partial(
        probes.count_tokens, cells=_build_bloom_filter(shingles), sizes=sizes
    )
    token_counts = texts.select("text").mapInArrow(
        count_fn, "token bigint, frequency bigint"
    )
    prefixes = materialize(
        _select_prefix_shingles(shingles, token_counts, containment), "prefixes"
    )

    probe_fn = partial(
        probes.sight_tokens,
        cells=_build_bloom_filter(prefixes),
        sizes=sizes,
        reach=max_length,
    )
    (prefix_rows,) = prefixes.selectExpr(_normalized_row_count_sql()).first()
    occurrences = texts.mapInArrow(probe_fn, _SIGHTING)
    matches = _verify_candidates(
        join_lookup(occurrences, prefixes, ["token"], prefix_rows, "left"), containment
    )
    item_matches = join_lookup(
        matches, passages.drop("length"), ["passage"], passage_rows, "left"
    )
    return item_matches.groupBy("key", "n_words").agg(
        F.expr("count_if(span IS NULL) AS count"),
        F.expr("sort_array(collect_set(span)) AS spans"),
        F.expr("sort_array(collect_set(item_id)) AS item_ids"),
    )


def _extract_passages(benchmark: DataFrame, passage_words: int | None) -> DataFrame:
    """Return each item's distinct passages, space-separated, with their ``length`` in words."""
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(WORD), 0)
    items = benchmark.select("item_id", words.alias("words")).filter("size(words) > 0")
    with_length = items.withColumn(
        "length", F.least(F.size("words"), F.lit(passage_words))
    )
    passage_sql = (
        f"explode(array_distinct({_ngrams_sql('words', 'length')})) AS passage"
    )
    return with_length.selectExpr("item_id", "length", passage_sql)


def _extract_shingles(passages: DataFrame, shingle_words: int) -> DataFrame:
    """Return the token and first ``offset`` of each distinct shingle in each passage."""
    unique_passages = passages.select("passage", "length").distinct()
    with_words = unique_passages.selectExpr(
        "*", "split(passage, ' ') AS words", f"least(length, {shingle_words}) AS width"
    )
    exploded = with_words.selectExpr(
        "*", f"posexplode({_ngrams_sql('words', 'width')}) AS (offset, shingle)"
    )
    by_shingle = exploded.groupBy("passage", "length", "width", "shingle")
    first_offsets = by_shingle.agg(F.min("offset").alias("offset"))
    token = F.arrow_udf(probes.phrase_tokens, "bigint")("shingle")
    return first_offsets.withColumn("token", token).drop("shingle")


def _select_prefix_shingles(
    shingles: DataFrame, token_counts: DataFrame, containment: float
) -> DataFrame:
    """Select each passage's rarest shingles; a matching window must contain at least one."""
    frequencies = token_counts.groupBy("token").agg(
        F.sum("frequency").alias("frequency")
    )
    by_passage = Window.partitionBy("passage")
    ranked = shingles.join(frequencies, "token", "left").withColumns(
        {
            "total": F.count("*").over(by_passage),
            "rarity": F.row_number().over(
                by_passage.orderBy(F.asc_nulls_first("frequency"), "token")
            ),
        }
    )
    min_overlap = F.greatest(F.ceil(F.round(F.col("total") * containment, 9)), F.lit(1))
    prefixes = ranked.withColumn("needed", min_overlap).filter(
        "rarity <= total - needed + 1"
    )
    return prefixes.select("token", "passage", "length", "width", "offset", "needed")


def _verify_candidates(candidates: DataFrame, containment: float) -> DataFrame:
    """Return a ``span`` per matching window, plus each document's sentinel row with a null span."""
    if containment == 1:
        # For an exact match, the shingle's offset in the passage determines the window start.
        length_filter = "n_words >= length"
        min_start = "position - offset"
        max_start = "position - offset"
        match_filter = "array_join(window, ' ') = passage"
    else:
        length_filter = "n_words - width + 1 >= needed"
        min_start = "position + width - length"
        max_start = "position"
        overlap_sql = f"array_intersect({_ngrams_sql('window', 'width')}, {_ngrams_sql('wanted', 'width')})"
        match_filter = f"size({overlap_sql}) >= needed"
    with_bounds = candidates.selectExpr(
        "*",
        f"greatest({min_start}, 0) AS earliest",
        f"least({max_start}, greatest(n_words - length, 0)) AS latest",
        "split(context, ' ') AS around",
        "split(passage, ' ') AS wanted",
    ).filter(f"token IS NULL OR {length_filter} AND earliest <= latest")
    window_sql = (
        "struct(start, slice(around, start - context_start + 1, length) AS window)"
    )
    windows = with_bounds.selectExpr(
        "*", f"inline(transform(sequence(earliest, latest), start -> {window_sql}))"
    )
    return windows.filter(f"token IS NULL OR {match_filter}").selectExpr(
        "key",
        "n_words",
        "passage",
        "if(token IS NULL, NULL, struct(start, least(start + length, n_words) AS end)) AS span",
    )


def _build_bloom_filter(tokens: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter over a materialized ``token`` column."""
    blocks = np.zeros(
        1 << min((4 * tokens.count()).bit_length(), FILTER_BITS), np.int64
    )
    bit_masks = (
        F.expr(f"shiftleft(1L, int(token >> {shift} & 63))")
        for shift in probes.BIT_SHIFTS
    )
    by_block = tokens.groupBy(F.col("token").bitwiseAND(len(blocks) - 1))
    block_masks = by_block.agg(
        F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), bit_masks))
    ).toArrow()
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(blocks.view(np.uint64))


def _ngrams_sql(words: str, width: str) -> str:
    """Return SQL for the ``width``-grams of an array, which must have at least that many words."""
    starts_sql = f"sequence(1, size({words}) - {width} + 1)"
    return f"transform({starts_sql}, first -> array_join(slice({words}, first, {width}), ' '))"


def _normalized_row_count_sql() -> str:
    """Return SQL for a table's size in 64-byte rows, to avoid broadcasting long passages."""
    return "coalesce(sum(2 + octet_length(passage) div 64), 0)"
