"""Deduplicate substrings across documents using a depth-limited radix sort of suffixes.

Suffixes are sorted by their first ``window_bytes`` bytes only. The remaining ties are exactly the
duplicate windows, as in the suffix arrays of Lee et al. 2022.

A corpus has one suffix per byte, too many to shuffle as rows. Equal windows have the same *anchor*,
which adjacent windows usually share. Suffixes are therefore shuffled to their anchor's bucket as
contiguous text segments, and only if the anchor also occurs in another document. Hashes are used
only for partitioning, never for equality checks, so the result is exact.
"""

from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.frames import (
    document_key,
    join_documents_by_key,
    require,
    materialize,
    replicate_rows,
)
from metricloom.llm.kernels.repeats import RepeatSearch

WINDOW_BYTES = 50
BLOCK_BYTES = 8 << 20
HOT_WINDOWS = 1 << 19
FAN_OUT = 1024

_ANCHORS_SCHEMA = "stop int, route array<int>, tag array<int>, load array<tinyint>"
_SHARED_ANCHORS_SCHEMA = (
    "stop int, route array<int>, tag array<int>, is_hot array<boolean>"
)
_SUFFIXES_SCHEMA = """stop int, route array<int>, lane array<tinyint>, start array<int>,
               windows array<int>, doc_id array<bigint>, packed binary"""
_MARKS_SCHEMA = "stop int, route array<int>, start array<int>, windows array<int>"
_DEDUPLICATED_SCHEMA = """doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>,
          kept binary, count bigint"""


def remove_duplicate_substrings(
    documents: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_windows: int = HOT_WINDOWS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs in a document with
    a smaller id. Windows are matched on the original input and never cross documents. Spans are
    maximal and end-exclusive. A span boundary can split a character, so decode ``kept`` leniently.

    A task processes about ``block_bytes`` of text at a time and uses roughly 30 times that in
    memory. A block sends to at most ``fan_out`` buckets. Beyond that, messages are routed over
    multiple hops, adding one shuffle per factor of ``fan_out``. To handle skew, an anchor with at
    least ``hot_windows`` windows is pre-aggregated within each block and then spread over all
    buckets. None of these settings changes the result.

    Null text is treated as empty, and long texts are not truncated. Each input row yields one
    output row. Rows with the same id, identical or not, are not deduplicated against each other,
    and null ids sort last. Empty input yields empty output, and other columns are ignored.
    """
    require(window_bytes > 1, "window_bytes must be 2 or more")
    require(
        block_bytes > 0 and hot_windows > 0,
        "block_bytes and hot_windows must be positive",
    )
    require(fan_out > 1, "fan_out must be 2 or more")
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")
    counted_texts, total_bytes, has_hot_duplicates = _collapse_hot_duplicates(
        texts, block_bytes // 4
    )
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(ceil(total_bytes / block_bytes), shuffle_partitions, 2)
    num_hops = ceil(log(num_buckets, fan_out))
    search = RepeatSearch(
        window_bytes, num_buckets, hot_windows, ceil(num_buckets ** (1 / num_hops))
    )

    def route_messages(messages: DataFrame, hop: int = 1) -> DataFrame:
        if hop == num_hops:
            return messages
        grouped = messages.groupBy("stop")
        schema = messages.schema
        return route_messages(
            grouped.applyInArrow(lambda group: search.relay(hop, group), schema),
            hop + 1,
        )

    # All three consumers of the blocks reuse a single shuffle of the texts.
    blocks = counted_texts.selectExpr(
        "*", f"pmod(hash(doc_id, text), {num_buckets}) AS stop"
    ).groupBy("stop")
    anchors = route_messages(
        blocks.applyInArrow(lambda block: search.list_anchors(block), _ANCHORS_SCHEMA)
    )
    shared_anchors = route_messages(
        anchors.groupBy("stop").applyInArrow(
            lambda group: search.find_shared(group), _SHARED_ANCHORS_SCHEMA
        )
    )
    suffixes = route_messages(
        blocks.cogroup(shared_anchors.groupBy("stop")).applyInArrow(
            lambda block, group: search.send_suffixes(block, group), _SUFFIXES_SCHEMA
        )
    )
    duplicate_marks = route_messages(
        suffixes.groupBy("stop").applyInArrow(
            lambda group: search.sort_suffixes(group), _MARKS_SCHEMA
        )
    )
    hot_anchors = shared_anchors.filter("array_contains(is_hot, true)")
    marks_by_block = duplicate_marks.unionByName(
        hot_anchors, allowMissingColumns=True
    ).groupBy("stop")
    deduped = blocks.cogroup(marks_by_block).applyInArrow(
        lambda block, group: search.cut(block, group), _DEDUPLICATED_SCHEMA
    )
    if not has_hot_duplicates:
        return deduped.drop("count")
    deduped = materialize(deduped, "cut")
    copies = replicate_rows(deduped.filter("count > 1"), "doc_id").drop("copy")
    return deduped.filter("count = 1").drop("count").union(copies)


def _collapse_hot_duplicates(
    texts: DataFrame, max_duplicate_bytes: int
) -> tuple[DataFrame, int, bool]:
    """Return the rows with a ``count``, their total bytes, and whether any duplicates were collapsed.

    Exact duplicates all hash to the same block, causing skew. When the extra copies of a row exceed
    ``max_duplicate_bytes``, the group is collapsed into a single row.
    """
    row_size = F.expr("bigint(max(coalesce(length(text), 0))) + 16 AS size")
    key_stats = texts.groupBy(document_key(texts).alias("key")).agg(
        row_size, F.count("*").alias("count")
    )
    is_hot = f"(count - 1) * size > {max_duplicate_bytes}"
    sizes = key_stats.groupBy(F.expr(f"if({is_hot}, key, NULL) AS key")).agg(
        F.expr(f"sum(if({is_hot}, 1, count) * size) AS bytes")
    )
    sizes = materialize(sizes, "piles")
    total_bytes, num_hot_keys = sizes.selectExpr(
        "coalesce(sum(bytes), 0)", "count(key)"
    ).first()
    if not num_hot_keys:
        return texts.selectExpr("*", "1L AS count"), total_bytes, False
    hot_keys = sizes.select("key").filter("key IS NOT NULL")
    regular_rows = join_documents_by_key(texts, hot_keys, "left_anti").selectExpr(
        "*", "1L AS count"
    )
    collapsed_rows = (
        join_documents_by_key(texts, hot_keys, "left_semi")
        .groupBy("doc_id", "text")
        .count()
    )
    return (
        regular_rows.union(materialize(collapsed_rows, "piled-rows")),
        total_bytes,
        True,
    )
