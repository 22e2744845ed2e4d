"""Join documents by the Jaccard similarity of their word shingles, using a MinHash LSH forest.

Each tree of the forest (Bawa et al. 2005) is a prefix trie over MinHash labels, stored as sorted
paths. Two texts with similarity s match to depth d of a tree with probability s^d, so shorter
prefixes find more true links. Each text's prefix is shortened until the forest reaches the target
recall, and further wherever its node stays small. Texts in the same node are then compared exactly,
using their words rather than hashes.

Templated texts can produce oversized nodes without being near duplicates. When it is cheaper than
an all-pairs comparison, they are reindexed at a depth that separates them, with enough additional
trees to maintain recall.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm import linking
from metricloom.llm.frames import (
    document_key,
    limit_arrow_batches,
    join_documents_by_key,
    require,
    materialize,
    replicate_rows,
)
from metricloom.llm.kernels import arrays, minhash
from metricloom.llm.linking import SKETCH, Similarity
from metricloom.llm.prefixes import SearchConfig, tune_prefix_lengths
from metricloom.operators.layout import broadcast_if_small, repartition_by_keys

THRESHOLD = 0.8
SHINGLE_WORDS = 5
TREES = 32
RECALL = 0.99999
MAX_DEPTH = 8
# Nodes with up to NODE_SIZE texts are paired exhaustively. Within that size, prefixes can be
# shortened by up to SPARE_LEVELS levels at no extra cost.
NODE_SIZE, SPARE_LEVELS = 16, 2
# Fraction of the false-negative budget allocated to prefiltering pairs by their sketches.
_SCREENING_LOSS = 0.01


def jaccard_clusters(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    trees: int = TREES,
    recall: float = RECALL,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and a ``kept`` flag for each document.

    Two documents link if their similarity is at least ``threshold``. There are no false positives,
    and a link exactly at the threshold is found with probability ``recall``. Each cluster is a
    connected component identified by its smallest id, and that document is kept.

    Tokenization ignores ASCII case and punctuation. A text shorter than ``shingle_words`` is one
    shingle, a text without words (including null) has no links, and long texts are not truncated.
    Every row counts as a document: duplicate rows link with each other and share their result,
    null ids sort last, and a hash of the text breaks ties between ids. Empty input returns no
    rows, and other columns are ignored.
    """
    clusters = _compute_clusters(
        documents, threshold, shingle_words, trees, recall, seed
    )
    return replicate_rows(clusters, "key").selectExpr(
        "key.id AS doc_id", "keeper.id AS class_id", "n_links", "key = keeper AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    trees: int = TREES,
    recall: float = RECALL,
    seed: int = 0,
) -> DataFrame:
    """Keep one row per ``jaccard_clusters`` cluster, even if duplicated, preserving all columns."""
    clusters = _compute_clusters(
        documents, threshold, shingle_words, trees, recall, seed
    )
    linked = clusters.filter("n_links > 0").selectExpr(
        "key", "key = keeper AS kept", "count"
    )
    duplicates = materialize(linked.filter("NOT kept OR count > 1"), "surplus")
    unique_docs = join_documents_by_key(
        documents, duplicates.select("key"), "left_anti"
    )
    repeated_keys = duplicates.filter("kept").select("key")
    if repeated_keys.isEmpty():
        return unique_docs
    deduplicated = join_documents_by_key(
        documents, repeated_keys, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return unique_docs.union(deduplicated)


def depth_for_recall(threshold: float, trees: int, recall: float) -> int:
    """Return the greatest prefix depth that achieves ``recall`` for a pair at the threshold."""
    for depth in range(MAX_DEPTH, 0, -1):
        if (1 - threshold**depth) ** trees <= (1 - recall) * (1 - _SCREENING_LOSS):
            return depth
    raise ValueError(f"{trees} trees cannot reach a recall of {recall}")


def _compute_clusters(
    documents: DataFrame,
    threshold: float,
    size: int,
    trees: int,
    recall: float,
    seed: int,
) -> DataFrame:
    require(
        0 < threshold <= 1 and 0 < recall < 1, "threshold and recall must be shares"
    )
    require(size > 0 and trees > 0, "shingle_words and trees must be positive")
    limit_arrow_batches(documents)
    depth = depth_for_recall(threshold, trees, recall)
    texts = documents.select("doc_id", "text")
    signatures = materialize(
        _compute_signatures(texts, size, trees, depth, seed), "signatures"
    )
    items = linking.deduplicate_by_fingerprint(signatures)
    paths = items.select("item", *SKETCH, F.posexplode("paths").alias("round", "path"))
    entries, oversized = _assign_nodes(paths, depth)
    candidates = linking.neighbour_pairs(
        entries,
        NODE_SIZE,
        flip_chance=(1 - threshold) / 2,
        loss=(1 - recall) * _SCREENING_LOSS,
    )
    remaining_miss_budget = (1 - recall) * (1 - _SCREENING_LOSS) - (
        1 - threshold**depth
    ) ** trees
    deep_search = SearchConfig(
        threshold, remaining_miss_budget * (1 - _SCREENING_LOSS), depth
    )
    similarity = _build_jaccard_similarity(size, threshold)._replace(
        without_loners=partial(
            _prune_unmatchable_texts, size=size, threshold=threshold
        ),
        search_deeper=partial(_search_deeper, search=deep_search, size=size, seed=seed),
    )
    links = linking.find_links(
        candidates, oversized, trees, partial(_fetch_texts, texts, items), similarity
    )
    return linking.assign_clusters(signatures, items, links)


def _build_jaccard_similarity(size: int, threshold: float) -> Similarity:
    return Similarity(
        partial(minhash.jaccard_of_pairs, size=size),
        partial(minhash.jaccard_matrix, size=size),
        threshold,
        tight=(1 + threshold) / 2 + 1e-9,
    )


def _search_deeper(
    crowded: DataFrame, search: SearchConfig, size: int, seed: int
) -> DataFrame | None:
    """Find links in oversized nodes with a deeper forest, or return None if that is no cheaper."""
    similarity = _build_jaccard_similarity(size, search.link_chance)
    plan = tune_prefix_lengths(
        crowded, similarity.of_pairs, search, NODE_SIZE, is_hashed=True
    ).first()
    if plan is None:
        return None
    depth, trees = plan.length, plan.rounds

    @F.arrow_udf("nodes array<bigint>, sketch_low bigint, sketch_high bigint")
    def compute_signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in arrays.chunk_slices(
                arrays.byte_lengths(texts) + trees, arrays.CHUNK_BYTES
            ):
                sketch = minhash.sign(texts[rows], size, 1, 1, seed)
                nodes = minhash.hash_deep_paths(texts[rows], size, trees, depth, seed)
                yield arrays.as_struct(
                    nodes=nodes, **{name: sketch.field(name) for name in SKETCH}
                )

    texts = crowded.drop("home", "leaders")
    signatures = repartition_by_keys(texts, ["item"]).select(
        "item", compute_signature("content").alias("own")
    )
    nodes = materialize(signatures.select("item", "own.*"), "deep-nodes").select(
        "item", *SKETCH, F.posexplode("nodes").alias("round", "code")
    )
    entries, oversized = linking.split_oversized_buckets(
        nodes, ["round", "code"], NODE_SIZE
    )
    candidates = linking.neighbour_pairs(
        entries.withColumn("section", F.xxhash64("round", "code")),
        NODE_SIZE,
        flip_chance=(1 - search.link_chance) / 2,
        loss=search.miss * _SCREENING_LOSS,
    )
    fetch = partial(texts.join, on="item")
    return linking.find_links(candidates, oversized, trees, fetch, similarity)


def _compute_signatures(
    texts: DataFrame, size: int, trees: int, depth: int, seed: int
) -> DataFrame:
    @F.arrow_udf(
        "paths array<bigint>, sketch_low bigint, sketch_high bigint, has_words boolean"
    )
    def compute_signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            minhash.sign(chunk, size, trees, depth, seed)
            for chunk in arrays.iter_text_chunks(batches)
        )

    signatures = texts.select(
        document_key(texts).alias("key"), "text", compute_signature("text").alias("own")
    )
    fingerprint = F.when(F.col("own.has_words"), F.unhex(F.md5("text"))).alias(
        "fingerprint"
    )
    return signatures.select("key", fingerprint, "own.*").drop("has_words")


def _assign_nodes(paths: DataFrame, depth: int) -> tuple[DataFrame, DataFrame | None]:
    """Assign each path to its shallowest small node; also return those oversized at ``depth``."""
    level_entries = []
    bits_per_level = minhash.PATH_BITS // depth
    for level in range(max(depth - SPARE_LEVELS, 1), depth + 1):
        suffix_bits = bits_per_level * (depth - level)
        nodes = paths.drop("leader").withColumn(
            "prefix", F.shiftright("path", suffix_bits)
        )
        small_nodes, paths = linking.split_oversized_buckets(
            nodes, ["round", "prefix"], NODE_SIZE
        )
        suffix = F.col("path") - F.shiftleft("prefix", suffix_bits)
        section = F.xxhash64("round", F.lit(level), "prefix")
        level_entries.append(
            small_nodes.select(
                section.alias("section"), suffix.alias("code"), "item", *SKETCH
            )
        )
        if paths is None:
            break
        paths = materialize(paths, "crowded-paths")
    return reduce(DataFrame.union, level_entries), paths


def _fetch_texts(texts: DataFrame, items: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join candidate items to their texts. Other texts are scanned but not shuffled."""
    item_keys = items.selectExpr("item", "copies", "first AS key")
    wanted = materialize(wanted.join(item_keys, "item"), "wanted")
    matched_texts = join_documents_by_key(texts, wanted.select("key"), "left_semi")
    contents = matched_texts.select(
        document_key(matched_texts).alias("key"), F.col("text").alias("content")
    )
    with_content = wanted.join(contents.dropDuplicates(["key"]), "key").drop("key")
    return with_content.selectExpr("*", "octet_length(content) AS bytes", "0 AS family")


def _prune_unmatchable_texts(
    crowded: DataFrame, size: int, threshold: float
) -> DataFrame:
    """Drop texts with too many unshared shingles to reach the threshold with any other text.

    A shared footer can put many unrelated texts in one node; this prunes them in linear time,
    before comparison. Hash collisions only make a shingle appear shared, so no link is lost.
    """
    partial_counts = crowded.selectExpr("item", "content AS text").mapInArrow(
        partial(minhash.count_shingles, size=size),
        "shingle bigint, texts bigint, item bigint, total bigint",
    )
    shingles = partial_counts.groupBy("shingle").agg(
        F.sum("texts").alias("texts"),
        F.min("item").alias("item"),
        F.min("total").alias("total"),
    )
    unshared_counts = shingles.filter("texts = 1").groupBy("item", "total").count()
    unmatchable = unshared_counts.filter(
        F.expr("(total - count) / total") < threshold
    ).select("item")
    return crowded.join(
        broadcast_if_small(materialize(unmatchable, "loners")), "item", "left_anti"
    )
