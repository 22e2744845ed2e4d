"""Find near-duplicate vectors with sorted random projections (Charikar 2002, section 5).

Each pass concatenates random hyperplane hashes into a code, sorts the vectors by it, and pairs each
vector with the next few. Similar vectors share a long prefix in some pass and therefore sort close
together. Candidate pairs from all passes are unioned and verified by exact cosine similarity.

Each label gets a prefix long enough to separate its unrelated vectors, however small the angles
between them, and enough passes to reach the target recall. A prefix bucket that is still larger
than the window could lose links, so it is compared exhaustively, block by block.
"""

from collections.abc import Iterator
from functools import partial
from math import acos, cos, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm import linking
from metricloom.llm.frames import require, row_key, materialize, replicate_rows
from metricloom.llm.kernels import arrays, projections
from metricloom.llm.linking import SKETCH, Similarity
from metricloom.llm.prefixes import SearchConfig, tune_prefix_lengths
from metricloom.operators.layout import join_lookup

THRESHOLD = 0.98
WINDOW = 32
RECALL = 0.9999
_MIN_PREFIX_BITS = 8
# Target number of 64-bit codes returned to Spark per batch.
_BATCH_CODES = 1 << 20
# The sort order is split into sections of 2^6 prefix buckets, each sorted by a single task.
_SECTION_BITS = 6
# Fraction of the false-negative budget allocated to prefiltering pairs by their sketches.
_SCREENING_LOSS = 0.01

_VALID_EMBEDDING_FILTER = """label IS NOT NULL AND exists(embedding, x -> x != 0)
                 AND forall(embedding, x -> abs(x) < double('infinity'))"""


def embedding_components(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    window: int = WINDOW,
    recall: float = RECALL,
    prefix_bits: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each vector.

    Two rows link if they have the same ``label`` and the double-precision cosine similarity of
    their ``embedding`` is at least ``threshold``. There are no false positives, and a link exactly
    at the threshold is found with probability ``recall``. Each connected component is identified
    by its smallest id, and that vector is kept. Unless ``prefix_bits`` is set, the prefix length is
    tuned per label from the angles between its vectors.

    A row has no links if its label is null, or its vector is null, empty, zero, or contains a null
    or non-finite value. Vectors of different lengths never link. Every row counts as a vector:
    duplicate rows link with each other and share their result, null ids sort last, and a hash
    breaks ties between ids. Empty input returns no rows, and other columns are ignored.
    """
    require(
        0 < threshold <= 1 and 0 < recall < 1, "threshold and recall must be shares"
    )
    require(
        window > 0 and (prefix_bits or 1) > 0, "window and prefix_bits must be positive"
    )
    content_cols = F.col("label"), F.col("embedding")
    fingerprint = F.struct(
        F.xxhash64(*content_cols), F.xxhash64(F.lit("again"), *content_cols)
    )
    vectors = embeddings.select(
        row_key(F.col("vec_id"), *content_cols).alias("key"),
        F.when(F.expr(_VALID_EMBEDDING_FILTER), fingerprint).alias("fingerprint"),
        F.expr("struct(label, size(embedding) AS length) AS family"),
        F.col("embedding").alias("content"),
    )
    items = linking.deduplicate_by_fingerprint(vectors)
    search = _build_search_config(threshold, prefix_bits or _MIN_PREFIX_BITS, recall)
    planned_items, num_passes = _assign_prefix_lengths(
        items, search, window, is_fixed=bool(prefix_bits)
    )

    entries, oversized = linking.split_oversized_buckets(
        _build_index_entries(planned_items, seed),
        ["round", "family", "stem", "prefix"],
        window,
    )
    section = F.xxhash64(
        "round", "family", "stem", F.shiftright("prefix", _SECTION_BITS)
    )
    candidates = linking.neighbour_pairs(
        entries.withColumn("section", section),
        window,
        flip_chance=acos(threshold) / pi,
        loss=(1 - recall) * _SCREENING_LOSS,
    )
    similarity = Similarity(
        projections.cosine_of_pairs,
        projections.cosine_matrix,
        threshold,
        tight=cos(acos(threshold) / 2) + 1e-9,
    )
    links = linking.find_links(
        candidates, oversized, num_passes, partial(_fetch_vectors, items), similarity
    )
    return replicate_rows(
        linking.assign_clusters(vectors, items, links), "key"
    ).selectExpr(
        "key.id AS vec_id",
        "n_links",
        "keeper.id AS component_id",
        "key = keeper AS kept",
    )


def required_passes(threshold: float, prefix_bits: int, recall: float) -> int:
    """Return the passes needed for a pair at the threshold to collide with probability ``recall``."""
    return _build_search_config(threshold, prefix_bits, recall).rounds(prefix_bits)


def _build_search_config(
    threshold: float, min_prefix_bits: int, recall: float
) -> SearchConfig:
    miss_rate = (1 - recall) * (1 - _SCREENING_LOSS)
    return SearchConfig(
        float(projections.collision_probability(threshold)), miss_rate, min_prefix_bits
    )


def _assign_prefix_lengths(
    items: DataFrame, search: SearchConfig, window: int, is_fixed: bool
) -> tuple[DataFrame, int]:
    """Return the items with prefix ``length`` and ``rounds`` added, and the maximum round count."""
    defaults = {"length": search.shortest, "rounds": search.rounds(search.shortest)}
    if is_fixed:
        return (
            items.withColumns({name: F.lit(n) for name, n in defaults.items()}),
            defaults["rounds"],
        )
    plans = materialize(
        tune_prefix_lengths(items, projections.agreement_of_pairs, search, window),
        "plans",
    )
    num_plans, max_rounds = plans.selectExpr("count(*)", "max(rounds)").first()
    keyed_items = items.withColumn("kin", F.xxhash64("family"))
    planned_items = join_lookup(keyed_items, plans, ["kin"], num_plans, "left").fillna(
        defaults
    )
    return planned_items, max_rounds or defaults["rounds"]


def _build_index_entries(planned_items: DataFrame, seed: int) -> DataFrame:
    """Build one narrow row per item and pass, so that sorting never shuffles the vectors.

    A prefix may span several 64-bit words. ``code`` is the last word, and ``stem`` hashes the rest.
    """

    @F.arrow_udf("array<bigint>")
    def compute_codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = np.asarray(batch.field("count"), np.int64)
            for rows in arrays.chunk_slices(counts, _BATCH_CODES):
                yield projections.hash_codes(
                    batch.field("content")[rows], counts[rows], seed
                )

    with_word_count = planned_items.selectExpr("*", "int(ceil(length / 64)) AS words")
    udf_input = F.expr(f"struct(content, {len(SKETCH)} + rounds * words AS count)")
    layout_cols = "rounds", "words", F.expr("64 * words - length AS spare")
    hashed = materialize(
        with_word_count.select(
            "item", "family", *layout_cols, compute_codes(udf_input).alias("codes")
        ),
        "codes",
    )
    offset_sql = f"{len(SKETCH)} + round * words"
    return hashed.selectExpr(
        "*", "explode(sequence(0, rounds - 1)) AS round"
    ).selectExpr(
        "item",
        "family",
        "round",
        *(f"codes[{i}] AS {name}" for i, name in enumerate(SKETCH)),
        f"xxhash64(slice(codes, {offset_sql} + 1, words - 1)) AS stem",
        f"codes[{offset_sql} + words - 1] AS code",
        f"shiftright(codes[{offset_sql} + words - 1], spare) AS prefix",
    )


def _fetch_vectors(items: DataFrame, wanted: DataFrame) -> DataFrame:
    vectors = items.selectExpr(
        "item", "copies", "family", "content", "8 * size(content) AS bytes"
    )
    return wanted.join(vectors, "item")
