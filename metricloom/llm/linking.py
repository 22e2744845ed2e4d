"""Turn hash-based candidates into verified links and clusters, for any metric-based similarity.

Exact duplicates are first collapsed into one *item*. Hashing then assigns each item to one bucket
per *round*. Small buckets yield a bounded number of pairs, which are verified individually. For
oversized buckets, the ``crowds`` module counts links without enumerating them.
"""

from collections.abc import Callable, Sequence
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm import crowds
from metricloom.llm.components import connected_components
from metricloom.llm.frames import salt, materialize, with_group_totals
from metricloom.llm.kernels.graphs import find_candidate_pairs
from metricloom.operators.layout import join_lookup

SKETCH = ("sketch_low", "sketch_high")
SKETCH_BITS = 64 * len(SKETCH)


class Similarity(NamedTuple):
    """Pairwise and blockwise similarity functions, with their thresholds.

    Two items with similarity of at least ``tight`` to a third are guaranteed to meet ``threshold``.
    ``without_loners`` may prune items that cannot meet ``threshold`` with any other input item.
    ``search_deeper`` may return all links among its input items, when that is cheaper than
    comparing within oversized buckets.
    """

    of_pairs: Callable[[pa.Array, pa.Array], np.ndarray]
    of_blocks: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]
    threshold: float
    tight: float
    without_loners: Callable[[DataFrame], DataFrame] = lambda items: items
    search_deeper: Callable[[DataFrame], DataFrame | None] = lambda items: None


def deduplicate_by_fingerprint(rows: DataFrame) -> DataFrame:
    """Materialize one ``item`` per ``fingerprint``, dropping rows with a null fingerprint.

    ``copies`` is the row count and ``first`` the minimum ``key``. All other columns must be
    identical across duplicates.
    """
    passthrough_aggs = [
        F.first(name).alias(name) for name in rows.drop("key", "fingerprint").columns
    ]
    items = (
        rows.groupBy("fingerprint")
        .agg(
            F.min("key").alias("first"),
            F.count("*").alias("copies"),
            F.collect_set(salt("key")).alias("salts"),
            *passthrough_aggs,
        )
        .filter("fingerprint IS NOT NULL")
    )
    return materialize(
        items.withColumn("item", F.monotonically_increasing_id()), "items"
    )


def split_oversized_buckets(
    entries: DataFrame, bucket_cols: Sequence[str], capacity: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split entries into those in buckets within ``capacity`` and those in oversized buckets.

    The latter get their bucket's minimum item as ``leader``, or are None if no bucket is oversized.
    """
    sizes = entries.groupBy(*bucket_cols).agg(
        F.count("*").alias("size"), F.min("item").alias("leader")
    )
    oversized = materialize(
        sizes.filter(F.col("size") > capacity).drop("size"), "crowds"
    )
    if not (num_oversized := oversized.count()):
        return entries, None
    joined = join_lookup(entries, oversized, bucket_cols, num_oversized, "left")
    return joined.filter("leader IS NULL").drop("leader"), joined.filter(
        "leader IS NOT NULL"
    )


def neighbour_pairs(
    entries: DataFrame, window: int, flip_chance: float, loss: float
) -> DataFrame:
    """Materialize the distinct pairs within ``window`` rows in a ``section`` sorted by ``code``.

    Pairs are pruned by the Hamming distance of their sketches to avoid fetching their contents.
    A pair at the similarity threshold differs in each bit with probability ``flip_chance``, and is
    dropped with probability at most ``loss``.
    """
    distance_pmf = [
        comb(SKETCH_BITS, flips)
        * flip_chance**flips
        * (1 - flip_chance) ** (SKETCH_BITS - flips)
        for flips in range(SKETCH_BITS + 1)
    ]
    max_distance = next(
        bits for bits in range(SKETCH_BITS + 1) if sum(distance_pmf[bits + 1 :]) <= loss
    )
    sorted_entries = entries.repartition("section").sortWithinPartitions(
        "section", "code", "item"
    )
    pairs = sorted_entries.select("section", "item", *SKETCH).mapInArrow(
        lambda batches: find_candidate_pairs(batches, window, max_distance),
        "left bigint, right bigint",
    )
    return materialize(pairs.distinct(), "pairs")


def find_links(
    pairs: DataFrame,
    crowded: DataFrame | None,
    rounds: int,
    fetch: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
) -> DataFrame:
    """Materialize (``item``, ``partner``, ``links``) rows that count every link exactly once.

    ``fetch`` takes the items that have a candidate match and adds ``copies``, ``content``, the
    content size in ``bytes``, and ``family``. Items can only link within the same family.
    """
    (
        score_pairs,
        score_blocks,
        threshold,
        tight_threshold,
        drop_isolated,
        search_deeper,
    ) = similarity
    paired_items = pairs.selectExpr("stack(2, left, right) AS item")
    candidates = materialize(
        fetch(crowds.assign_home_groups(paired_items, crowded, rounds)), "candidates"
    )
    oversized_links = None
    already_counted = F.lit(False)
    if crowded is not None:
        grouped_items = drop_isolated(candidates.filter("home IS NOT NULL"))
        oversized_links = search_deeper(grouped_items)
        already_counted = F.expr("a.home IS NOT NULL AND b.home IS NOT NULL")
        if oversized_links is None:
            oversized_links = crowds.count_links(
                grouped_items, score_blocks, threshold, tight_threshold
            )
            already_counted = crowds.in_same_group("a", "b")

    left, right = (
        candidates.select(
            F.col("item").alias(join_key), F.struct("*").alias(struct_name)
        )
        for join_key, struct_name in (("left", "a"), ("right", "b"))
    )
    family_pairs = (
        pairs.join(left, "left").join(right, "right").filter("a.family = b.family")
    )
    score_udf = F.arrow_udf(lambda a, b: pa.array(score_pairs(a, b)), "double")
    verified = family_pairs.filter(~already_counted).filter(
        score_udf("a.content", "b.content") >= threshold
    )
    links = verified.selectExpr(
        "stack(2, left, right, b.copies, right, left, a.copies) AS (item, partner, links)"
    )
    if oversized_links is not None:
        links = links.unionByName(oversized_links)
    return materialize(links, "links")


def assign_clusters(rows: DataFrame, items: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``key`` with its ``n_links`` and its cluster's minimum key as ``keeper``.

    Identical rows would share a salt, so they are pre-aggregated into one row with a ``count``.
    """
    roots = connected_components(
        links.filter("partner < item").select("item", "partner")
    )
    link_counts = links.groupBy("item").agg(F.sum("links").alias("links"))
    linked_items = link_counts.join(roots.withColumnRenamed("node", "item"), "item")
    members = linked_items.join(items.select("item", "first"), "item")
    clusters = with_group_totals(
        members, ["root"], "item", F.min("first").alias("keeper")
    )
    assignments = items.join(clusters.drop("first"), "item", "left").selectExpr(
        "fingerprint",
        "explode(salts) AS salt",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(keeper, first) AS keeper",
    )
    salted = rows.groupBy("key", "fingerprint").count().withColumn("salt", salt("key"))
    return salted.join(assignments, ["fingerprint", "salt"], "left").selectExpr(
        "key",
        "count",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(keeper, key) AS keeper",
    )
