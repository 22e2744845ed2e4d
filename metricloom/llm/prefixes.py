"""Tune the LSH prefix length for each family of items from its observed pairwise similarity.

A pair that collides on one hash with probability p shares a prefix of k hashes with probability
p^k. A longer prefix prunes more unrelated pairs, but needs more rounds to maintain recall. Items
that are all similar, such as vectors in a narrow cone or texts from one template, need a much
longer prefix than their count suggests. Otherwise nearly all pairs are compared.

Each item is compared with one random item from its family to estimate the candidates per item at
each length, and the lowest-cost length is selected. The number of rounds depends only on the
length, so a poor estimate affects runtime but not recall. True matches become candidates at any
length and do not affect the choice.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import takewhile
from math import ceil, log, log1p
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The cost unit is one pairwise comparison. Hashing and sorting an item for another round costs one
# unit, as do this many comparisons within an oversized bucket, where they are computed blockwise.
_OVERSIZED_BUCKET_DISCOUNT = 4
# Each item stores one value per round, so this caps the prefix length. Oversized buckets are
# compared exhaustively.
MAX_ROUNDS = 2048
_MAX_PREFIX_LENGTH = 1024
_BINS = 256
_UNPAIRED = -1

PairProbabilityFn = Callable[[pa.Array, pa.Array], np.ndarray]


class SearchConfig(NamedTuple):
    """LSH settings allowing false negative rate ``miss`` at collision probability ``link_chance``."""

    link_chance: float
    miss: float
    shortest: int

    def rounds(self, length: int) -> int:
        """Return the number of rounds needed to reach the target recall at this prefix length."""
        collision_prob = self.link_chance**length
        return (
            ceil(log(self.miss) / log1p(-collision_prob)) if collision_prob < 1 else 1
        )

    def cheapest(
        self, sizes: np.ndarray, pair_counts: np.ndarray, is_hashed: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowest-cost prefix length and number of rounds for each family.

        ``sizes`` holds the family sizes, and ``pair_counts`` their collision probability histograms.
        With ``is_hashed``, the shortest prefix has been applied and only oversized buckets remain.
        """
        longer_lengths = range(self.shortest + 1, _MAX_PREFIX_LENGTH + 1)
        feasible_lengths = takewhile(
            lambda length: self.rounds(length) <= MAX_ROUNDS, longer_lengths
        )
        lengths = np.array([self.shortest, *feasible_lengths], np.int32)
        rounds = np.array(
            [self.rounds(length) for length in lengths.tolist()], np.int32
        )
        collision_probs = np.linspace(0, 1, pair_counts.shape[1])[:, None]
        candidate_probs = 1 - (1 - collision_probs**lengths) ** rounds
        items_per_bin = (
            pair_counts * (sizes / np.maximum(pair_counts.sum(axis=1), 1))[:, None]
        )
        comparisons = items_per_bin @ candidate_probs
        costs = rounds + comparisons
        if is_hashed:
            costs[:, 0] = comparisons[:, 0] / _OVERSIZED_BUCKET_DISCOUNT
        best = np.argmin(costs, axis=1)
        return lengths[best], rounds[best]


def tune_prefix_lengths(
    items: DataFrame,
    chance_of_pairs: PairProbabilityFn,
    search: SearchConfig,
    capacity: int,
    is_hashed: bool = False,
) -> DataFrame:
    """Return ``length`` and ``rounds`` for each family that needs more than the shortest prefix.

    The input has ``item``, ``content`` and ``family`` columns. The result is keyed by ``kin``, the
    ``xxhash64`` of ``family``. Content is not shuffled, so rows must already be randomly partitioned,
    e.g. by a hash. A family that fits the ``capacity`` of one bucket keeps the shortest prefix.
    """

    @F.arrow_udf("length int, rounds int")
    def choose_plan(sizes: pa.Array, pair_counts: pa.Array) -> pa.Array:
        counts = np.asarray(pair_counts.flatten()).reshape(len(pair_counts), _BINS + 1)
        best_params = search.cheapest(np.asarray(sizes), counts, is_hashed)
        return pa.StructArray.from_arrays(
            list(map(pa.array, best_params)), ["length", "rounds"]
        )

    sorted_items = items.withColumn("kin", F.xxhash64("family")).sortWithinPartitions(
        "kin", F.xxhash64("item")
    )
    binned = sorted_items.select("kin", "content").mapInArrow(
        partial(_bin_neighbour_probabilities, chance_of_pairs=chance_of_pairs),
        "kin bigint, bin int",
    )
    families = (
        binned.groupBy("kin", "bin")
        .count()
        .groupBy("kin")
        .agg(
            F.sum("count").alias("size"),
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "counts"
            ),
        )
        .filter(F.col("size") > capacity)
    )
    pair_counts = F.expr(
        f"transform(sequence(0, {_BINS}), bin -> coalesce(counts[bin], 0))"
    )
    plans = families.select(
        "kin", choose_plan("size", pair_counts).alias("plan")
    ).select("kin", "plan.*")
    return plans.filter(F.col("length") > search.shortest)


def _bin_neighbour_probabilities(
    batches: Iterator[pa.RecordBatch], chance_of_pairs: PairProbabilityFn
) -> Iterator[pa.RecordBatch]:
    """Bin each item's collision probability with the preceding item in the same family."""
    for batch in batches:
        family_hashes = batch["kin"].to_numpy()
        contents = batch["content"]
        bins = np.full(len(family_hashes), _UNPAIRED, np.int32)
        if len(left_indices := np.flatnonzero(family_hashes[1:] == family_hashes[:-1])):
            collision_probs = chance_of_pairs(
                contents.take(left_indices), contents.take(left_indices + 1)
            )
            bins[left_indices + 1] = np.rint(collision_probs * _BINS)
        yield pa.record_batch([family_hashes, bins], ["kin", "bin"])
