"""Data distribution helpers: broadcast and salted joins, and repartitioning for expensive work."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000
SALTS = 32


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    max_lookup_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to a narrow lookup table of at most ``max_lookup_rows`` rows.

    Many rows share few join keys, so a plain shuffle join would be skewed. The lookup is
    broadcast if its size bound allows; otherwise each key is salted across ``SALTS`` partitions.
    Rows with a null join key never match, so they are spread across all partitions.
    """
    if max_lookup_rows <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(on), how)
    # The salt is deterministic, so a retried task sends each row to the same partition.
    row_hash = F.hash(*rows.columns)
    has_key = reduce(and_, map(F.isnotnull, on))
    salted_rows = rows.withColumn(
        "salt", F.when(has_key, F.pmod(row_hash, SALTS)).otherwise(row_hash)
    )
    salted_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    return salted_rows.join(salted_lookup, [*on, "salt"], how).drop("salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and broadcast it if it is within ``BROADCAST_ROWS``."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


@dataclass(frozen=True)
class Groups:
    """The key columns of independent groups, with a guaranteed upper bound on the group count."""

    keys: tuple[str, ...]
    at_most: int

    def split(self, key: str, cardinality: int) -> "Groups":
        """Return the groups after adding a key with at most ``cardinality`` distinct values."""
        return Groups((*self.keys, key), self.at_most * cardinality)

    def attach(self, rows: DataFrame, summary: DataFrame) -> DataFrame:
        """Join each row to its group's single summary row."""
        return join_lookup(rows, summary, self.keys, self.at_most)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], max_partitions: int | None = None
) -> DataFrame:
    """Repartition by key across all shuffle partitions, capped at ``max_partitions`` if given.

    Adaptive query execution coalesces partitions by size in bytes, which leaves cores idle when
    small inputs are expensive to process, such as when fitting a model or writing a file per key.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(min(n_partitions, max_partitions or n_partitions), *keys)
        if keys
        else df
    )


def fill_missing_rows(
    result: DataFrame, expected_keys: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Left-join ``result`` onto ``expected_keys``, filling nulls in ``count_columns`` with 0."""
    return expected_keys.join(result, expected_keys.columns, "left").fillna(
        0, list(count_columns)
    )
