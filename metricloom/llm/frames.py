"""Shared helpers for the corpus operators: row keys, materialization and skew-tolerant joins."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.operators.layout import broadcast_if_small, repartition_by_keys
from metricloom.sources.folders import Folder, scratch_folder, create_work_folder

ROW_KEY = "struct<no_id: boolean, id: bigint, content: bigint>"
SALTS = 1024
ARROW_BATCH_BYTES = 2 << 20

_ARROW_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_SCRATCH: ContextVar[Folder | None] = ContextVar("scratch", default=None)


def row_key(id_col: Column, *content_cols: Column) -> Column:
    """Build a non-null join key whose content hash distinguishes rows with duplicate or null ids.

    Keys sort by id, with null ids last.
    """
    return F.struct(
        id_col.isNull().alias("no_id"),
        id_col.cast("bigint").alias("id"),
        F.xxhash64(*content_cols).alias("content"),
    )


def document_key(documents: DataFrame) -> Column:
    """Build the ``row_key`` for a DataFrame with ``doc_id`` and ``text`` columns."""
    return row_key(documents["doc_id"], documents["text"])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute a DataFrame once by writing it to shared storage as Parquet and reading it back."""
    if scratch := _SCRATCH.get():
        return (scratch / f"{name}-{uuid4().hex}").write(df)
    return create_work_folder(df.sparkSession, name).write(df)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables materialized in this context and restore the Arrow batch limit.

    Operator results read from those tables, so write them to permanent storage before exiting.
    """
    previous_limit = spark.conf.get(_ARROW_LIMIT)
    with scratch_folder(spark) as scratch:
        reset_token = _SCRATCH.set(scratch)
        try:
            yield
        finally:
            _SCRATCH.reset(reset_token)
            spark.conf.set(_ARROW_LIMIT, previous_limit)


def limit_arrow_batches(df: DataFrame) -> None:
    """Cap the session's Arrow batch size at ``ARROW_BATCH_BYTES``, keeping any lower limit.

    By default a batch of texts takes up to 64 MB, with several copies held off-heap.
    """
    conf = df.sparkSession.conf
    number, unit = re.match(
        r"\s*(\d+)([kmg]?)", conf.get(_ARROW_LIMIT).lower()
    ).groups()
    if int(number) * 1024 ** " kmg".index(unit) > ARROW_BATCH_BYTES:
        conf.set(_ARROW_LIMIT, ARROW_BATCH_BYTES)


def join_documents_by_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized ``key`` table, broadcast if small to avoid a shuffle."""
    return documents.join(
        broadcast_if_small(keys), document_key(documents) == keys["key"], how
    )


def salt(column: str) -> Column:
    """Hash a column to one of ``SALTS`` values. The salt is deterministic across task retries."""
    return F.pmod(F.hash(column), F.lit(SALTS))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row without shuffling a whole group into one task.

    Rows are salted by the ``salt_by`` column, and totals are replicated only to the salts in use.
    """
    salted = df.withColumn("salt", salt(salt_by))
    totals = salted.groupBy(*keys).agg(*aggregates, F.collect_set("salt").alias("salt"))
    return salted.join(
        totals.withColumn("salt", F.explode("salt")), [*keys, "salt"]
    ).drop("salt")


def replicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Repeat each row ``count`` times, adding a zero-based ``copy`` index.

    The n copies are generated in about sqrt(n) chunks, partitioned by ``key`` and chunk start.
    """
    chunk_size = F.ceil(F.sqrt("count"))
    count = F.col("count")
    chunks = df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), count - 1, chunk_size))
    )
    copy_indices = F.sequence("copy", F.least(F.col("copy") + chunk_size, count) - 1)
    return (
        repartition_by_keys(chunks, [key, "copy"])
        .withColumn("copy", F.explode(copy_indices))
        .drop("count")
    )


def require(condition: bool, message: str) -> None:
    """Raise ``ValueError`` unless ``condition`` holds, to fail fast on invalid parameters."""
    if not condition:
        raise ValueError(message)
