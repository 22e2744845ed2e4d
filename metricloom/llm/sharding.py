"""Assign rows to shards using jump consistent hashing.

A row's shard depends only on its key and the number of shards, so no hash ring or lookup table is
needed. Growing from n to n + 1 shards moves 1 / (n + 1) of the rows, all into the new shard.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.llm.frames import require, materialize, replicate_rows
from metricloom.llm.kernels.jump import jump_hash
from metricloom.operators.layout import join_lookup

LANES = 4096
# A bucket is skewed if it exceeds twice its expected size by more than this many rows, which only
# exact duplicates cause.
SPARE_ROWS = 10_000
ROWS_PER_FILE = 100_000


def compute_shard_id(key: Column | str, shards: int) -> Column:
    """Return the zero-based shard id for a key of any type. Null is hashed like any other key."""
    require(0 < shards < 2**31, "shards must be a positive 32-bit number")
    return F.arrow_udf(lambda keys: jump_hash(keys, shards), "int")(F.xxhash64(key))


def assign_shards(
    rows: DataFrame, shards: int, key: str = "doc_id", lanes: int = LANES
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its position within the shard.

    Slots are contiguous from 0 and follow a deterministic pseudorandom order. To avoid sorting a
    whole shard in one task, each shard is split into ``lanes`` buckets by row hash. A slot is the
    row's position in its bucket plus the sizes of the preceding buckets. In skewed buckets, exact
    duplicates are collapsed before the sort and expanded afterwards, which does not change slots.

    Rows with the same key, including null, share a shard, and each duplicate row gets its own slot.
    Columns of any type are preserved, except that an existing ``shard`` or ``slot`` is overwritten.
    Empty input yields empty output.
    """
    require(lanes > 0, "lanes must be positive")
    rows = rows.drop("shard", "slot")
    row_hash = F.xxhash64(
        *(f"`{name}`" for name, dtype in rows.dtypes if "map<" not in dtype)
    )
    bucketed = rows.select(
        F.struct("*").alias("row"),
        compute_shard_id(key, shards).alias("shard"),
        row_hash.alias("order"),
    ).withColumn("lane", F.pmod("order", F.lit(lanes)))

    offsets = materialize(_compute_bucket_offsets(bucketed, lanes), "lanes")
    num_buckets, num_skewed = offsets.selectExpr(
        "count(*)", "count_if(is_overfull)"
    ).first()
    with_offsets = join_lookup(bucketed, offsets, ["shard", "lane"], num_buckets)
    assigned = _with_slot_offsets(with_offsets.filter("NOT is_overfull"), F.lit(1))
    if num_skewed:
        collapsed_rows = (
            with_offsets.filter("is_overfull").groupBy(*with_offsets.columns).count()
        )
        copies = replicate_rows(
            _with_slot_offsets(collapsed_rows, F.col("count")), "order"
        )
        assigned = assigned.unionByName(
            copies.withColumn("slot", F.expr("slot + copy")).drop("copy")
        )
    return assigned.select("row.*", "shard", "slot")


def find_rows_to_reshard(
    rows: DataFrame, shards: int, target_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard``."""
    assignments = rows.withColumns(
        {
            "shard": compute_shard_id(key, shards),
            "new_shard": compute_shard_id(key, target_shards),
        }
    )
    return assignments.filter("shard != new_shard")


def write_shards(
    assigned: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write ``assign_shards`` output to a new directory as ``shard=<n>/part=<m>``, sorted by slot."""
    with_parts = assigned.withColumn("part", F.expr(f"slot div {rows_per_file}"))
    ordered = with_parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def _compute_bucket_offsets(bucketed: DataFrame, lanes: int) -> DataFrame:
    """Return each bucket's first slot as ``start`` and its skew flag as ``is_overfull``."""
    shard_window = Window.partitionBy("shard")
    bucket_size = F.col("count")
    start = F.sum(bucket_size).over(shard_window.orderBy("lane")) - bucket_size
    is_skewed = (
        bucket_size > 2 * F.sum(bucket_size).over(shard_window) / lanes + SPARE_ROWS
    )
    bucket_counts = bucketed.groupBy("shard", "lane").count()
    return bucket_counts.select(
        "shard", "lane", start.alias("start"), is_skewed.alias("is_overfull")
    )


def _with_slot_offsets(rows: DataFrame, slots: Column) -> DataFrame:
    """Add each row's first ``slot``, given the number of ``slots`` it occupies in its bucket."""
    bucket_window = Window.partitionBy("shard", "lane").orderBy("order")
    cumulative_slots = F.sum(slots).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumn("slot", F.col("start") + cumulative_slots - slots)
