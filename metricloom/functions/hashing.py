"""Hash bucketing compatible with other systems' XXH64 implementations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark starts from seed 42 and seeds each argument with the previous argument's hash. This
# value hashes to 0, so the next argument gets the standard seed 0.
_SEED_RESET_VALUE = -365884300664092260


def hash_bucket(id_col: Column, num_buckets: int) -> Column:
    """Return the unsigned XXH64 (seed 0) of the id's little-endian bytes, modulo ``num_buckets``.

    The hash depends on the column type's width: cast to ``int`` to match a system with 32-bit ids.
    """
    signed_hash = F.xxhash64(F.lit(_SEED_RESET_VALUE), id_col)
    unsigned_offset = F.when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    return (
        (F.pmod(signed_hash, F.lit(num_buckets)) + unsigned_offset) % num_buckets
    ).cast("int")
