"""Jump consistent hashing (Lamping and Veach 2014, arXiv:1406.2294) for a batch of keys."""

import numpy as np
import pyarrow as pa

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: pa.Array, num_shards: int) -> pa.Array:
    """Return the shard ID of each 64-bit key, which is its last jump below ``num_shards``."""
    state = np.asarray(keys).view(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        state = state * _MULTIPLIER + 1
        next_shards = (shard_ids[active_indices] + 1) * (2.0**31 / ((state >> 33) + 1))
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return pa.array(shard_ids)
