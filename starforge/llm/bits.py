"""A bitmap of 64-bit keys, small enough to send to every task.

It stands in front of a join: rows whose key is certainly absent on the other
side are dropped before the shuffle. It has at least BITS_PER_KEY bits for each
key, so that few absent keys pass, up to a size of 16 MiB. Beyond that more keys
only let more rows through to the join, which stays exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
LEAST_LOG_BITS, MOST_LOG_BITS = 23, 27


def key_bitmap(keys: DataFrame, column: str) -> Broadcast:
    """Broadcast the bitmap (1 to 16 MiB) of the uniformly hashed keys in ``column``."""
    log_bits = min(MOST_LOG_BITS, max(LEAST_LOG_BITS, (BITS_PER_KEY * keys.count()).bit_length()))
    bit = F.col(column).bitwiseAND((1 << log_bits) - 1)
    slots = (
        keys.select(bit.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("slot"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (log_bits - 6), np.int64)
    bitmap[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that are certainly absent."""
    bit = keys.astype(np.uint64, copy=False) & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) != 0
