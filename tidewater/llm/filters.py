"""Small data that every task gets: bit sets of limited size, and tables whose size was checked.

Bit sets hold 64-bit keys and are built by Spark. A key that was added is
always found; another key may be found by chance, the more often the fuller
the set is. Callers use them only to leave out work that
an exact step would discard anyway, so results never depend on their size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB
MOST_BITS = 1 << 29  # 64 MB
_BUCKET = 1 << 15  # bits in one of Spark's bitmaps


def bits_for(keys: int) -> int:
    """Bits of a set that so many keys fill to an eighth at most, within the limits of a set's size."""
    return min(max(BITS, 1 << (8 * keys - 1).bit_length()), MOST_BITS) if keys else BITS


class KeySet:
    def __init__(self, keys: DataFrame, column: str, bits: int = BITS) -> None:
        at = F.col(column).bitwiseAND(bits - 1)
        rows = keys.select(at.alias("at")).groupBy((F.col("at") / _BUCKET).cast("int").alias("bucket"))
        self.bytes = np.zeros(bits // 8, np.uint8)
        for bucket, part in rows.agg(F.bitmap_construct_agg((F.col("at") % _BUCKET).cast("long"))).toLocalIterator():
            self.bytes[bucket * _BUCKET // 8 : (bucket + 1) * _BUCKET // 8] = np.frombuffer(part, np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = keys.astype(np.uint64, copy=False) & np.uint64(len(self.bytes) * 8 - 1)
        return (self.bytes[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def sent_to_all(table: DataFrame, most_rows: int) -> DataFrame:
    """The table, marked for broadcast if a count shows that it has few enough rows.

    A larger one is joined by a shuffle, with the same result.
    """
    return F.broadcast(table) if table.count() <= most_rows else table
