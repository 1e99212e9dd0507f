"""Fixed-size bitmaps of hashed keys, built by Spark and held by every task.

A key that is in the table always has its bit set; another key has it set by
chance only, which callers must tolerate.  The size does not grow with the
table, so a bitmap is safe to send to all tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def build_bitmap(table: DataFrame, bit: Column) -> np.ndarray:
    """Bitmap of the values (0 to ``BITS`` - 1) that ``bit`` takes in ``table``."""
    place = bit + 1  # Spark counts bitmap places and groups from 1
    groups = table.select(F.bitmap_bucket_number(place).alias("group"), F.bitmap_bit_position(place).alias("place")).groupBy("group")
    bits = np.zeros(BITS // 8, np.uint8)
    for row in groups.agg(F.bitmap_construct_agg("place").alias("bits")).toLocalIterator():
        at = (row["group"] - 1) * 4096
        bits[at : at + 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def in_bitmap(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the bit of each of the unsigned ``values`` (modulo ``BITS``) is set."""
    bit = (values % np.uint64(BITS)).astype(np.int64)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
