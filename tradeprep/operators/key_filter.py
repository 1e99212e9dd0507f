"""A filter of fixed size that tells which rows may have a listed key.

Keys are hashes.  The rows that surely have no listed key are known without a shuffle,
so only the others need to be joined or grouped as a whole.  The filter holds at most
``BUCKETS`` bitmaps of 4 KB, however many keys are listed; only the share of rows that
it cannot clear grows with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bitmaps of 32,768 bits each.
BUCKETS = 1 << 13


def split_by_key(rows: DataFrame, key: Column, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` (a bigint) is surely not in the one column of ``listed``, and the others."""
    place = lambda k: F.pmod(k, F.lit(BUCKETS << 15))
    found = listed.select(place(F.col(listed.columns[0])).alias("_place"))
    found = found.select(F.shiftright("_place", 15).alias("_bucket"), F.col("_place").bitwiseAND(32767).alias("_bit"))
    # Bitmaps are large, so the keys are brought together before any is built.
    bitmaps = found.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    joined = rows.withColumn("_place", place(key)).join(F.broadcast(bitmaps), F.shiftright("_place", 15) == F.col("_bucket"), "left")
    byte = F.substring("_bits", F.shiftright(F.col("_place").bitwiseAND(32767), 3).cast("int") + 1, F.lit(1))
    bit = F.call_function("shiftright", F.conv(F.hex(byte), 16, 10).cast("int"), F.col("_place").bitwiseAND(7).cast("int"))
    maybe = F.coalesce(bit.bitwiseAND(1) == 1, F.lit(False))
    columns = [F.col(f"`{c}`") for c in rows.columns]
    return joined.where(~maybe).select(*columns), joined.where(maybe).select(*columns)
