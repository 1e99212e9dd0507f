"""Joins of a large trade table with a per-key table, safe for hot keys.

A per-collection table (cutoffs, active collections, metadata) has at most a
few rows per key.  When it is small it is broadcast, so the trades are never
shuffled.  When it is too large to broadcast, a plain shuffle join would send
all trades of one hot collection to one task.  ``join_per_key`` then splits
the join: keys holding more rows than an average shuffle partition (the total
divided by ``spark.sql.shuffle.partitions``) are listed -- there can be no
more of them than there are partitions, so the list is bounded -- their
trades are joined against a broadcast of just their per-key rows, and only
the remaining trades go through the shuffle join, where no key holds more
than one partition's share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeprep.operators.sizing import materialize


def hot_share(df: DataFrame) -> float:
    """Share of all rows that one shuffle partition holds on average."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return 1.0 / max(1, partitions)


def hot_keys(counts: DataFrame, key: str, count: str, share: float | None = None) -> DataFrame:
    """Non-NULL keys of ``counts`` whose ``count`` exceeds ``share`` of the
    total (default: one shuffle partition's share); at most ``1 / share``
    keys qualify, so the result is small by construction."""
    share = hot_share(counts) if share is None else share
    total = counts.agg(F.sum(F.col(f"`{count}`")).alias("t")).first()["t"] or 0
    threshold = float(total) * float(share)
    hot = counts.where(F.col(f"`{key}`").isNotNull() & (F.col(f"`{count}`") > F.lit(threshold)))
    return materialize(hot.select(F.col(f"`{key}`").alias("__hot_key")))


def join_per_key(
    big: DataFrame,
    small: DataFrame,
    big_key: Column,
    small_key: str,
    how: str,
    broadcast_max_rows: int,
    counts: DataFrame | None = None,
    count_column: str | None = None,
    key_column: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``big`` with the per-key table ``small`` on ``big_key == small_key``.

    ``small`` is counted; at or below ``broadcast_max_rows`` rows the join is
    a broadcast.  Above it, and when ``counts`` gives the rows per key
    (``key_column``, ``count_column``), the hot keys are split off and joined
    by broadcast and the rest by a shuffle join.  ``how`` is ``inner``,
    ``left``, ``left_semi`` or ``left_anti``; every row of ``big`` gets
    exactly the result it would get from a single join.  With ``null_safe``
    a NULL key matches a NULL key; NULL keys are never hot.
    """
    n = small.count()
    skey = small[f"`{small_key}`"]

    def match(left: Column, right: Column) -> Column:
        return left.eqNullSafe(right) if null_safe else left == right

    if n <= broadcast_max_rows:
        return big.join(F.broadcast(small), match(big_key, skey), how)
    if counts is None:
        return big.join(small, match(big_key, skey), how)
    hot = F.broadcast(hot_keys(counts, key_column or small_key, count_column))
    small_hot = small.join(hot, skey == hot["__hot_key"], "left_semi")
    big_hot = big.join(hot, big_key == hot["__hot_key"], "left_semi")
    big_rest = big.join(hot, big_key == hot["__hot_key"], "left_anti")
    hot_part = big_hot.join(F.broadcast(small_hot), big_key == small_hot[f"`{small_key}`"], how)
    rest_part = big_rest.join(small, match(big_key, skey), how)
    return hot_part.unionByName(rest_part)
