"""One row per sale from trades that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeprep.operators.key_filter import split_by_key

SALE = ("tx_hash", "log_index")


def merge_redelivered_trades(trades: DataFrame, sale: tuple[str, ...] = SALE) -> DataFrame:
    """Merge all rows of a sale, column by column, into its greatest non-NULL values.

    The columns keep their order.  ``copies`` counts the rows of the sale and
    ``versions`` the distinct ones, with NULL equal to NULL.  Sales delivered once are
    told from the others by counted hashes, and stay where they are.  Of the others, exact
    repeats are counted first, in every task, so only distinct rows meet by sale.  Later deliveries often
    lack a value that an earlier one had, and the greatest value fills it in; text
    compares by code point and NaN is above all numbers.
    """
    columns = [F.col(f"`{c}`") for c in trades.columns]
    key = F.xxhash64(*[f"`{c}`" for c in sale])
    repeated = trades.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    once, trades = split_by_key(trades, key, repeated)
    distinct = trades.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    others = [c for c in trades.columns if c not in sale]
    merged = distinct.groupBy(*[f"`{c}`" for c in sale]).agg(
        *[F.max(f"`{c}`").alias(c) for c in others], F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    one = F.lit(1).cast("bigint")
    return once.select(*columns, one.alias("copies"), one.alias("versions")).unionByName(merged.select(*columns, "copies", "versions"))
