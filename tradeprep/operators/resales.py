"""Resales of a token, each with the purchase before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeprep.functions.dates import utc_day
from tradeprep.operators.sizing import broadcast_if_small

TOKEN = ("collection", "token_id")
SALE_ORDER = ("timestamp", "block_number", "tx_hash", "log_index")

#: Sales of a token are first ordered within stretches of this length.
STRETCH_MICROS = 7 * 86_400 * 1_000_000


def _daily_rates(rates: DataFrame) -> DataFrame:
    """One rate per day: the mean of its non-NULL quotes."""
    return rates.where(F.col("usd_eth_rate").isNotNull()).groupBy(F.col("date").alias("_day")).agg(F.avg("usd_eth_rate").alias("_rate"))


def token_resales(sales: DataFrame, rates: DataFrame, broadcast_max_rows: int = 2_000_000) -> DataFrame:
    """Pair each resale of an ERC721 token with the sale directly before it.

    ``sales`` has one row per sale, as ``merge_redelivered_trades`` returns it.  Sales
    without collection, token or time are left out.  USD amounts use the rate of each
    sale's own UTC day and are NULL without a price or rate.

    A token traded back and forth may have very many sales.  So sales look for their
    predecessor within a week first; only the first and last sale of every week are
    then ordered over the whole life of the token.
    """
    known = F.col("collection").isNotNull() & F.col("token_id").isNotNull() & F.col("timestamp").isNotNull()
    sales = sales.where((F.col("token_type") == "ERC721") & known)
    daily = broadcast_if_small(_daily_rates(rates), broadcast_max_rows)
    priced = sales.join(daily, utc_day(sales, "timestamp") == daily["_day"], "left").select(
        *TOKEN, *SALE_ORDER, "price_eth", (F.col("price_eth") * F.col("_rate")).alias("price_usd"),
        F.floor(F.unix_micros("timestamp") / STRETCH_MICROS).alias("_stretch"),
    )
    sale = F.struct("timestamp", "price_eth", "price_usd")
    near = Window.partitionBy(*TOKEN, "_stretch").orderBy(*SALE_ORDER)
    found = priced.withColumn("_near", F.lag(sale).over(near)).withColumn("_next", F.lead(F.lit(True)).over(near))
    inner = F.col("_near").isNotNull() & F.col("_next").isNotNull()
    found = found.withColumn("_inner", F.when(inner, F.col("_stretch")))
    far = F.lag(sale).over(Window.partitionBy(*TOKEN, "_inner").orderBy(*SALE_ORDER))
    paired = found.withColumn("_bought", F.coalesce("_near", far)).where(F.col("_bought").isNotNull())
    return paired.select(
        *TOKEN, "tx_hash", "log_index",
        F.col("_bought.timestamp").alias("bought_at"), F.col("timestamp").alias("sold_at"),
        F.col("_bought.price_eth").alias("bought_eth"), F.col("price_eth").alias("sold_eth"),
        F.col("_bought.price_usd").alias("bought_usd"), F.col("price_usd").alias("sold_usd"),
    )
