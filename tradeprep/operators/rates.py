"""Daily ETH/USD rates and the USD pricing of trades."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_END, DEFAULT_START
from tradeprep.functions.dates import epoch_to_timestamp, epoch_to_utc_day, utc_day, utc_midnight_epoch, week_start_monday
from tradeprep.operators.sizing import broadcast_if_small

RATE_COLUMNS = ("timestamp", "date", "week_start", "usd_eth_rate")
USD_COLUMNS = ("usd_eth_rate", "price_usd", "fee_usd")


def normalize_rates(
    raw: DataFrame,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    time_column: str = "unix_time",
    value_column: str = "usd_value",
) -> DataFrame:
    """Typed daily rate table limited to the half-open window ``[start, end)``.

    One row per raw row whose epoch second lies in the window: its instant,
    its UTC day, the Monday of that day and the quote as a double.  Nothing
    is deduplicated, zero and NULL quotes stay, and the window is compared on
    the integer epoch so that the filter reaches the Parquet scan.  A quote
    that is not a number raises, because casts are ANSI.  Rows come out in
    ascending time order.
    """
    seconds = F.col(f"`{time_column}`").cast("bigint")
    lo, hi = utc_midnight_epoch(start), utc_midnight_epoch(end)
    day = epoch_to_utc_day(seconds)
    out = raw.where((seconds >= F.lit(lo)) & (seconds < F.lit(hi))).select(
        epoch_to_timestamp(seconds).alias("timestamp"),
        day.alias("date"),
        week_start_monday(day).alias("week_start"),
        F.col(f"`{value_column}`").cast("double").alias("usd_eth_rate"),
    )
    return out.orderBy("timestamp")


def convert_to_usd(
    trades: DataFrame,
    rates: DataFrame,
    time_column: str = "timestamp",
    price_column: str = "price_eth",
    fee_column: str = "fee_eth",
    broadcast_max_rows: int = 2_000_000,
) -> DataFrame:
    """Attach the rate of each trade's UTC day, then USD price and USD fee.

    A left join on the UTC day: a trade without a rate (NULL time, day
    outside the window or missing) keeps NULL USD columns, and a day quoted
    twice yields the trade twice.  All trade columns come out unchanged and
    in order, followed by ``usd_eth_rate``, ``price_usd`` and ``fee_usd``.

    The rate table holds at most one row per quote day and duplicate; it is
    counted and broadcast when small, so the trades are never shuffled.
    """
    fx = rates.select(F.col("date").alias("__fx_date"), F.col("usd_eth_rate").alias("__fx_rate"))
    fx = broadcast_if_small(fx, broadcast_max_rows)
    day = utc_day(trades, time_column)
    joined = trades.join(fx, day == fx["__fx_date"], "left")
    rate = F.col("__fx_rate")
    return joined.select(
        *[trades[f"`{c}`"] for c in trades.columns],
        rate.alias("usd_eth_rate"),
        (F.col(f"`{price_column}`").cast("double") * rate).alias("price_usd"),
        (F.col(f"`{fee_column}`").cast("double") * rate).alias("fee_usd"),
    )
