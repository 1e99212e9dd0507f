"""Outlier trimming and the activity filter of the build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_MAX_PRICE_USD, DEFAULT_MIN_ACTIVE_WEEKS
from tradeprep.operators.joins import join_per_key
from tradeprep.operators.sizing import materialize


def _in_order(df: DataFrame, source: DataFrame) -> DataFrame:
    return df.select(*[source[f"`{c}`"] for c in source.columns])


def trim_price_outliers(
    trades: DataFrame,
    cutoffs: DataFrame,
    max_price_usd: float = DEFAULT_MAX_PRICE_USD,
    key: str = "collection",
    price: str = "price_usd",
    cutoff: str = "local_p999",
    broadcast_max_rows: int = 2_000_000,
) -> DataFrame:
    """Keep a trade exactly when ``price <= cap`` and it is at or below its
    collection's cutoff, or its collection has none.

    NULL and NaN prices fail the cap and go; NULL collections face only the
    cap; bounds are inclusive; fees are never tested.  The cap is a predicate
    on the trade side alone, so Catalyst applies it before the join.  The
    cutoffs are broadcast when few; otherwise their ``n_priced`` column tells
    which collections are hot, and those are joined apart from the rest.
    Output columns are those of ``trades``, in order.
    """
    named = cutoffs.where(F.col(f"`{key}`").isNotNull())
    cut = named.select(F.col(f"`{key}`").alias("__cut_key"), F.col(f"`{cutoff}`").alias("__cut"))
    counts = named.select(F.col(f"`{key}`").alias("__cut_key"), "n_priced") if "n_priced" in cutoffs.columns else None
    p = F.col(f"`{price}`")
    joined = join_per_key(
        trades, cut, trades[f"`{key}`"], "__cut_key", "left", broadcast_max_rows, counts, "n_priced", "__cut_key"
    )
    kept = joined.where((p <= F.lit(float(max_price_usd))) & (F.col("__cut").isNull() | (p <= F.col("__cut"))))
    return _in_order(kept, trades)


def _weeks_and_rows(trades: DataFrame, min_weeks: int, key: str, week: str) -> DataFrame:
    k = F.col(f"`{key}`")
    weeks = trades.groupBy(k.alias(key)).agg(
        F.count_distinct(F.col(f"`{week}`")).alias("active_weeks"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return weeks.select(
        key,
        "active_weeks",
        (F.col(key).isNotNull() & (F.col("active_weeks") >= F.lit(int(min_weeks)))).alias("is_active"),
        "n_rows",
    )


def collection_active_weeks(
    trades: DataFrame,
    min_weeks: int = DEFAULT_MIN_ACTIVE_WEEKS,
    key: str = "collection",
    week: str = "week_start",
) -> DataFrame:
    """``(collection, active_weeks, is_active)`` per distinct collection value.

    ``active_weeks`` counts distinct non-NULL stored week starts.  Spark plans
    the distinct count as a partial aggregate on (collection, week) first, so
    a large collection shrinks to its weeks before the shuffle by collection.
    The NULL collection gets a row and is never active.
    """
    return _weeks_and_rows(trades, min_weeks, key, week).drop("n_rows")


def keep_active_collections(
    trades: DataFrame,
    min_weeks: int = DEFAULT_MIN_ACTIVE_WEEKS,
    key: str = "collection",
    week: str = "week_start",
    broadcast_max_rows: int = 2_000_000,
    active: DataFrame | None = None,
) -> DataFrame:
    """Keep every trade of a collection with at least ``min_weeks`` active weeks.

    A semi-join against the list of active collections: rows with NULL week
    stay when their collection qualifies, NULL collections never match, and
    columns keep their order.  ``active`` may pass a precomputed
    ``collection_active_weeks`` result.  The list is broadcast when short;
    otherwise hot collections are joined apart from the rest.
    """
    weeks = active if active is not None else materialize(_weeks_and_rows(trades, min_weeks, key, week))
    listed = weeks.where("is_active")
    keys = listed.select(F.col(f"`{key}`").alias("__active_key"))
    counts = listed.select(F.col(f"`{key}`").alias("__active_key"), "n_rows") if "n_rows" in weeks.columns else None
    kept = join_per_key(
        trades, keys, trades[f"`{key}`"], "__active_key", "left_semi", broadcast_max_rows, counts, "n_rows", "__active_key"
    )
    return _in_order(kept, trades)
