"""Diagnostic reports on the raw inputs and on each build stage.

Every report is a grouped aggregation or a join against a per-key summary,
so the work is spread over the cluster and large collections or days are
combined partially before any shuffle.  None of them collects rows to the
driver.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_END, DEFAULT_MAX_PRICE_USD, DEFAULT_START
from tradeprep.functions.dates import epoch_to_utc_day, utc_day, utc_midnight_epoch, utc_week_start, week_start_monday
from tradeprep.operators.joins import join_per_key
from tradeprep.operators.sizing import broadcast_if_small

TRADE_COLUMNS = (
    "timestamp", "week_start", "collection", "market", "token_type", "price_eth",
    "fee_eth", "token_id", "tx_hash", "log_index", "block_number",
)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _counts_as_rows(one_row: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    """Turn a one-row aggregate with one column per check into one row per check."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) AS (`{label}`, `{value}`)").select(
        label, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value)
    )


def _in_window(day: Column, start: date, end: date) -> Column:
    return (day >= F.lit(start)) & (day < F.lit(end))


# --- Quotes -----------------------------------------------------------------


def quote_days(raw: DataFrame, time_column: str = "unix_time") -> Column:
    return epoch_to_utc_day(_c(time_column).cast("bigint"))


def quote_day_gaps(raw: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END, time_column: str = "unix_time") -> DataFrame:
    """Days of ``[start, end)`` on which no raw quote row falls.

    The calendar of the window is generated from the two bounds, one row per
    day, and anti-joined with the quote days; a day whose only quote is NULL
    is not a gap.
    """
    spark = raw.sparkSession
    last = end - timedelta(days=1)
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    lo, hi = utc_midnight_epoch(start), utc_midnight_epoch(end)
    seconds = _c(time_column).cast("bigint")
    quoted = raw.where((seconds >= lo) & (seconds < hi)).select(quote_days(raw, time_column).alias("_qday")).distinct()
    gaps = calendar.join(quoted, calendar["day"] == quoted["_qday"], "left_anti")
    return gaps.select("day", week_start_monday(F.col("day")).alias("week_start"))


def duplicate_quote_days(
    raw: DataFrame,
    trades: DataFrame,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    time_column: str = "unix_time",
    value_column: str = "usd_value",
    trade_time: str = "timestamp",
    broadcast_max_rows: int = 2_000_000,
) -> DataFrame:
    """Quote days in the window with two or more rows, and the extra trade
    rows they create in the USD conversion: ``n_trades * (n_quotes - 1)``.
    """
    day = quote_days(raw, time_column)
    repeated = (
        raw.where(_in_window(day, start, end))
        .groupBy(day.alias("day"))
        .agg(F.count(F.lit(1)).alias("n_quotes"), F.count_distinct(_c(value_column)).alias("n_values"))
        .where(F.col("n_quotes") >= 2)
    )
    repeated = broadcast_if_small(repeated, broadcast_max_rows)
    tday = utc_day(trades, trade_time)
    per_day = trades.join(repeated.select(F.col("day").alias("_d")), tday == F.col("_d"), "left_semi").groupBy(
        tday.alias("_tday")
    ).agg(F.count(F.lit(1)).alias("n_trades"))
    out = repeated.join(per_day, repeated["day"] == per_day["_tday"], "left")
    n_trades = F.coalesce(F.col("n_trades"), F.lit(0)).cast("bigint")
    return out.select(
        "day",
        F.col("n_quotes").cast("bigint").alias("n_quotes"),
        F.col("n_values").cast("bigint").alias("n_values"),
        n_trades.alias("n_trades"),
        (n_trades * (F.col("n_quotes") - 1)).cast("bigint").alias("extra_rows"),
    )


def quote_quality_report(
    raw: DataFrame,
    date_column: str = "date_utc",
    time_column: str = "unix_time",
    value_column: str = "usd_value",
    broadcast_max_rows: int = 2_000_000,
) -> DataFrame:
    """One row per raw quote row and problem it has.

    Problems: ``null_value``, ``not_positive`` (quote <= 0), ``not_midnight``
    (epoch not a multiple of a day), ``repeated_day`` (another row on the same
    UTC day; every such row is listed) and ``date_text_mismatch`` (the
    month/day/year text does not parse or names another day).
    """
    seconds = _c(time_column).cast("bigint")
    day = epoch_to_utc_day(seconds)
    per_day = raw.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_rows_on_day"))
    per_day = broadcast_if_small(per_day, broadcast_max_rows)
    joined = raw.join(per_day, day.eqNullSafe(per_day["_day"]), "left")
    value = _c(value_column)
    text_day = F.try_to_date(_c(date_column), "M/d/yyyy")
    problems = F.array_compact(
        F.array(
            F.when(value.isNull(), F.lit("null_value")),
            F.when(value <= 0, F.lit("not_positive")),
            F.when(F.pmod(seconds, F.lit(86_400)) != 0, F.lit("not_midnight")),
            F.when(F.col("_rows_on_day") > 1, F.lit("repeated_day")),
            F.when(text_day.isNull() | (text_day != day), F.lit("date_text_mismatch")),
        )
    )
    return joined.select(
        _c(date_column).alias(date_column),
        _c(time_column).alias(time_column),
        value.alias(value_column),
        F.explode(problems).alias("problem"),
    )


def trades_without_rate(
    priced: DataFrame,
    raw_quotes: DataFrame,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    time_column: str = "timestamp",
    quote_time: str = "unix_time",
    broadcast_max_rows: int = 2_000_000,
) -> DataFrame:
    """Trades left without a rate, counted per UTC day and cause.

    Causes: ``no_timestamp``, ``outside_window``, ``no_quote`` (no raw quote
    row on that day) and ``null_quote`` (the day's quote is NULL).
    """
    days = raw_quotes.select(quote_days(raw_quotes, quote_time).alias("_qday")).distinct()
    days = broadcast_if_small(days, broadcast_max_rows)
    missing = priced.where(F.col("usd_eth_rate").isNull())
    day = utc_day(missing, time_column)
    tagged = missing.select(day.alias("utc_day")).join(days, F.col("utc_day") == days["_qday"], "left")
    reason = (
        F.when(F.col("utc_day").isNull(), "no_timestamp")
        .when(~_in_window(F.col("utc_day"), start, end), "outside_window")
        .when(F.col("_qday").isNull(), "no_quote")
        .otherwise("null_quote")
    )
    return tagged.groupBy("utc_day", reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_rows"))


# --- Trades -----------------------------------------------------------------


def week_start_mismatch(trades: DataFrame, time_column: str = "timestamp", week: str = "week_start") -> DataFrame:
    """Trades whose stored week start is not the Monday of their UTC day."""
    utc_week = utc_week_start(trades, time_column)
    return trades.where(_c(time_column).isNotNull() & _c(week).isNotNull() & (_c(week) != utc_week)).select(
        "tx_hash", "log_index", _c(time_column).alias(time_column), _c(week).alias(week), utc_week.alias("utc_week_start")
    )


def repeated_trade_rows(trades: DataFrame) -> DataFrame:
    """Distinct trade rows stored two or more times, with their ``copies``.

    Grouping treats NULL as equal to NULL, so rows identical in every column
    form one group; each group is partially counted before the shuffle.
    """
    cols = [_c(c) for c in trades.columns]
    return trades.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def trade_quality_report(trades: DataFrame, time_column: str = "timestamp") -> DataFrame:
    """Number of raw trade rows failing each data-quality check."""
    ts, week, price, fee = _c(time_column), _c("week_start"), _c("price_eth"), _c("fee_eth")
    utc_week = utc_week_start(trades, time_column)

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0))

    row_checks = trades.agg(
        count_if(ts.isNull()).alias("null_timestamp"),
        count_if(week.isNull()).alias("null_week_start"),
        count_if(week.isNotNull() & (F.dayofweek(week) != 2)).alias("week_start_not_monday"),
        count_if(ts.isNotNull() & week.isNotNull() & (week != utc_week)).alias("week_start_mismatch"),
        count_if(_c("collection").isNull()).alias("null_collection"),
        count_if(price.isNull()).alias("null_price"),
        count_if(price == 0).alias("zero_price"),
        count_if(price < 0).alias("negative_price"),
        count_if(fee.isNull()).alias("null_fee"),
        count_if(price.isNotNull() & fee.isNotNull() & (fee > price)).alias("fee_above_price"),
    )
    distinct_rows = trades.groupBy(*[_c(c) for c in trades.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    per_event = distinct_rows.groupBy("tx_hash", "log_index").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"), F.sum(F.col("_copies") - 1).alias("_repeats")
    )
    group_checks = per_event.agg(
        F.sum("_repeats").alias("repeated_row"),
        F.sum(F.when(F.col("_variants") > 1, F.col("_rows")).otherwise(0)).alias("conflicting_event"),
    )
    names = [
        "null_timestamp", "null_week_start", "week_start_not_monday", "week_start_mismatch", "null_collection",
        "null_price", "zero_price", "negative_price", "null_fee", "fee_above_price", "repeated_row", "conflicting_event",
    ]
    return _counts_as_rows(row_checks, names[:10], "check", "n_rows").unionByName(
        _counts_as_rows(group_checks, names[10:], "check", "n_rows")
    )


# --- Metadata ---------------------------------------------------------------


def metadata_quality_report(metadata: DataFrame, trades: DataFrame) -> DataFrame:
    """Metadata problems and coverage gaps between metadata and trades.

    Collections are matched with letter case ignored.
    """
    key = F.lower(_c("collection"))

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0))

    row_checks = metadata.agg(
        count_if(_c("collection").rlike("[A-Z]")).alias("mixed_case"),
        count_if(_c("category").isNull()).alias("null_category"),
        count_if(_c("is_erc721") & _c("is_erc1155")).alias("both_standards"),
        count_if(_c("royalty_rate") > 1).alias("royalty_above_one"),
    )
    meta_keys = metadata.groupBy(key.alias("_mkey")).agg(F.count(F.lit(1)).alias("_mrows"))
    dup = meta_keys.agg(count_if(F.col("_mrows") > 1).alias("duplicate_collection"))
    trade_values = trades.where(_c("collection").isNotNull()).select(_c("collection").alias("_tval")).distinct()
    trade_values = trade_values.withColumn("_tkey", F.lower("_tval"))
    traded_without = trade_values.join(meta_keys, F.col("_tkey") == F.col("_mkey"), "left_anti").agg(
        F.count(F.lit(1)).alias("traded_without_metadata")
    )
    trade_keys = trade_values.select("_tkey").distinct()
    without_trades = meta_keys.join(trade_keys, F.col("_mkey") == F.col("_tkey"), "left_anti").agg(
        F.count(F.lit(1)).alias("metadata_without_trades")
    )
    names = [
        "duplicate_collection", "mixed_case", "null_category", "both_standards", "royalty_above_one",
        "traded_without_metadata", "metadata_without_trades",
    ]
    parts = [
        _counts_as_rows(dup, names[:1], "check", "n"),
        _counts_as_rows(row_checks, names[1:5], "check", "n"),
        _counts_as_rows(traded_without, names[5:6], "check", "n"),
        _counts_as_rows(without_trades, names[6:], "check", "n"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _metadata_by_key(metadata: DataFrame) -> DataFrame:
    return metadata.select(F.lower(_c("collection")).alias("__meta_key"), *[_c(c) for c in metadata.columns if c != "collection"])


def attach_collection_metadata(
    final: DataFrame,
    metadata: DataFrame,
    columns: tuple[str, ...] = ("category", "confidence", "is_erc721", "is_erc1155", "royalty_rate"),
    broadcast_max_rows: int = 2_000_000,
) -> DataFrame:
    """Final trades with the metadata of their collection, case ignored.

    A left join on the lower-cased contract: trades without metadata keep
    NULL metadata columns, and a collection described twice gives its trades
    twice.  The metadata table is broadcast only when its count is small;
    otherwise the collections with the most trades are joined apart.
    """
    meta = _metadata_by_key(metadata).select("__meta_key", *[_c(c) for c in columns])
    per_key = final.groupBy(F.lower(final["collection"]).alias("__meta_key")).agg(F.count(F.lit(1)).alias("_rows"))
    joined = join_per_key(
        final, meta, F.lower(final["collection"]), "__meta_key", "left", broadcast_max_rows, per_key, "_rows", "__meta_key"
    )
    return joined.select(*[final[f"`{c}`"] for c in final.columns], *[F.col(f"`{c}`") for c in columns])


def metadata_coverage(final: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per final collection: its trades, metadata rows and distinct categories."""
    per_collection = final.groupBy("collection").agg(F.count(F.lit(1)).alias("n_final_trades"))
    meta = metadata.groupBy(F.lower(_c("collection")).alias("__meta_key")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("category").alias("_cats")
    )
    joined = per_collection.join(meta, F.lower(per_collection["collection"]) == meta["__meta_key"], "left")
    return joined.select(
        "collection",
        "n_final_trades",
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("n_meta_rows"),
        F.coalesce("_cats", F.lit(0)).cast("bigint").alias("n_categories"),
    )


# --- Build stages -----------------------------------------------------------


def outlier_removal_report(
    priced: DataFrame,
    cutoffs: DataFrame,
    max_price_usd: float = DEFAULT_MAX_PRICE_USD,
    broadcast_max_rows: int = 2_000_000,
) -> DataFrame:
    """Every trade the trimming removes, with its cutoff and the reason."""
    named = cutoffs.where(F.col("collection").isNotNull())
    cut = named.select(F.col("collection").alias("__cut_key"), F.col("local_p999").alias("__cut"))
    counts = named.select(F.col("collection").alias("__cut_key"), "n_priced")
    joined = join_per_key(
        priced, cut, priced["collection"], "__cut_key", "left", broadcast_max_rows, counts, "n_priced", "__cut_key"
    )
    p = F.col("price_usd")
    cutoff = F.col("__cut")
    over_cap = p > F.lit(float(max_price_usd))
    over_cut = cutoff.isNotNull() & (p > cutoff)
    reason = (
        F.when(p.isNull() | F.isnan(p), "no_price")
        .when(over_cap & over_cut, "over_both")
        .when(over_cap, "over_cap")
        .when(over_cut, "over_cutoff")
    )
    tagged = joined.select("tx_hash", "log_index", priced["collection"], "price_usd", cutoff.alias("local_p999"), reason.alias("reason"))
    return tagged.where(F.col("reason").isNotNull())


def collection_stage_counts(
    priced: DataFrame,
    trimmed: DataFrame,
    final: DataFrame,
    cutoffs: DataFrame,
) -> DataFrame:
    """Rows of each collection in the priced, trimmed and final stages, with
    its cutoff and its active weeks after trimming.

    The three stages are stacked with a stage tag and aggregated once, so the
    per-collection counts come from one partially combined aggregation.
    """
    def tag(df: DataFrame, stage: int) -> DataFrame:
        return df.select("collection", "week_start", F.lit(stage).alias("_stage"))

    stacked = tag(priced, 0).unionByName(tag(trimmed, 1)).unionByName(tag(final, 2))
    counts = stacked.groupBy("collection").agg(
        F.sum(F.when(F.col("_stage") == 0, 1).otherwise(0)).cast("bigint").alias("n_priced"),
        F.sum(F.when(F.col("_stage") == 1, 1).otherwise(0)).cast("bigint").alias("n_trimmed"),
        F.sum(F.when(F.col("_stage") == 2, 1).otherwise(0)).cast("bigint").alias("n_final"),
        F.count_distinct(F.when(F.col("_stage") == 1, F.col("week_start"))).alias("active_weeks"),
    )
    cut = cutoffs.select(F.col("collection").alias("__cut_key"), F.col("local_p999"))
    joined = counts.join(cut, counts["collection"].eqNullSafe(cut["__cut_key"]), "left")
    return joined.select("collection", "n_priced", "n_trimmed", "n_final", "local_p999", "active_weeks")


def weekly_collection_activity(final: DataFrame) -> DataFrame:
    """Weekly panel per collection: trades, USD volume and USD fees."""
    return final.groupBy("collection", "week_start").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("price_usd").alias("volume_usd"),
        F.sum("fee_usd").alias("fees_usd"),
    )


def weekly_market_activity(final: DataFrame) -> DataFrame:
    """Per marketplace and week: trades, USD volume and distinct collections.

    Market names are grouped as stored, without trimming or case folding.
    """
    return final.groupBy("market", "week_start").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("price_usd").alias("volume_usd"),
        F.count_distinct("collection").alias("n_collections"),
    )


def collection_lifespan(final: DataFrame) -> DataFrame:
    """Per final collection: first and last stored week, active weeks, the
    span in weeks from first to last, the share of that span it traded in,
    and its trades and USD volume.

    Shows how the activity rule shapes the panel: a collection with eight
    active weeks may span eight weeks or eight years.
    """
    per = final.groupBy("collection").agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count_distinct("week_start").alias("active_weeks"),
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("price_usd").alias("volume_usd"),
    )
    span = (F.floor(F.datediff("last_week", "first_week") / 7) + 1).cast("bigint")
    return per.select(
        "collection",
        "first_week",
        "last_week",
        "active_weeks",
        span.alias("span_weeks"),
        (F.col("active_weeks") / span).alias("active_share"),
        "n_trades",
        "volume_usd",
    )


def weekly_market_share(final: DataFrame) -> DataFrame:
    """Each marketplace's share of the USD volume of every week.

    The trades are first reduced to one row per (week, market); the share is
    a window over those few rows per week.  A week whose total volume is zero
    or missing has NULL shares.
    """
    per = final.groupBy("week_start", "market").agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum("price_usd").alias("volume_usd")
    )
    total = F.sum("volume_usd").over(Window.partitionBy("week_start"))
    return per.select(
        "week_start",
        "market",
        "n_trades",
        "volume_usd",
        F.when(total != 0, F.col("volume_usd") / total).alias("volume_share"),
    )
