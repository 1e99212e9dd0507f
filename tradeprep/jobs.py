"""Runnable jobs: each takes a Spark session and the folder of raw inputs.

A job reads ``nft_trades.parquet``, ``nft_collection_meta.parquet`` and
``eth_usd_daily_raw.parquet`` from the folder, runs one stage or report of
the build with default parameters and returns its result as a DataFrame.
"""

from __future__ import annotations

import hashlib
import itertools
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.__main__ import main as run_command
from tradeprep.config import BuildConfig
from tradeprep.operators import audit, profile, reports
from tradeprep.operators.sweep import filter_threshold_sweep as filter_sweep
from tradeprep.plans import build
from tradeprep.plans.build import BuildSources
from tradeprep.sources.files import PARTS, file_inventory, preview_head
from tradeprep.sources.inputs import METADATA, QUOTES, TRADES, input_path, read_inputs, read_metadata
from tradeprep.sources.tables import CODEC, path_exists, qualified_path, read_stamp, read_table, replace_table, table_location
from tradeprep.streaming import deliveries
from tradeprep.streaming import trades as streams
from tradeprep.operators.cutoffs import approx_cutoffs, exact_cutoffs, price_cutoffs
from tradeprep.operators.filters import collection_active_weeks as _active_weeks
from tradeprep.operators.filters import keep_active_collections as _keep_active
from tradeprep.operators.filters import trim_price_outliers as _trim
from tradeprep.operators.rates import convert_to_usd as _convert
from tradeprep.operators.rates import normalize_rates as _normalize
from tradeprep.operators.ranks import quantile_boundaries
from tradeprep.operators.price_index import market_price_index as weekly_price_index
from tradeprep.operators.redelivery import merge_redelivered_trades as merge_redelivered
from tradeprep.operators.resales import token_resales as pair_resales
from tradeprep.sources.inputs import read_quotes, read_trades

DEFAULT = BuildConfig()


def _rates(spark: SparkSession, folder: str, config: BuildConfig = DEFAULT) -> DataFrame:
    return _normalize(read_quotes(spark, folder), config.start, config.end)


def _priced(spark: SparkSession, folder: str, config: BuildConfig = DEFAULT) -> DataFrame:
    return _convert(read_trades(spark, folder), _rates(spark, folder, config), broadcast_max_rows=config.broadcast_max_rows)


def _trimmed(spark: SparkSession, folder: str, config: BuildConfig = DEFAULT) -> DataFrame:
    priced = _priced(spark, folder, config)
    cut = price_cutoffs(priced, config)
    return _trim(priced, cut, config.max_price_usd, broadcast_max_rows=config.broadcast_max_rows)


def _final(spark: SparkSession, folder: str, config: BuildConfig = DEFAULT) -> DataFrame:
    trimmed = _trimmed(spark, folder, config)
    return _keep_active(trimmed, config.min_active_weeks, broadcast_max_rows=config.broadcast_max_rows)


def _replaced(df: DataFrame, table: str, database: str = "tradeprep_stages") -> DataFrame:
    """Replace ``table`` in ``database`` and read it back."""
    replace_table(df, database, table)
    return read_table(df.sparkSession, database, table)


def normalize_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ETH/USD rates inside the default analysis window, in time order."""
    return _replaced(_rates(spark, folder), build.RATES)


def convert_to_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade with the rate of its UTC day and its USD price and fee."""
    return _replaced(_priced(spark, folder), build.TRADING_USD)


def collection_price_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 999/1000 nearest-rank USD price cutoff of every collection."""
    return exact_cutoffs(_priced(spark, folder), DEFAULT.quantile_resolution, DEFAULT.quantile_offset)


def collection_price_cutoffs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """999/1000 USD price cutoff of every collection, within a rank error of a millionth."""
    return approx_cutoffs(_priced(spark, folder), DEFAULT.quantile_resolution, DEFAULT.quantile_offset)


def collection_price_quantile_grid(spark: SparkSession, folder: str) -> DataFrame:
    """All 1001 USD price quantile boundaries of every collection, by exact rank."""
    return quantile_boundaries(_priced(spark, folder), DEFAULT.quantile_resolution)


def trim_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Priced trades at or below their collection cutoff and the global cap."""
    return _replaced(_trimmed(spark, folder), build.PREFILTER)


def trim_price_outliers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As ``trim_price_outliers``, with approximate cutoffs, in database ``tradeprep_stages_approx``."""
    return _replaced(_trimmed(spark, folder, DEFAULT.with_(cutoff_method="approx")), build.PREFILTER, "tradeprep_stages_approx")


def collection_active_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trading weeks per collection after trimming, with the activity flag."""
    return _active_weeks(_trimmed(spark, folder), DEFAULT.min_active_weeks)


def keep_active_collections(spark: SparkSession, folder: str) -> DataFrame:
    """The final analysis-ready trades: trimmed trades of active collections."""
    return _replaced(_final(spark, folder), build.FILTERED)


# --- reports on the raw inputs ------------------------------------------------


def preview_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The five quote rows with the smallest epoch, ties by quote, NULL first."""
    quotes = read_quotes(spark, folder)
    return preview_head(quotes, 5, order_by=[F.col("unix_time").asc(), F.col("usd_value").asc_nulls_first(), F.col("date_utc").asc_nulls_first()])


def quote_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days of the analysis window without any quote row."""
    return reports.quote_day_gaps(read_quotes(spark, folder), DEFAULT.start, DEFAULT.end)


def duplicate_quote_days(spark: SparkSession, folder: str) -> DataFrame:
    """Quote days quoted twice or more, with the trade rows they duplicate."""
    return reports.duplicate_quote_days(read_quotes(spark, folder), read_trades(spark, folder), DEFAULT.start, DEFAULT.end)


def quote_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw quote rows breaking the quote file's rules, one row per problem."""
    return reports.quote_quality_report(read_quotes(spark, folder))


def trade_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of raw trade rows failing each data-quality check."""
    return reports.trade_quality_report(read_trades(spark, folder))


def week_start_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Trades whose stored week start is not the Monday of their UTC day."""
    return reports.week_start_mismatch(read_trades(spark, folder))


def repeated_trade_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trade rows stored more than once, with their number of copies."""
    return reports.repeated_trade_rows(read_trades(spark, folder))


def metadata_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata problems and coverage gaps against the traded collections."""
    return reports.metadata_quality_report(read_metadata(spark, folder), read_trades(spark, folder))


def check_input_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Required input columns, their accepted types and what was found."""
    inputs = read_inputs(spark, folder)
    return audit.check_input_schemas(
        spark, {"nft_trading_base": inputs.trades, "nft_metadata_base": inputs.metadata, "usd_eth_raw": inputs.quotes}
    )


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of the four base tables, in stored order."""
    inputs = read_inputs(spark, folder)
    return audit.schema_report(
        spark,
        {
            "nft_trading_base": inputs.trades,
            "nft_metadata_base": inputs.metadata,
            "usd_eth_raw": inputs.quotes,
            "usd_eth_base": _normalize(inputs.quotes, DEFAULT.start, DEFAULT.end),
        },
    )


# --- reports on the build stages --------------------------------------------


def trades_without_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Trades the USD conversion leaves without a rate, per UTC day and cause."""
    return reports.trades_without_rate(_priced(spark, folder), read_quotes(spark, folder), DEFAULT.start, DEFAULT.end)


def outlier_removal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade removed by trimming, with its cutoff and the reason."""
    priced = _priced(spark, folder)
    return reports.outlier_removal_report(priced, price_cutoffs(priced, DEFAULT), DEFAULT.max_price_usd)


def _stages(spark: SparkSession, folder: str):
    priced = _priced(spark, folder)
    cut = price_cutoffs(priced, DEFAULT)
    trimmed = _trim(priced, cut, DEFAULT.max_price_usd)
    final = _keep_active(trimmed, DEFAULT.min_active_weeks)
    return priced, cut, trimmed, final


def collection_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each collection surviving each stage, with cutoff and active weeks."""
    priced, cut, trimmed, final = _stages(spark, folder)
    return reports.collection_stage_counts(priced, trimmed, final, cut)


def weekly_collection_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly panel of the final trades per collection."""
    return reports.weekly_collection_activity(_final(spark, folder))


def weekly_market_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly activity of the final trades per marketplace."""
    return reports.weekly_market_activity(_final(spark, folder))


def attach_collection_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Final trades with their collection metadata, matched ignoring case."""
    return reports.attach_collection_metadata(_final(spark, folder), read_metadata(spark, folder))


def metadata_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata rows and categories describing each final collection."""
    return reports.metadata_coverage(_final(spark, folder), read_metadata(spark, folder))


def collection_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    """First and last week, active share of the span, trades and volume per final collection."""
    return reports.collection_lifespan(_final(spark, folder))


def weekly_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each marketplace's share of weekly USD volume in the final trades."""
    return reports.weekly_market_share(_final(spark, folder))


def market_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly USD price index of the final trades that compares each collection only with itself."""
    return weekly_price_index(_final(spark, folder))


def token_resales(spark: SparkSession, folder: str) -> DataFrame:
    """Every resale of an ERC721 token with the purchase before it, in ETH and USD."""
    return pair_resales(merge_redelivered(read_trades(spark, folder)), _rates(spark, folder))


def filter_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed and final counts over a grid of quantile, cap and activity thresholds."""
    return filter_sweep(_priced(spark, folder))


# --- the stored build -------------------------------------------------------


def folder_sources(folder: str) -> BuildSources:
    """Build inputs found in one folder; the quotes are a Parquet copy of the CSV export."""
    return BuildSources(
        trades=input_path(folder, TRADES), metadata=input_path(folder, METADATA), quotes=input_path(folder, QUOTES), quotes_format="parquet"
    )


def prepare_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seven tables in database ``tradeprep_build``; prints their row counts and returns the final trades."""
    build.prepare_trades(spark, folder_sources(folder), "tradeprep_build", DEFAULT).show(truncate=False)
    return read_table(spark, "tradeprep_build", build.FILTERED)


def prepare_trades_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The whole build with approximate cutoffs, in database ``tradeprep_build_approx``."""
    build.prepare_trades(spark, folder_sources(folder), "tradeprep_build_approx", DEFAULT.with_(cutoff_method="approx")).show(truncate=False)
    return read_table(spark, "tradeprep_build_approx", build.FILTERED)


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the seven tables of a default build (database ``tradeprep_audit``)."""
    return build.prepare_trades(spark, folder_sources(folder), "tradeprep_audit", DEFAULT)


def prepare_trades_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw inputs as base tables, then run the four stages one at a
    time on the stored tables of database ``tradeprep_tables``."""
    names = build.TableNames(trading_base="nft_trades", metadata_base="nft_collection_meta", quotes_raw="eth_usd_daily_raw")
    sources = folder_sources(folder)
    build.load_trade_parts(spark, sources.trades, "tradeprep_tables", names.trading_base)
    build.load_collection_metadata(spark, sources.metadata, "tradeprep_tables", names.metadata_base)
    build.load_quotes(spark, sources.quotes, "tradeprep_tables", names.quotes_raw, fmt="parquet")
    return build.run_stages_on_tables(spark, "tradeprep_tables", DEFAULT, names)


def load_trade_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the trade parts into ``tradeprep_loads.nft_trading_base``."""
    build.load_trade_parts(spark, input_path(folder, TRADES), "tradeprep_loads")
    return read_table(spark, "tradeprep_loads", build.TRADING_BASE)


def load_collection_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Load the metadata file into ``tradeprep_loads.nft_metadata_base``."""
    build.load_collection_metadata(spark, input_path(folder, METADATA), "tradeprep_loads")
    return read_table(spark, "tradeprep_loads", build.METADATA_BASE)


def write_partitioned_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Store the final trades partitioned by week and clustered by collection."""
    return build.write_partitioned_trades(_final(spark, folder), "tradeprep_store", "nft_trading_usd_filtered_by_week")


def build_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact profile of every column of the seven tables of a default build (database ``tradeprep_profile``)."""
    build.prepare_trades(spark, folder_sources(folder), "tradeprep_profile", DEFAULT)
    return profile.build_column_profile({name: read_table(spark, "tradeprep_profile", name) for name in build.BUILD_ORDER})


def run_single_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Trim the stored trades of a default build (database ``tradeprep_single``) anew with
    the 990/1000 quantile and a cap of 1,000,000 USD, by one command that runs this stage
    alone; returns the row count of every table and whether it was replaced."""
    database, stage = "tradeprep_single", build.PREFILTER
    build.prepare_trades(spark, folder_sources(folder), database, DEFAULT, resume=True)
    before = {name: read_stamp(spark, database, name) for name in build.BUILD_ORDER}
    run_command(["stage", stage, "--database", database, "--quantile-offset", "990", "--max-price-usd", "1000000"])
    replaced = [name for name in build.BUILD_ORDER if read_stamp(spark, database, name) != before[name]]
    return build.build_row_counts(spark, database).withColumn("replaced", F.col("table_name").isin(replaced))


def merge_redelivered_trades(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sale from trades delivered more than once.  The merged trades are stored
    as Parquet parts, and the build of database ``tradeprep_merged`` reads them by wildcard."""
    merged = merge_redelivered(read_trades(spark, folder))
    replace_table(merged, "tradeprep_merged", "merged_sales")
    parts = table_location(spark, "tradeprep_merged", "merged_parts")
    stored = read_table(spark, "tradeprep_merged", "merged_sales")
    stored.drop("copies", "versions").write.mode("overwrite").option("compression", CODEC).parquet(parts)
    sources = replace(folder_sources(folder), trades=f"{parts}/part-*.parquet")
    build.prepare_trades(spark, sources, "tradeprep_merged", DEFAULT).show(truncate=False)
    return stored


# --- streams ----------------------------------------------------------------


# Version of the streaming checkpoint and state layout; a change that makes
# old state unreadable moves to a new value, and with it to fresh folders.
STREAM_STATE_VERSION = "3"

# Trade parts read by one micro-batch.
STREAM_FILES = 200


def stream_state_root(spark: SparkSession, name: str, folder: str) -> str:
    """Shared folder for the checkpoint, state and sink of one stream.

    It lies under the cluster's checkpoint folder (``spark.checkpoint.dir``),
    else under the streaming checkpoint location or the warehouse, and is
    named after the job, its input folder, the input schema and the state
    layout version.  Each folder lists the input files it was run on.  While all
    of them are unchanged a rerun resumes there and reads only new files; when
    one was replaced or removed, the stream starts afresh in the next folder.
    """
    base = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    schema = read_trades(spark, folder).schema.simpleString()
    key = "|".join((folder.rstrip("/"), schema, STREAM_STATE_VERSION))
    tag = hashlib.sha256(key.encode()).hexdigest()[:16]
    files = file_inventory(spark, input_path(folder, TRADES), PARTS)
    for run in itertools.count():
        root = f"{base.rstrip('/')}/tradeprep_streams/{name}_{tag}_{run}"
        lists = f"{root}/input_files"
        fresh = files
        if path_exists(spark, lists):
            known = spark.read.parquet(lists)
            if known.exceptAll(files).limit(1).count():
                continue
            fresh = files.exceptAll(known)
        fresh.write.mode("append").parquet(lists)
        return root


def _trade_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The trade file, or every Parquet part under the trade folder, as a stream."""
    schema, path = read_trades(spark, folder).schema, input_path(folder, TRADES)
    if [r["path"] for r in file_inventory(spark, path, PARTS).limit(2).collect()] == [qualified_path(spark, path)]:
        return streams.read_trade_stream(spark, folder, schema, file_glob=path.rsplit("/", 1)[-1])
    return streams.read_trade_stream(spark, path, schema, max_files_per_trigger=STREAM_FILES)


def stream_convert_to_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Price the trade parts as a stream and append them to a Parquet sink."""
    root = stream_state_root(spark, "convert_to_usd", folder)
    return streams.stream_convert_to_usd(_trade_stream(spark, folder), _rates(spark, folder), f"{root}/sink", f"{root}/checkpoint")


def stream_collection_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Running trade counts, active weeks and latest trade per collection."""
    root = stream_state_root(spark, "collection_activity", folder)
    return streams.stream_collection_activity(_trade_stream(spark, folder), f"{root}/sink", f"{root}/checkpoint")


def _take_deliveries(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """Settle the deliveries that are new in ``folder``; returns their state folder and the priced stream."""
    root = stream_state_root(spark, "deliveries", folder)
    priced = _convert(_trade_stream(spark, folder), _rates(spark, folder))
    deliveries.take_deliveries(priced, root, DEFAULT)
    return root, priced


def stream_trim_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Trim every monthly delivery of the trade stream by the cutoffs of all prices up to it."""
    root, priced = _take_deliveries(spark, folder)
    return deliveries.read_trimmed(spark, root, priced.schema)


def collection_cutoff_history(spark: SparkSession, folder: str) -> DataFrame:
    """The cutoff that the streaming trim applied to each collection's monthly deliveries."""
    return deliveries.read_cutoff_history(spark, _take_deliveries(spark, folder)[0])


def stream_prepare_trades(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed, trimmed trades of every collection, from when it is active enough."""
    root, priced = _take_deliveries(spark, folder)
    return deliveries.read_released(spark, root, priced.schema)
