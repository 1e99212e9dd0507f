"""The seven-table build, stage by stage, with restart after a stop.

Build order::

    nft_trading_base     <- trade Parquet parts
    nft_metadata_base    <- metadata Parquet file
    usd_eth_raw          <- quote CSV (or Parquet export of it)
    usd_eth_base         <- normalize_rates(usd_eth_raw)
    nft_trading_usd      <- convert_to_usd(nft_trading_base, usd_eth_base)
    nft_trading_usd_prefilter <- trim_price_outliers(nft_trading_usd)
    nft_trading_usd_filtered  <- keep_active_collections(nft_trading_usd_prefilter)

Each stage reads the stored tables of the stages before it and replaces only
its own table, so a stage never overwrites a table it reads and the trades
are not recomputed from the files by every later stage.

Restart: after a table's write commits, the build stamps it with a
fingerprint of its parameters, of its input files (path, size and modification
time) and of the stamps of the tables it was built from, followed by a number
unique to the write.  Replacing a table clears its stamp first, so a table whose
write was interrupted has none.  A resumed build walks the stages in order and
rebuilds every stage whose stamp is missing or no longer fits, and a rewritten
table changes what the stamps after it must be.  So new or replaced input files
reach every table, also when an earlier rebuild stopped half way.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import BuildConfig, check_identifier
from tradeprep.operators.audit import REQUIRED_COLUMNS, require_input_schemas, row_count_audit
from tradeprep.operators.cutoffs import price_cutoffs
from tradeprep.operators.filters import keep_active_collections, trim_price_outliers
from tradeprep.operators.key_filter import split_by_key
from tradeprep.operators.rates import convert_to_usd, normalize_rates
from tradeprep.sources.files import PARTS, file_inventory, inventory_digest, quote_columns, read_parquet_file, read_parquet_tree, read_quote_csv
from tradeprep.sources.tables import read_stamp, read_table, replace_table, table_exists

TRADING_BASE = "nft_trading_base"
METADATA_BASE = "nft_metadata_base"
QUOTES_RAW = "usd_eth_raw"
RATES = "usd_eth_base"
TRADING_USD = "nft_trading_usd"
PREFILTER = "nft_trading_usd_prefilter"
FILTERED = "nft_trading_usd_filtered"

BUILD_ORDER = (TRADING_BASE, METADATA_BASE, QUOTES_RAW, RATES, TRADING_USD, PREFILTER, FILTERED)


@dataclass(frozen=True)
class BuildSources:
    """Where the three raw inputs lie.  ``trades`` is one Parquet part, a folder of
    parts at any depth, or a wildcard for either.  ``quotes_format`` is ``csv`` for the
    quote export as downloaded, or ``parquet`` for a Parquet copy of it."""

    trades: str
    metadata: str
    quotes: str
    quotes_format: str = "csv"

    def __post_init__(self) -> None:
        if self.quotes_format not in ("csv", "parquet"):
            raise ValueError("quotes_format must be csv or parquet")


@dataclass(frozen=True)
class TableNames:
    """Names of the seven tables; all are checked plain identifiers."""

    trading_base: str = TRADING_BASE
    metadata_base: str = METADATA_BASE
    quotes_raw: str = QUOTES_RAW
    rates: str = RATES
    trading_usd: str = TRADING_USD
    prefilter: str = PREFILTER
    filtered: str = FILTERED

    def __post_init__(self) -> None:
        for name in self.in_order():
            check_identifier(name)

    def in_order(self) -> tuple[str, ...]:
        return (self.trading_base, self.metadata_base, self.quotes_raw, self.rates, self.trading_usd, self.prefilter, self.filtered)


def _digest(*parts: str) -> str:
    return hashlib.sha256("\x1f".join(parts).encode()).hexdigest()[:32]


# --- single stages on stored tables -----------------------------------------


def stage_rates(spark: SparkSession, database: str, config: BuildConfig, source: str, target: str, stamp: str | None = None) -> None:
    """``usd_eth_base`` from ``usd_eth_raw``, written in time order."""
    raw = read_table(spark, database, source)
    replace_table(normalize_rates(raw, config.start, config.end, *quote_columns(raw)), database, target, stamp=stamp)


def stage_convert(
    spark: SparkSession, database: str, config: BuildConfig, trades: str, rates: str, target: str, stamp: str | None = None
) -> None:
    """``nft_trading_usd`` from the base trades and the rate table."""
    out = convert_to_usd(read_table(spark, database, trades), read_table(spark, database, rates), broadcast_max_rows=config.broadcast_max_rows)
    replace_table(out, database, target, stamp=stamp)


def stage_trim(spark: SparkSession, database: str, config: BuildConfig, source: str, target: str, stamp: str | None = None) -> None:
    """``nft_trading_usd_prefilter``: cutoffs from the stored priced trades,
    computed before the cap applies, then the trimming join."""
    priced = read_table(spark, database, source)
    cut = price_cutoffs(priced, config)
    out = trim_price_outliers(priced, cut, config.max_price_usd, broadcast_max_rows=config.broadcast_max_rows)
    replace_table(out, database, target, stamp=stamp)


def stage_keep_active(spark: SparkSession, database: str, config: BuildConfig, source: str, target: str, stamp: str | None = None) -> None:
    """``nft_trading_usd_filtered``: trades of collections active in enough weeks."""
    trimmed = read_table(spark, database, source)
    out = keep_active_collections(trimmed, config.min_active_weeks, broadcast_max_rows=config.broadcast_max_rows)
    replace_table(out, database, target, stamp=stamp)


# --- loads ------------------------------------------------------------------


def load_trade_parts(spark: SparkSession, path: str, database: str, target: str = TRADING_BASE, stamp: str | None = None) -> None:
    """Replace the base trade table with every Parquet part under ``path``."""
    replace_table(read_parquet_tree(spark, path), database, target, stamp=stamp)


def load_collection_metadata(spark: SparkSession, path: str, database: str, target: str = METADATA_BASE, stamp: str | None = None) -> None:
    """Replace the base metadata table with the metadata Parquet file."""
    replace_table(read_parquet_file(spark, path), database, target, stamp=stamp)


def load_quotes(
    spark: SparkSession, path: str, database: str, target: str = QUOTES_RAW, fmt: str = "csv", stamp: str | None = None
) -> None:
    """Replace the raw quote table with the quote export (CSV with a header
    row and inferred types, or a Parquet copy)."""
    df = read_quote_csv(spark, path) if fmt == "csv" else spark.read.parquet(path)
    replace_table(df, database, target, stamp=stamp)


# --- the whole build --------------------------------------------------------


def _recipes(spark: SparkSession, sources: BuildSources, config: BuildConfig, names: TableNames) -> dict[str, str]:
    """What each table is made from besides other tables: files and parameters."""
    files = lambda path, names="*": inventory_digest(file_inventory(spark, path, names))
    recipes = (
        _digest("trades", sources.trades, files(sources.trades, PARTS)),
        _digest("metadata", sources.metadata, files(sources.metadata)),
        _digest("quotes", sources.quotes, sources.quotes_format, files(sources.quotes)),
        _digest("rates", config.start.isoformat(), config.end.isoformat()),
        "usd",
        _digest("prefilter", config.fingerprint()),
        _digest("filtered", str(int(config.min_active_weeks))),
    )
    return dict(zip(names.in_order(), recipes))


def _due_stamp(spark: SparkSession, database: str, name: str, recipes: dict[str, str], names: TableNames) -> str:
    """How the stamp of an up-to-date table begins, given the tables before it."""
    return _digest(recipes[name], *(read_stamp(spark, database, up) or "" for up in _upstream(names)[name]))


def _upstream(names: TableNames) -> dict[str, tuple[str, ...]]:
    return {
        names.trading_base: (),
        names.metadata_base: (),
        names.quotes_raw: (),
        names.rates: (names.quotes_raw,),
        names.trading_usd: (names.trading_base, names.rates),
        names.prefilter: (names.trading_usd,),
        names.filtered: (names.prefilter,),
    }


def incomplete_stages(spark: SparkSession, database: str, sources: BuildSources, config: BuildConfig, names: TableNames) -> list[str]:
    """Tables that are missing, unstamped (interrupted) or stale, in build
    order, together with every table built from one of them."""
    recipes, upstream = _recipes(spark, sources, config, names), _upstream(names)
    out: list[str] = []
    for name in names.in_order():
        current = read_stamp(spark, database, name) or ""
        if any(u in out for u in upstream[name]) or current.split("-")[0] != _due_stamp(spark, database, name, recipes, names):
            out.append(name)
    return out


def prepare_trades(
    spark: SparkSession,
    sources: BuildSources,
    database: str,
    config: BuildConfig = BuildConfig(),
    names: TableNames = TableNames(),
    resume: bool = False,
) -> DataFrame:
    """Build the seven tables in order and return their row counts.

    With ``resume=True`` only the stages left incomplete or stale by an
    earlier run are rebuilt; without it every table is replaced.  The inputs
    are checked for the columns and types the build needs before anything
    derived is written.
    """
    check_identifier(database)
    recipes = _recipes(spark, sources, config, names)

    def stamp(name: str) -> str:
        return f"{_due_stamp(spark, database, name, recipes, names)}-{uuid.uuid4().hex}"

    todo = set(incomplete_stages(spark, database, sources, config, names)) if resume else set(names.in_order())

    if names.trading_base in todo:
        load_trade_parts(spark, sources.trades, database, names.trading_base, stamp(names.trading_base))
    if names.metadata_base in todo:
        load_collection_metadata(spark, sources.metadata, database, names.metadata_base, stamp(names.metadata_base))
    if names.quotes_raw in todo:
        load_quotes(spark, sources.quotes, database, names.quotes_raw, sources.quotes_format, stamp(names.quotes_raw))

    require_input_schemas(
        {
            TRADING_BASE: read_table(spark, database, names.trading_base),
            QUOTES_RAW: read_table(spark, database, names.quotes_raw),
        }
    )

    if names.rates in todo:
        stage_rates(spark, database, config, names.quotes_raw, names.rates, stamp(names.rates))
    if names.trading_usd in todo:
        stage_convert(spark, database, config, names.trading_base, names.rates, names.trading_usd, stamp(names.trading_usd))
    if names.prefilter in todo:
        stage_trim(spark, database, config, names.trading_usd, names.prefilter, stamp(names.prefilter))
    if names.filtered in todo:
        stage_keep_active(spark, database, config, names.prefilter, names.filtered, stamp(names.filtered))
    return build_row_counts(spark, database, names)


def build_row_counts(spark: SparkSession, database: str, names: TableNames = TableNames()) -> DataFrame:
    """Row count of each of the seven tables, labelled with the standard
    table names in build order."""
    return row_count_audit({label: read_table(spark, database, name) for label, name in zip(BUILD_ORDER, names.in_order())})


def stored_row_counts(spark: SparkSession, database: str, names: TableNames = TableNames()) -> DataFrame:
    """``build_row_counts`` of those of the seven tables that are stored."""
    stored = [(label, name) for label, name in zip(BUILD_ORDER, names.in_order()) if table_exists(spark, database, name)]
    return row_count_audit({label: read_table(spark, database, name) for label, name in stored})


def run_stages_on_tables(
    spark: SparkSession,
    database: str,
    config: BuildConfig = BuildConfig(),
    names: TableNames = TableNames(),
) -> DataFrame:
    """Run the four derived stages one at a time on base tables already stored
    under ``names``, each reading the stored output of the one before.
    Returns the final table."""
    check_identifier(database)
    require_input_schemas(
        {TRADING_BASE: read_table(spark, database, names.trading_base), QUOTES_RAW: read_table(spark, database, names.quotes_raw)}
    )
    stage_rates(spark, database, config, names.quotes_raw, names.rates)
    stage_convert(spark, database, config, names.trading_base, names.rates, names.trading_usd)
    stage_trim(spark, database, config, names.trading_usd, names.prefilter)
    stage_keep_active(spark, database, config, names.prefilter, names.filtered)
    return read_table(spark, database, names.filtered)


#: The derived tables in build order, with the tables that each is made from.
STAGES = {
    RATES: ("quotes_raw",),
    TRADING_USD: ("trading_base", "rates"),
    PREFILTER: ("trading_usd",),
    FILTERED: ("prefilter",),
}


def run_stage(spark: SparkSession, database: str, table: str, config: BuildConfig = BuildConfig(), names: TableNames = TableNames()) -> None:
    """Replace one derived table from the stored tables it is made from.

    ``table`` is its standard name.  Later tables stay as they are, and a resumed build
    finds them out of date.  An unknown stage, or a missing or unfit input table,
    raises before anything is written.
    """
    if table not in STAGES:
        raise ValueError(f"unknown stage {table!r}; the stages are {', '.join(STAGES)}")
    inputs = [getattr(names, role) for role in STAGES[table]]
    missing = [name for name in inputs if not table_exists(spark, database, name)]
    if missing:
        raise ValueError(f"stage {table} needs missing tables of database {database}: {', '.join(missing)}")
    if table == RATES:
        require_input_schemas({QUOTES_RAW: read_table(spark, database, names.quotes_raw)}, [r for r in REQUIRED_COLUMNS if r[0] == QUOTES_RAW])
        stage_rates(spark, database, config, *inputs, names.rates)
    elif table == TRADING_USD:
        require_input_schemas({TRADING_BASE: read_table(spark, database, names.trading_base)}, [r for r in REQUIRED_COLUMNS if r[0] == TRADING_BASE])
        stage_convert(spark, database, config, *inputs, names.trading_usd)
    elif table == PREFILTER:
        stage_trim(spark, database, config, *inputs, names.prefilter)
    else:
        stage_keep_active(spark, database, config, *inputs, names.filtered)


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every distinct row whose number of copies differs, with ``copies_change``: the
    copies in ``new`` less those in ``old``.  NULL equals NULL.

    Hashes of the rows are compared first, so that rows in both tables stay where they are."""
    signed = lambda df, sign: df.withColumn("copies_change", F.lit(sign).cast("bigint"))
    both = signed(old, -1).unionByName(signed(new, 1))
    columns = [F.col(f"`{c}`") for c in new.columns]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])  # a hash passes over NULL
    key = F.xxhash64(nulls, *columns)
    # Different rows of equal hash must not cancel out, so a second hash takes part.
    second = F.hash(nulls, *columns).cast("bigint") * F.col("copies_change")
    sums = both.groupBy(key.alias("key")).agg(F.sum("copies_change").alias("n"), F.sum(second).alias("second"))
    both = split_by_key(both, key, sums.where("n <> 0 or second <> 0").select("key"))[1]
    return both.groupBy(*[f"`{c}`" for c in new.columns]).agg(F.sum("copies_change").alias("copies_change")).where("copies_change <> 0")


def refresh_trades(
    spark: SparkSession, sources: BuildSources, database: str, config: BuildConfig = BuildConfig(), names: TableNames = TableNames()
) -> DataFrame:
    """Bring a build up to date with new or replaced input files, and return how its
    final trades changed (``row_changes``); without new input, nothing changed.

    The final table is copied to ``<name>_before`` first, unless an earlier refresh
    was stopped while rebuilding it, and the changes are kept in ``<name>_changes``,
    whose stamp tells that they belong to the present final table.
    """
    before, changes = f"{names.filtered}_before", f"{names.filtered}_changes"
    stamp = read_stamp(spark, database, names.filtered)
    due = incomplete_stages(spark, database, sources, config, names)
    if due and stamp:
        replace_table(read_table(spark, database, names.filtered), database, before, stamp=stamp)
    prepare_trades(spark, sources, database, config, names, resume=True)
    new, stamp = read_table(spark, database, names.filtered), read_stamp(spark, database, names.filtered)
    if not due and read_stamp(spark, database, changes) == stamp:
        return read_table(spark, database, changes).limit(0)
    old = read_table(spark, database, before) if table_exists(spark, database, before) else new.limit(0)
    replace_table(row_changes(old, new), database, changes, stamp=stamp)
    return read_table(spark, database, changes)


def prepare_trades_from_frames(
    trades: DataFrame,
    metadata: DataFrame,
    quotes: DataFrame,
    database: str,
    config: BuildConfig = BuildConfig(),
    names: TableNames = TableNames(),
) -> DataFrame:
    """The build on inputs that are already DataFrames rather than files.

    The three frames are stored as the base tables, then the four derived
    stages run on the stored tables.  Returns the row counts of the seven
    tables.
    """
    spark = trades.sparkSession
    check_identifier(database)
    replace_table(trades, database, names.trading_base)
    replace_table(metadata, database, names.metadata_base)
    replace_table(quotes, database, names.quotes_raw)
    run_stages_on_tables(spark, database, config, names)
    return build_row_counts(spark, database, names)


def write_partitioned_trades(
    final: DataFrame,
    database: str,
    table: str,
    partition_column: str = "week_start",
    cluster_column: str = "collection",
) -> DataFrame:
    """Store the final trades partitioned by week and clustered by collection.

    Rows are range-partitioned on (week, collection, transaction if known) so that each
    task writes few partition folders and even one huge collection is split
    across tasks, then sorted by collection inside each file so that scans
    filtering on a collection skip most row groups.  Rerunning replaces the
    table.  Returns the stored table with the columns in their original order.
    """
    columns = final.columns
    tail = [c for c in ("tx_hash",) if c in columns]
    laid_out = final.repartitionByRange(partition_column, cluster_column, *tail).sortWithinPartitions(
        partition_column, cluster_column
    )
    replace_table(laid_out, database, table, partition_by=[partition_column])
    stored = read_table(final.sparkSession, database, table)
    return stored.select(*[f"`{c}`" for c in columns])
