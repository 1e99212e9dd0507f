"""Command-line runner for the seven-table build and its single stages.

Usage (with ``spark-submit`` or plain ``python -m tradeprep``)::

    python -m tradeprep --trades s3://bucket/trades/ \\
        --metadata s3://bucket/nft_metadata_base.parquet \\
        --quotes s3://bucket/etherprice.csv --database nft [--resume]

or, to run one stage alone on tables stored earlier::

    python -m tradeprep stage nft_trading_usd_prefilter --database nft --quantile-offset 990

Thresholds default to the study's settings and can be changed with options.
The row count of every table is printed at the end.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tradeprep.config import (
    DEFAULT_END,
    DEFAULT_MAX_PRICE_USD,
    DEFAULT_MIN_ACTIVE_WEEKS,
    DEFAULT_QUANTILE_OFFSET,
    DEFAULT_QUANTILE_RESOLUTION,
    DEFAULT_START,
    BuildConfig,
)
from tradeprep.plans.build import FILTERED, PREFILTER, RATES, TRADING_USD, BuildSources, prepare_trades, run_stage, stored_row_counts


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="tradeprep", description="Build the analysis-ready NFT trade tables.")
    p.add_argument("--trades", required=True, help="trade Parquet parts: a file, a folder searched at any depth, or a wildcard")
    p.add_argument("--metadata", required=True, help="collection metadata Parquet file")
    p.add_argument("--quotes", required=True, help="daily ETH/USD quote export")
    p.add_argument("--quotes-format", choices=("csv", "parquet"), default="csv")
    p.add_argument("--database", required=True, help="database that receives the seven tables")
    p.add_argument("--resume", action="store_true", help="rebuild only missing, interrupted or stale tables")
    for group in THRESHOLDS:
        _add_thresholds(p, group)
    return p.parse_args(argv)


#: The options of each stage, with the fields of ``BuildConfig`` that they set.
THRESHOLDS = {
    RATES: {
        "start": {"default": DEFAULT_START.isoformat(), "help": "first quote day, inclusive"},
        "end": {"default": DEFAULT_END.isoformat(), "help": "end of the quote window, exclusive"},
    },
    TRADING_USD: {},
    PREFILTER: {
        "max_price_usd": {"type": float, "default": DEFAULT_MAX_PRICE_USD},
        "quantile_resolution": {"type": int, "default": DEFAULT_QUANTILE_RESOLUTION},
        "quantile_offset": {"type": int, "default": DEFAULT_QUANTILE_OFFSET},
        "cutoff_method": {"choices": ("exact", "approx"), "default": "exact"},
    },
    FILTERED: {"min_active_weeks": {"type": int, "default": DEFAULT_MIN_ACTIVE_WEEKS}},
}


def _add_thresholds(parser: argparse.ArgumentParser, stage: str) -> None:
    for name, options in THRESHOLDS[stage].items():
        parser.add_argument(f"--{name.replace('_', '-')}", **options)


def _config(args: argparse.Namespace) -> BuildConfig:
    fields = {name for options in THRESHOLDS.values() for name in options}
    return BuildConfig(**{name: value for name, value in vars(args).items() if name in fields})


def parse_stage_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="tradeprep stage", description="Run one stage of the build on tables stored earlier.")
    stages = p.add_subparsers(dest="stage", required=True, metavar="STAGE", help=f"table to replace: {', '.join(THRESHOLDS)}")
    for stage in THRESHOLDS:
        one = stages.add_parser(stage)
        one.add_argument("--database", required=True, help="database that holds the tables")
        _add_thresholds(one, stage)
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> list[tuple[str, int]]:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["stage"]:
        args = parse_stage_args(argv[1:])
        spark = SparkSession.builder.appName("tradeprep").getOrCreate()
        run_stage(spark, args.database, args.stage, _config(args))
        counted = stored_row_counts(spark, args.database)
    else:
        args = parse_args(argv)
        sources = BuildSources(args.trades, args.metadata, args.quotes, args.quotes_format)
        spark = SparkSession.builder.appName("tradeprep").getOrCreate()
        counted = prepare_trades(spark, sources, args.database, _config(args), resume=args.resume)
    counts = [(r["table_name"], r["n"]) for r in counted.collect()]
    for name, n in counts:
        print(f"{name}\t{n}")
    return counts


if __name__ == "__main__":
    main()
