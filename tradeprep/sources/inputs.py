"""The raw inputs of a build, located in one folder.

A folder holds ``nft_trades.parquet`` (the delivered trade parts),
``nft_collection_meta.parquet`` (collection metadata) and
``eth_usd_daily_raw.parquet`` (the rows of the daily ETH/USD quote export).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradeprep.sources.files import read_parquet_file, read_parquet_tree

TRADES = "nft_trades"
METADATA = "nft_collection_meta"
QUOTES = "eth_usd_daily_raw"

# Column names of the raw quote rows: day text, epoch seconds, USD per ETH.
QUOTE_DATE_COLUMN = "date_utc"
QUOTE_TIME_COLUMN = "unix_time"
QUOTE_VALUE_COLUMN = "usd_value"


def input_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class RawInputs:
    trades: DataFrame
    metadata: DataFrame
    quotes: DataFrame


def read_trades(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_tree(spark, input_path(folder, TRADES))


def read_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_file(spark, input_path(folder, METADATA))


def read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(input_path(folder, QUOTES))


def read_inputs(spark: SparkSession, folder: str) -> RawInputs:
    return RawInputs(read_trades(spark, folder), read_metadata(spark, folder), read_quotes(spark, folder))
