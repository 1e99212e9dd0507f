"""Streaming stages over trade parts that arrive in two waves, with a restart."""

import os
import tempfile
from collections import Counter

import pytest
from oracle import assert_same_rows, duck, spark_rows
from pyspark.sql import functions as F

from tradeprep import jobs
from tradeprep.operators import build_sql
from tradeprep.operators.rates import convert_to_usd, normalize_rates
from tradeprep.streaming import stream_sql
from tradeprep.streaming import trades as streams


@pytest.fixture(scope="module")
def parts(spark, sf01):
    """The sf0.01 trades split into six parts, in stored order, written in two waves."""
    root = tempfile.mkdtemp(prefix="tradeprep-stream-")
    src = os.path.join(root, "incoming")
    trades = spark.read.parquet(os.path.join(sf01, "nft_trades.parquet"))
    numbered = trades.withColumn("_part", F.floor(F.monotonically_increasing_id() % 6))
    return root, src, trades, numbered


def _write_part(numbered, src, i):
    numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(src, f"part-{i}"))


def test_priced_stream_survives_a_restart(spark, sf01, parts):
    root, src, trades, numbered = parts
    for i in range(3):
        _write_part(numbered, src, i)
    rates = normalize_rates(spark.read.parquet(os.path.join(sf01, "eth_usd_daily_raw.parquet")))
    stream = streams.read_trade_stream(spark, src, trades.schema)
    sink, ckpt = os.path.join(root, "priced"), os.path.join(root, "priced_ckpt")
    first = streams.stream_convert_to_usd(stream, rates, sink, ckpt)
    assert first.count() > 0
    for i in range(3, 6):
        _write_part(numbered, src, i)
    again = streams.stream_convert_to_usd(streams.read_trade_stream(spark, src, trades.schema), rates, sink, ckpt)
    rerun = streams.stream_convert_to_usd(streams.read_trade_stream(spark, src, trades.schema), rates, sink, ckpt)
    want = spark_rows(convert_to_usd(trades, rates))
    assert spark_rows(again) == want
    assert spark_rows(rerun) == want


def test_activity_stream_matches_batch_counts(spark, sf01, parts):
    root, src, trades, numbered = parts
    for i in range(6):
        if not os.path.exists(os.path.join(src, f"part-{i}")):
            _write_part(numbered, src, i)
    sink, ckpt = os.path.join(root, "activity"), os.path.join(root, "activity_ckpt")
    got = streams.stream_collection_activity(streams.read_trade_stream(spark, src, trades.schema), sink, ckpt)
    assert_same_rows(got, duck(sf01), stream_sql.COLLECTION_ACTIVITY)
    assert_same_rows(
        streams.stream_collection_activity(streams.read_trade_stream(spark, src, trades.schema), sink, ckpt),
        duck(sf01),
        stream_sql.COLLECTION_ACTIVITY,
    )


def test_stream_jobs_rerun_without_doubling(spark, sf01):
    a = Counter(spark_rows(jobs.stream_convert_to_usd(spark, sf01)))
    b = Counter(spark_rows(jobs.stream_convert_to_usd(spark, sf01)))
    assert a == b
    assert_same_rows(jobs.stream_convert_to_usd(spark, sf01), duck(sf01), build_sql.USD_PRICED_TRADES)
