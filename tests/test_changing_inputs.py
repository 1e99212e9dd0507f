"""Builds and streams over input files that arrive or change between runs."""

import os

import pytest
from pyspark.sql import functions as F

from tradeprep import jobs
from tradeprep.plans import build
from tradeprep.sources.inputs import read_quotes, read_trades
from tradeprep.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def delivery(spark, sf001, tmp_path):
    """The first half of the trades as parts in a folder, and a way to add the rest."""
    root = str(tmp_path / "inputs")
    trades = read_trades(spark, sf001).withColumn("half", F.xxhash64("tx_hash", "log_index") % 2 == 0)
    halves = [trades.where(c).drop("half") for c in ("half", "not half")]
    halves[0].repartition(3).write.parquet(f"{root}/nft_trades.parquet/first")
    for name in ("nft_collection_meta", "eth_usd_daily_raw"):
        spark.read.parquet(f"{sf001}/{name}.parquet").coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root, lambda: halves[1].repartition(2).write.parquet(f"{root}/nft_trades.parquet/second")


def test_resume_after_new_parts_and_a_stop_equals_a_whole_build(spark, delivery):
    root, deliver = delivery
    sources = jobs.folder_sources(root)
    build.prepare_trades(spark, sources, "case_parts")
    deliver()
    # The rebuild stops after its first table.
    names, config = build.TableNames(), build.BuildConfig()
    recipes = build._recipes(spark, sources, config, names)
    stamp = f"{build._due_stamp(spark, 'case_parts', names.trading_base, recipes, names)}-stopped"
    build.load_trade_parts(spark, sources.trades, "case_parts", stamp=stamp)
    todo = build.incomplete_stages(spark, "case_parts", sources, config, names)
    assert todo == [build.TRADING_USD, build.PREFILTER, build.FILTERED]
    resumed = _rows(build.prepare_trades(spark, sources, "case_parts", resume=True))
    assert resumed == _rows(build.prepare_trades(spark, sources, "case_parts_whole"))
    assert _rows(read_table(spark, "case_parts", build.FILTERED)) == _rows(read_table(spark, "case_parts_whole", build.FILTERED))


def test_build_accepts_the_documented_quote_header(spark, sf001, tmp_path):
    quotes = read_quotes(spark, sf001).toDF("Date(UTC)", "UnixTimeStamp", "Value")
    path = str(tmp_path / "quotes.csv")
    quotes.coalesce(1).write.option("header", "true").csv(path)
    folder = jobs.folder_sources(sf001)
    build.prepare_trades(spark, build.BuildSources(folder.trades, folder.metadata, path), "case_header")
    assert read_table(spark, "case_header", build.QUOTES_RAW).columns == quotes.columns
    assert _rows(read_table(spark, "case_header", build.FILTERED)) == _rows(jobs.keep_active_collections(spark, sf001))


def test_stream_jobs_read_parts_in_two_waves_and_notice_replaced_files(spark, delivery):
    root, deliver = delivery
    for wave in range(3):
        expected = read_trades(spark, root)
        assert _rows(jobs.stream_convert_to_usd(spark, root)) == _rows(jobs._priced(spark, root))
        activity = jobs.stream_collection_activity(spark, root)
        assert activity.count() == expected.select("collection").distinct().count()
        assert activity.agg(F.sum("n_trades")).first()[0] == expected.count()
        assert jobs.stream_trim_price_outliers(spark, root).count() > 0
        if wave == 0:
            deliver()
        if wave == 1:  # the same file names no longer hold the same rows
            parts = f"{root}/nft_trades.parquet/first"
            part = next(p for p in sorted(os.listdir(parts)) if p.endswith(".parquet"))
            kept = spark.read.parquet(f"{parts}/{part}").limit(5).toPandas()
            os.remove(f"{parts}/.{part}.crc")
            kept.to_parquet(f"{parts}/{part}", coerce_timestamps="us")
