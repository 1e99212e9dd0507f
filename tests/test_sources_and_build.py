"""Loaders, the stored seven-table build, restart and table layout."""

import gzip
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tradeprep import jobs
from tradeprep.config import BuildConfig, check_identifier
from tradeprep.plans import build
from tradeprep.sources.files import read_parquet_file, read_parquet_tree, read_quote_csv
from tradeprep.sources.tables import read_stamp, read_table, replace_table


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="tradeprep-case-")


def test_parts_at_any_depth_and_other_files_ignored(spark, sf001):
    root = fresh_dir()
    trades = spark.read.parquet(os.path.join(sf001, "nft_trades.parquet"))
    trades.repartition(3).write.parquet(os.path.join(root, "a"))
    trades.limit(10).write.parquet(os.path.join(root, "b", "deeper"))
    with open(os.path.join(root, "README.txt"), "w") as fh:
        fh.write("not a part\n")
    got = read_parquet_tree(spark, root)
    assert got.count() == trades.count() + 10
    assert got.schema == trades.schema


def test_missing_trade_path_is_an_error(spark):
    with pytest.raises(Exception):
        read_parquet_tree(spark, os.path.join(fresh_dir(), "absent")).count()


def test_gzip_wrapped_parquet_is_rejected(spark, sf001):
    root = fresh_dir()
    src = os.path.join(sf001, "nft_collection_meta.parquet")
    wrapped = os.path.join(root, "meta.parquet.gz")
    with open(src, "rb") as fin, gzip.open(wrapped, "wb") as fout:
        shutil.copyfileobj(fin, fout)
    with pytest.raises(ValueError, match="gzip"):
        read_parquet_file(spark, wrapped)
    plain = read_parquet_file(spark, src)
    assert plain.columns == ["collection", "category", "confidence", "is_erc721", "is_erc1155", "royalty_rate"]


def test_quote_csv_keeps_names_and_widens_the_epoch(spark):
    root = fresh_dir()
    path = os.path.join(root, "quotes.csv")
    # Made-up quote export with a NULL value and a repeated day.
    with open(path, "w") as fh:
        fh.write("Date(UTC),UnixTimeStamp,Value\n7/30/2015,1438214400,0\n7/31/2015,1438300800,\n7/31/2015,1438300800,2.5\n")
    df = read_quote_csv(spark, path, time_column="UnixTimeStamp", value_column="Value")
    assert df.columns == ["Date(UTC)", "UnixTimeStamp", "Value"]
    assert dict(df.dtypes)["UnixTimeStamp"] == "bigint"
    assert [r["Value"] for r in df.collect()] == [0.0, None, 2.5]


def test_whole_number_quotes_load_as_doubles(spark):
    path = os.path.join(fresh_dir(), "quotes.csv")
    # Made-up quote export whose values are all whole numbers.
    with open(path, "w") as fh:
        fh.write("date_utc,unix_time,usd_value\n8/7/2015,1438905600,3\n8/8/2015,1438992000,1\n")
    df = read_quote_csv(spark, path)
    assert df.dtypes == [("date_utc", "string"), ("unix_time", "bigint"), ("usd_value", "double")]
    assert [r["usd_value"] for r in df.collect()] == [3.0, 1.0]


@pytest.mark.parametrize("bad", ["a;b", "x y", "t`", "1abc", ""])
def test_identifiers_are_checked(bad):
    with pytest.raises(ValueError):
        check_identifier(bad)
    with pytest.raises(ValueError):
        build.TableNames(filtered=bad)


@pytest.mark.parametrize(
    "kwargs",
    [dict(start="2020-01-01", end="2020-01-01"), dict(quantile_resolution=0), dict(quantile_offset=1001), dict(quantile_offset=-1)],
)
def test_config_rejects_bad_parameters(kwargs):
    with pytest.raises(ValueError):
        BuildConfig(**kwargs)


def _counts(df):
    return {r["table_name"]: r["n"] for r in df.collect()}


def test_build_is_repeatable_and_resumes_after_a_stop(spark, sf001):
    sources = jobs.folder_sources(sf001)
    first = _counts(build.prepare_trades(spark, sources, "case_resume"))
    final_rows = sorted(map(tuple, read_table(spark, "case_resume", build.FILTERED).collect()), key=repr)
    assert list(first) == list(build.BUILD_ORDER)
    assert first["nft_trading_usd_filtered"] <= first["nft_trading_usd_prefilter"] <= first["nft_trading_usd"]

    again = _counts(build.prepare_trades(spark, sources, "case_resume"))
    assert again == first
    assert build.incomplete_stages(spark, "case_resume", sources, BuildConfig(), build.TableNames()) == []

    # A write cut short: half the priced rows, stored without a stamp.
    priced = read_table(spark, "case_resume", build.TRADING_USD).checkpoint(eager=True)
    replace_table(priced.where(F.rand(1) < 0.5), "case_resume", build.TRADING_USD)
    todo = build.incomplete_stages(spark, "case_resume", sources, BuildConfig(), build.TableNames())
    assert todo == [build.TRADING_USD, build.PREFILTER, build.FILTERED]

    resumed = _counts(build.prepare_trades(spark, sources, "case_resume", resume=True))
    assert resumed == first
    assert sorted(map(tuple, read_table(spark, "case_resume", build.FILTERED).collect()), key=repr) == final_rows
    assert read_stamp(spark, "case_resume", build.FILTERED) is not None


def test_changed_parameters_make_tables_stale(spark, sf001):
    sources = jobs.folder_sources(sf001)
    build.prepare_trades(spark, sources, "case_stale")
    todo = build.incomplete_stages(spark, "case_stale", sources, BuildConfig(min_active_weeks=4), build.TableNames())
    assert todo == [build.PREFILTER, build.FILTERED]


def test_stages_on_named_tables_match_the_chained_build(spark, sf001):
    jobs.prepare_trades(spark, sf001)
    chained = sorted(map(tuple, read_table(spark, "tradeprep_build", build.FILTERED).collect()), key=repr)
    staged = sorted(map(tuple, jobs.prepare_trades_from_tables(spark, sf001).collect()), key=repr)
    assert staged == chained


def test_partitioned_write_replaces_and_keeps_columns(spark, sf001):
    final = jobs.keep_active_collections(spark, sf001)
    first = build.write_partitioned_trades(final, "case_layout", "by_week")
    second = build.write_partitioned_trades(final, "case_layout", "by_week")
    assert second.columns == final.columns
    assert second.schema == final.schema
    assert second.count() == first.count() == final.count()
    parts = spark.sql("SHOW PARTITIONS case_layout.by_week").count()
    assert parts > 1


def test_build_resumes_when_the_catalog_forgot_its_tables(spark, sf001):
    sources = jobs.folder_sources(sf001)
    first = _counts(build.prepare_trades(spark, sources, "case_forgot"))
    for name in build.BUILD_ORDER:
        spark.sql(f"DROP TABLE IF EXISTS case_forgot.{name}")
    assert build.incomplete_stages(spark, "case_forgot", sources, BuildConfig(), build.TableNames()) == []
    assert _counts(build.prepare_trades(spark, sources, "case_forgot", resume=True)) == first
