"""What keeps stored bytes and shuffles of large tables small.  All rows are made up for the tests."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tradeprep.operators.key_filter import split_by_key
from tradeprep.operators.profile import column_profile
from tradeprep.operators.redelivery import merge_redelivered_trades
from tradeprep.plans.build import row_changes
from tradeprep.sources.tables import replace_table, table_location


def plan(df):
    return df._jdf.queryExecution().toString()


def test_stored_tables_are_compressed_well(spark):
    replace_table(spark.range(10), "large_tables", "numbers")
    folder = table_location(spark, "large_tables", "numbers").removeprefix("file:")
    parts = [pq.ParquetFile(part).metadata for part in glob.glob(f"{folder}/*.parquet")]
    assert {m.row_group(0).column(0).compression for m in parts if m.num_rows} == {"ZSTD"}


def test_the_filter_clears_most_rows_and_no_listed_one(spark):
    rows = spark.range(-2000, 2000).withColumn("text", F.col("id").cast("string"))
    key = F.xxhash64("id")
    clear, others = split_by_key(rows, key, rows.where("id % 10 = 0").select(key.alias("key")))
    clear, others = {r["id"] for r in clear.collect()}, {r["id"] for r in others.collect()}
    assert clear | others == set(range(-2000, 2000)) and not clear & others
    assert {i for i in range(-2000, 2000) if i % 10 == 0} <= others and len(others) < 420
    empty = split_by_key(rows, key, rows.limit(0).select(key.alias("key")))
    assert [part.count() for part in empty] == [4000, 0]


def test_sales_delivered_once_are_not_grouped(spark):
    rows = [("a", 1, 5.0), ("a", 1, None), ("a", 1, None), ("b", 1, 2.0), ("c", None, 3.0), ("c", None, 4.0), (None, 1, 1.0)]
    merged = merge_redelivered_trades(spark.createDataFrame(rows, "tx_hash string, log_index int, price double"))
    assert "bitmap_construct_agg" in plan(merged)
    want = {("a", 1, 5.0, 3, 2), ("b", 1, 2.0, 1, 1), ("c", None, 4.0, 2, 2), (None, 1, 1.0, 1, 1)}
    assert set(map(tuple, merged.collect())) == want


def test_unchanged_rows_are_not_grouped_whole(spark):
    table = lambda rows: spark.createDataFrame(rows, "a string, b string")
    old = table([("x", None), ("same", "s"), ("twice", "t"), ("twice", "t"), (None, None)])
    new = table([(None, "x"), ("same", "s"), ("twice", "t"), (None, None), (None, None)])
    changes = row_changes(old, new)
    assert "bitmap_construct_agg" in plan(changes)
    assert set(map(tuple, changes.collect())) == {("x", None, -1), (None, "x", 1), ("twice", "t", -1), (None, None, 1)}


def test_profiles_shuffle_numbers_for_texts(spark):
    rows = [("a", 0.0), ("a ", -0.0), ("A", float("nan")), (None, float("nan")), ("a", None)]
    profile = column_profile(spark.createDataFrame(rows, "name string, price double"))
    assert "hashpartitioning(i" in plan(profile) and "hashpartitioning(column_name" not in plan(profile)
    found = {r["column_name"]: (r["n_rows"], r["n_null"], r["n_distinct"], r["low"]) for r in profile.collect()}
    assert found == {"name": (5, 1, 3, 1.0), "price": (5, 1, 2, 0.0)}
