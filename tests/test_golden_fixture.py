"""A hand-built fixture with one collection per rule of the build.

All rows are made up for the test.  Quotes are daily; trades are at 12:00 UTC
with price 1 ETH and fee 0.25 ETH unless a case says otherwise.  ``M0`` to
``M7`` are the eight Mondays from 2023-01-02.
"""

from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from tradeprep.operators.cutoffs import exact_cutoffs
from tradeprep.operators.filters import keep_active_collections, trim_price_outliers
from tradeprep.operators.rates import convert_to_usd, normalize_rates

UTC = timezone.utc
M = [date(2023, 1, 2) + timedelta(weeks=i) for i in range(8)]

QUOTE_SCHEMA = StructType(
    [StructField("date_utc", StringType()), StructField("unix_time", LongType()), StructField("usd_value", DoubleType())]
)
TRADE_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("week_start", DateType()),
        StructField("collection", StringType()),
        StructField("market", StringType()),
        StructField("token_type", StringType()),
        StructField("price_eth", DoubleType()),
        StructField("fee_eth", DoubleType()),
    ]
)


def epoch(d: date) -> int:
    return int(datetime(d.year, d.month, d.day, tzinfo=UTC).timestamp())


def quote_rows():
    rows = [(None, epoch(date(2017, 10, 18)), 300.0), (None, epoch(date(2017, 10, 19)), 310.0), (None, epoch(date(2023, 1, 1)), 1000.0)]
    rows += [(None, epoch(m), 2000.0) for m in M]
    rows += [(None, epoch(date(2025, 3, 31)), 1800.0), (None, epoch(date(2025, 4, 1)), 1900.0)]
    return rows


def monday(d: date) -> date:
    return d - timedelta(days=d.weekday())


def trade(day: date, collection, price=1.0, fee=0.25, at=(12, 0, 0), week="auto"):
    ts = datetime(day.year, day.month, day.day, *at, tzinfo=UTC)
    return (ts, monday(day) if week == "auto" else week, collection, "mkt", "ERC721", price, fee)


def eight(collection, **last):
    rows = [trade(m, collection) for m in M]
    if last:
        rows[-1] = trade(M[7], collection, **last)
    return rows


def spread(collection, price_of):
    return [trade(M[j % 8], collection, price=price_of(j)) for j in range(1, 2001)]


def trade_rows():
    rows = []
    rows += eight("eight")
    rows += [trade(m, "seven") for m in M[:7]] + [trade(M[0], "seven")]
    rows += eight("at_cap", price=2500.0)
    rows += eight("capped", price=2501.0)
    rows += spread("big", lambda j: j / 1024)
    rows += spread("ties", lambda j: 1.0)
    rows += spread("order", lambda j: 3000.0 if j >= 1999 else j / 1024)
    rows += eight(None)
    rows += [
        trade(date(2017, 10, 18), "no_rate", at=(23, 59, 59)),
        trade(date(2023, 1, 3), "no_rate"),
        trade(date(2025, 4, 1), "no_rate", at=(0, 0, 0)),
    ]
    rows += [
        trade(date(2017, 10, 19), "edges", at=(0, 0, 0)),
        trade(date(2023, 1, 1), "edges", at=(23, 59, 59)),
        trade(date(2023, 1, 2), "edges", at=(0, 0, 0)),
        trade(date(2025, 3, 31), "edges", at=(23, 59, 59)),
    ]
    rows += eight("odd") + [
        trade(M[0], "odd", price=0.0),
        trade(M[0], "odd", price=-1.0),
        trade(M[0], "odd", price=None),
        trade(M[0], "odd", fee=None, week=None),
    ]
    return rows


def build(spark, trades_rows=None, quotes_rows=None, broadcast_max_rows=2_000_000):
    quotes = spark.createDataFrame(quotes_rows or quote_rows(), QUOTE_SCHEMA)
    trades = spark.createDataFrame(trades_rows or trade_rows(), TRADE_SCHEMA)
    rates = normalize_rates(quotes)
    priced = convert_to_usd(trades, rates)
    cut = exact_cutoffs(priced, broadcast_max_rows=broadcast_max_rows)
    trimmed = trim_price_outliers(priced, cut, broadcast_max_rows=broadcast_max_rows)
    final = keep_active_collections(trimmed, broadcast_max_rows=broadcast_max_rows)
    return rates, priced, trimmed, final


def per_collection(df):
    return Counter(r[0] for r in df.select("collection").collect())


EXPECTED = {
    "eight": (8, 8, 8),
    "seven": (8, 8, 0),
    "at_cap": (8, 8, 8),
    "capped": (8, 7, 0),
    "big": (2000, 1998, 1998),
    "ties": (2000, 2000, 2000),
    "order": (2000, 1998, 1998),
    None: (8, 8, 0),
    "no_rate": (3, 0, 0),
    "edges": (4, 4, 0),
    "odd": (12, 11, 11),
}


@pytest.fixture(scope="module")
def stages(spark):
    return build(spark)


def test_rates_keep_the_half_open_window(stages):
    rates = stages[0]
    assert rates.count() == 11
    rows = {r["date"]: r for r in rates.collect()}
    assert date(2017, 10, 18) not in rows and date(2025, 4, 1) not in rows
    assert rows[date(2023, 1, 1)]["week_start"] == date(2022, 12, 26)
    assert rows[date(2017, 10, 19)]["week_start"] == date(2017, 10, 16)
    assert all(rows[m]["week_start"] == m for m in M)


@pytest.mark.parametrize("stage,index", [("priced", 1), ("trimmed", 2), ("final", 3)])
def test_counts_per_collection(stages, stage, index):
    got = per_collection(stages[index])
    want = {c: v[index - 1] for c, v in EXPECTED.items() if v[index - 1]}
    assert dict(got) == want


def test_totals(stages):
    assert [s.count() for s in stages[1:]] == [6059, 6050, 6023]


def test_cutoff_of_big_and_order(stages):
    cut = {r["collection"]: r["local_p999"] for r in exact_cutoffs(stages[1]).collect()}
    assert cut["big"] == cut["order"] == 3902.34375


def test_edge_trades_get_their_utc_day_rate(stages):
    rates = sorted(r["usd_eth_rate"] for r in stages[1].where("collection = 'edges'").collect())
    assert rates == [310.0, 1000.0, 1800.0, 2000.0]


def test_columns_come_out_in_order(stages):
    cols = [f.name for f in TRADE_SCHEMA.fields] + ["usd_eth_rate", "price_usd", "fee_usd"]
    for df in stages[1:]:
        assert df.columns == cols


def test_second_quote_doubles_that_days_trades(spark):
    quotes = quote_rows() + [(None, epoch(M[0]), 2100.0)]
    _, priced, _, _ = build(spark, quotes_rows=quotes)
    m0 = priced.where(F.to_date("timestamp") == F.lit(M[0]))
    base = build(spark)[1].where(F.to_date("timestamp") == F.lit(M[0]))
    assert m0.count() == 2 * base.count()


def test_null_collection_faces_only_the_cap(spark):
    rows = [(r[0], r[1], None if r[2] == "big" else r[2], *r[3:]) for r in trade_rows()]
    _, _, trimmed, _ = build(spark, trades_rows=rows)
    assert trimmed.where(F.col("collection").isNull()).count() == 2000 + 8


def test_stored_week_is_used_not_recomputed(spark):
    rows = [(r[0], M[0], *r[2:]) if r[2] == "eight" else r for r in trade_rows()]
    final = build(spark, trades_rows=rows)[3]
    assert final.where("collection = 'eight'").count() == 0


def test_extra_column_passes_through_in_place(spark):
    quotes = spark.createDataFrame(quote_rows(), QUOTE_SCHEMA)
    trades = spark.createDataFrame(trade_rows(), TRADE_SCHEMA)
    trades = trades.select("timestamp", F.lit("x").alias("date"), *trades.columns[1:])
    priced = convert_to_usd(trades, normalize_rates(quotes))
    final = keep_active_collections(trim_price_outliers(priced, exact_cutoffs(priced)))
    assert final.columns[:3] == ["timestamp", "date", "week_start"]
    assert final.count() == 6023


def test_empty_inputs_give_empty_outputs(spark):
    quotes = spark.createDataFrame([], QUOTE_SCHEMA)
    trades = spark.createDataFrame([], TRADE_SCHEMA)
    rates = normalize_rates(quotes)
    priced = convert_to_usd(trades, rates)
    trimmed = trim_price_outliers(priced, exact_cutoffs(priced))
    final = keep_active_collections(trimmed)
    assert [df.count() for df in (rates, priced, trimmed, final)] == [0, 0, 0, 0]
    assert final.columns == priced.columns


def test_non_numeric_quote_in_window_raises(spark):
    schema = StructType([StructField("unix_time", LongType()), StructField("usd_value", StringType())])
    # Made-up malformed quote text inside the window.
    quotes = spark.createDataFrame([(epoch(M[0]), "n/a")], schema)
    with pytest.raises(Exception):
        normalize_rates(quotes).collect()


def test_partition_count_does_not_change_results(spark, stages):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = build(spark)
        assert [s.count() for s in one[1:]] == [6059, 6050, 6023]
        assert sorted(map(tuple, one[3].collect()), key=repr) == sorted(map(tuple, stages[3].collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_shuffle_joins_with_hot_collections_split_give_the_same_rows(spark, stages):
    split = build(spark, broadcast_max_rows=0)
    assert [s.count() for s in split[1:]] == [6059, 6050, 6023]
    for got, want in zip(split[2:], stages[2:]):
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
