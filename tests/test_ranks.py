"""Exact rank selection against sorting.  All prices are made up."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tradeprep.operators import ranks


def nearest_rank(values, resolution, offset):
    return sorted(values)[max(1, -(-len(values) * offset // resolution)) - 1]


def test_ranges_follow_the_order_of_values(spark):
    values = sorted([0.0, -0.0, 1e-320, 5e-324, 1.7e308, -1e-9, -1.0, -math.inf, math.inf, *np.random.default_rng(1).lognormal(0, 9, 3000).tolist()])
    values += [np.nextafter(2.0**k, 0) for k in range(-30, 30)] + [2.0**k for k in range(-30, 30)]
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = sorted((r["v"], r["g"]) for r in df.select("v", ranks.value_range(F.col("v")).alias("g")).collect())
    assert [g for _, g in got] == sorted(g for _, g in got)


def test_boundaries_equal_sorted_ranks(spark):
    rng = np.random.default_rng(2)
    rows = [("hot", float(v)) for v in np.round(rng.lognormal(3, 2, 5000), 1)]
    rows += [("one", -2.5), (None, 1.0), (None, 3.0), ("nothing", None), ("nothing", math.nan), ("hot", math.nan), ("same", 7.0), ("same", 7.0)]
    rows += [("Hot ", float(v)) for v in range(-3, 4)]
    got = ranks.quantile_boundaries(spark.createDataFrame(rows, "collection string, price_usd double"), 100).collect()
    values = defaultdict(list)
    for key, v in rows:
        if v is not None and not math.isnan(v):
            values[key].append(v)
    assert len(got) == len(values)
    for r in got:
        assert r["boundaries"] == [nearest_rank(values[r["collection"]], 100, i) for i in range(101)]


def test_boundaries_of_a_hot_key_with_many_values(spark):
    rows = spark.range(1_200_000).select(F.lit("hot").alias("collection"), (F.col("id") * 7919 % 1_200_000 / 16.0).alias("price_usd"))
    (got,) = ranks.quantile_boundaries(rows, 1000).collect()
    assert got["boundaries"] == [(max(1, 1200 * i) - 1) / 16.0 for i in range(1001)]


def test_moving_cutoffs_equal_sorting_after_every_delivery(spark):
    rng = np.random.default_rng(3)
    rows = [("a", d, float(v)) for d in range(1, 7) for v in np.round(rng.lognormal(8 - d, 1, 300), 1)]  # prices that fall
    rows += [("b", d, float(d)) for d in (2, 5)] + [("b", 5, 5.0), ("c", 3, 0.0)]
    first = [r for r in rows if r[1] <= 2]
    day = F.make_date(F.lit(2024), "d", F.lit(1))
    prices = spark.createDataFrame(rows, "collection string, d int, price double")
    prices = prices.select("collection", F.when(F.col("d") > 2, day).alias("delivery"), "price", F.lit(1).cast("long").alias("copies"))
    counts = spark.createDataFrame([(k, sum(r[0] == k for r in first)) for k in "ab"], "collection string, n_before long")
    got = ranks.moving_cutoffs(prices, counts, 100, 97).collect()
    want = set()
    for key, d in {r[:2] for r in rows if r[1] > 2}:
        seen = [r[2] for r in rows if r[0] == key and r[1] <= d]
        want.add((key, d, sum(r[:2] == (key, d) for r in rows), len(seen), nearest_rank(seen, 100, 97)))
    assert {(r["collection"], r["delivery"].month, r["n_new"], r["n_seen"], r["cutoff"]) for r in got} == want and len(got) == len(want)


def test_moving_cutoffs_meet_few_ranges_of_a_delivery(spark, monkeypatch):
    rng, met = np.random.default_rng(4), []
    reach = ranks._reach

    def watched(rows, wanted, value, keys):
        met.append(rows.groupBy("delivery", *keys).count().agg(F.max("count")).first()[0])
        return reach(rows, wanted, value, keys)

    monkeypatch.setattr(ranks, "_reach", watched)
    rows = [("hot", d, float(v)) for d in range(1, 4) for v in rng.lognormal(3, 1, 4000)]
    prices = spark.createDataFrame(rows, "collection string, d int, price double")
    prices = prices.select("collection", F.make_date(F.lit(2024), "d", F.lit(1)).alias("delivery"), "price", F.lit(1).cast("long").alias("copies"))
    got = ranks.moving_cutoffs(prices, spark.createDataFrame([], "collection string, n_before long"), 100, 20).collect()
    assert {r["delivery"].month: r["cutoff"] for r in got} == {d: nearest_rank([v for _, e, v in rows if e <= d], 100, 20) for d in (1, 2, 3)}
    assert max(met) <= 256


def test_nearby_values_keep_their_rank_error(spark):
    n = 1_500_000
    hot = spark.range(n).select(F.lit("hot").alias("collection"), (100 + F.col("id") * 7919 % n / 1e5).alias("price_usd"))
    rng = np.random.default_rng(5)
    rows = [(None, float(v)) for v in rng.lognormal(0, 0.001, 900)] + [("same", 2.0)] * 50 + [("one", -1.0)]
    prices = hot.union(spark.createDataFrame(rows, "collection string, price_usd double"))
    for accuracy in (1_000_000, 1000):
        got = {r["collection"]: r for r in ranks.nearby_values(prices, 1000, 990, "collection", "price_usd", accuracy, "cut").collect()}
        assert {k: r["n_priced"] for k, r in got.items()} == {"hot": n, None: 900, "same": 50, "one": 1}
        assert abs(round((got["hot"]["cut"] - 100) * 1e5) + 1 - n * 99 // 100) <= -(-n // accuracy)
        values = sorted(v for k, v in rows if k is None)
        assert abs(values.index(got[None]["cut"]) + 1 - 891) <= 1
        assert (got["same"]["cut"], got["one"]["cut"]) == (2.0, -1.0)
