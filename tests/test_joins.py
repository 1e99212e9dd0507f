"""Per-key joins: broadcast when small, hot keys split off when not.

The rows are made up for the test: one key holding most rows, many cold
keys, NULL keys on both sides and a key missing from the per-key table.
"""

import pytest
from pyspark.sql import functions as F

from tradeprep.operators.joins import hot_keys, join_per_key


@pytest.fixture(scope="module")
def frames(spark):
    big = spark.range(20_000).select(
        F.when(F.col("id") % 10 < 6, F.lit("hot"))
        .when(F.col("id") % 97 == 0, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 300).cast("string")))
        .alias("key"),
        F.col("id"),
    )
    small = spark.createDataFrame(
        [("hot", 1.0), (None, 2.0)] + [(f"k{i}", float(i)) for i in range(1, 300)], "skey string, v double"
    )
    counts = big.groupBy(F.col("key").alias("skey")).agg(F.count(F.lit(1)).alias("n"))
    return big, small, counts


def test_hot_list_is_bounded_and_holds_the_hot_key(spark, frames):
    _, _, counts = frames
    hot = [r[0] for r in hot_keys(counts, "skey", "n").collect()]
    assert hot == ["hot"]
    assert len(hot) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_split_join_equals_a_plain_join(frames, how, null_safe):
    big, small, counts = frames
    cond = big["key"].eqNullSafe(small["skey"]) if null_safe else big["key"] == small["skey"]
    want = big.join(small, cond, how)
    got = join_per_key(big, small, big["key"], "skey", how, 0, counts, "n", "skey", null_safe=null_safe)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
