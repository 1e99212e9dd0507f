"""Exact selection of ranks by counting value ranges.

Equal values of a key are counted in every task before the shuffle.  They fall into
ranges of about 0.02 % width that follow their order.  Running totals over the ranges
tell which one holds a wanted rank, and only the values of those ranges are then looked
at one by one.  So no task receives the rows of a hot key, nor a summary that grows
with them: a running total covers the ranges of one key, or the distinct values inside
one range.

``quantile_boundaries`` selects evenly spaced ranks of every key at once, and
``nearby_values`` one rank per key within a stated error.
``moving_cutoffs`` selects one rank per key and delivery, among all values that were
delivered up to then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeprep.operators.joins import join_per_key
from tradeprep.operators.sizing import materialize

#: Ranges per doubling of a value, and a number of doublings beyond that of any double.
_PER_DOUBLING, _DOUBLINGS = 4096, 1100
#: Neighbouring ranges that ``moving_cutoffs`` first counts as one, as a power of two.
_BLOCK_BITS = 8
#: Largest table of wanted ranges that is broadcast.
BROADCAST_ROWS = 2_000_000


def priced_values(trades: DataFrame, key: str = "collection", value: str = "price_usd") -> DataFrame:
    """``(_key, _value)`` of every trade whose value is neither NULL nor NaN."""
    v = F.col(f"`{value}`").cast("double")
    return trades.select(F.col(f"`{key}`").alias("_key"), v.alias("_value")).where(v.isNotNull() & ~F.isnan(v))


def target_rank(n: Column, resolution: int, offset: int) -> Column:
    """``max(1, ceil(n * offset / resolution))`` in exact integer arithmetic."""
    r, k = int(resolution), int(offset)
    product = n * F.lit(k) + F.lit(r - 1)
    return F.greatest(F.lit(1).cast("bigint"), F.call_function("div", product, F.lit(r)).cast("bigint"))


def value_range(value: Column) -> Column:
    """A whole number that never falls as ``value`` (not NaN) rises."""
    size = F.floor(F.least(F.log2(F.abs(value)), F.lit(1025.0)) * _PER_DOUBLING) + _DOUBLINGS * _PER_DOUBLING
    return F.when(value > 0, size).when(value < 0, -size).otherwise(F.lit(0).cast("bigint"))


def _upto(*keys: str, order: Column | str) -> Window:
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def quantile_boundaries(trades: DataFrame, resolution: int, key: str = "collection", value: str = "price_usd") -> DataFrame:
    """``(<key>, boundaries)``: the values at ranks ``max(1, ceil(n * i / R))`` of every
    key's ``n`` values that are neither NULL nor NaN, for ``i`` from 0 to ``R``.

    Rank ``r`` serves exactly the steps ``i`` up to ``r * R / n`` that lower ranks do
    not serve, so every counted value knows its own steps and no join with a list of
    ranks is needed.
    """
    r = int(resolution)
    ranged = priced_values(trades, key, value).withColumn("_range", value_range(F.col("_value")))
    counted = materialize(ranged.groupBy("_key", "_range", "_value").agg(F.count(F.lit(1)).alias("_c")))
    ranges = counted.groupBy("_key", "_range").agg(F.sum("_c").alias("_c"))
    ranges = ranges.withColumn("_before", F.sum("_c").over(_upto("_key", order="_range")) - F.col("_c"))
    ranges = ranges.withColumn("_n", F.sum("_c").over(Window.partitionBy("_key")))
    steps = lambda upto: F.call_function("div", upto * F.lit(r), F.col("_n"))
    wanted = ranges.where((F.col("_before") == 0) | (steps(F.col("_before") + F.col("_c")) > steps(F.col("_before"))))
    wanted = wanted.select(F.col("_key").alias("_k"), F.col("_range").alias("_g"), "_before", "_n")
    inside = counted.join(wanted, counted["_key"].eqNullSafe(wanted["_k"]) & (counted["_range"] == wanted["_g"]))
    inside = inside.withColumn("_upto", F.col("_before") + F.sum("_c").over(_upto("_key", "_range", order="_value")))
    below = F.col("_upto") - F.col("_c")
    first = F.when(below == 0, F.lit(0).cast("bigint")).otherwise(steps(below) + 1)
    served = inside.select("_key", "_value", first.alias("_first"), steps(F.col("_upto")).alias("_last")).where("_first <= _last")
    # At most R + 1 values per key are left.
    pieces = served.groupBy("_key").agg(F.array_sort(F.collect_list(F.struct("_first", "_last", "_value"))).alias("_p"))
    repeated = F.transform("_p", lambda p: F.array_repeat(p["_value"], (p["_last"] - p["_first"] + 1).cast("int")))
    return pieces.select(F.col("_key").alias(key), F.flatten(repeated).alias("boundaries"))


def nearby_values(trades: DataFrame, resolution: int, offset: int, key: str, value: str, accuracy: int, name: str) -> DataFrame:
    """``(<key>, n_priced, <name>)``: for every key, a value whose rank differs from
    ``max(1, ceil(n * offset / resolution))`` by at most ``ceil(n / accuracy)``.

    Only counted ranges are shuffled.  The largest value of the range that holds the
    rank will do when the range has few values or a single one.  The values of other
    wanted ranges are counted in a second pass.
    """
    values = priced_values(trades, key, value).withColumn("_range", value_range(F.col("_value")))
    ranges = values.groupBy("_key", "_range").agg(F.count(F.lit(1)).alias("_c"), F.min("_value").alias("_low"), F.max("_value").alias("_high"))
    ranges = ranges.withColumn("_before", F.sum("_c").over(_upto("_key", order="_range")) - F.col("_c"))
    ranges = ranges.withColumn("_n", F.sum("_c").over(Window.partitionBy("_key"))).withColumn("_r", target_rank(F.col("_n"), resolution, offset))
    wanted = materialize(ranges.where("_before < _r and _before + _c >= _r").withColumnsRenamed({"_key": "_k", "_range": "_g"}))
    near = (F.col("_low") == F.col("_high")) | (F.col("_c") - 1 <= F.ceil(F.col("_n") / int(accuracy)))
    found = wanted.where(near).select(F.col("_k").alias(key), F.col("_n").alias("n_priced"), F.col("_high").alias(name))
    wide = materialize(wanted.where(~near))
    if not wide.limit(1).count():
        return found
    inside = join_per_key(values, wide, values["_key"], "_k", "inner", BROADCAST_ROWS, wide, "_n", "_k", null_safe=True).where("_range = _g")
    counted = inside.groupBy("_k", "_n", "_r", "_before", "_value").agg(F.count(F.lit(1)).alias("_c"))
    counted = counted.withColumn("_upto", F.col("_before") + F.sum("_c").over(_upto("_k", order="_value")))
    exact = counted.where("_upto >= _r and _upto - _c < _r").select(F.col("_k").alias(key), F.col("_n").alias("n_priced"), F.col("_value").alias(name))
    return found.unionByName(exact)


def depth_from_top(n: Column, resolution: int, offset: int) -> Column:
    """How many values lie at or above the cutoff rank of ``n`` values."""
    return n - target_rank(n, resolution, offset) + 1


def moving_cutoffs(prices: DataFrame, before: DataFrame, resolution: int, offset: int) -> DataFrame:
    """The cutoff of every collection after each of its deliveries.

    ``prices`` holds ``collection``, ``delivery``, ``price`` and ``copies``; rows with a
    NULL delivery came before all others.  Of these, the highest are enough if they
    include the result; ``before`` (``collection``, ``n_before``) gives their full
    number.  Returns ``collection``, ``delivery``, ``n_new``, ``n_seen`` and ``cutoff``,
    which is NULL when too few values were given.
    """
    counted = prices.groupBy("collection", "delivery", "price").agg(F.sum("copies").alias("copies"))
    counted = materialize(counted.withColumn("part", value_range(F.col("price"))))
    ranges = materialize(counted.groupBy("collection", "delivery", "part").agg(F.sum("copies").alias("copies")))
    sizes = ranges.where("delivery is not null").groupBy("collection", "delivery").agg(F.sum("copies").alias("n_new"))
    sizes = sizes.join(before, "collection", "left")
    seen = F.coalesce("n_before", F.lit(0)) + F.sum("n_new").over(_upto("collection", order="delivery"))
    sizes = sizes.select("collection", "delivery", "n_new", seen.alias("n_seen"))
    sizes = materialize(sizes.withColumn("depth", depth_from_top(F.col("n_seen"), resolution, offset)))

    # Of one delivery, no later cutoff lies below its highest values up to the greatest depth.
    deepest = sizes.groupBy("collection").agg(F.max("depth").alias("deepest"))
    above = F.sum("copies").over(_upto("collection", "delivery", order=F.desc("part"))) - F.col("copies")
    high = ranges.withColumn("above", above).join(deepest, "collection").where("above < deepest").drop("above", "deepest")
    # Every delivery meets all earlier ones of its collection in one task, so few blocks go
    # there, and only the block that holds the cutoff is looked at range by range.
    high = materialize(high.withColumn("block", F.shiftright("part", _BLOCK_BITS)))
    blocks = high.groupBy("collection", "delivery", "block").agg(F.sum("copies").alias("copies"))
    block = _reach(blocks, sizes.select("collection", "delivery", "depth"), "block", ["collection"])
    part = materialize(_reach(high, block, "part", ["collection", "block"]))

    wanted = part.select("collection", "part").distinct()
    values = counted.join(wanted, ["collection", "part"]).groupBy("collection", "part", "delivery", "price").agg(F.sum("copies").alias("copies"))
    found = _reach(values, part, "price", ["collection", "part"]).select("collection", "delivery", F.col("price").alias("cutoff"))
    return sizes.drop("depth").join(found, ["collection", "delivery"], "left")


def _reach(rows: DataFrame, wanted: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """For every delivery in ``wanted``, the ``value`` at its ``depth`` from the top of
    all ``rows`` delivered up to then, with the depth that is left inside it."""
    both = wanted.join(rows.withColumnRenamed("delivery", "since"), keys).where("since is null or since <= delivery")
    group = both.groupBy("collection", "delivery", "depth", value).agg(F.sum("copies").alias("copies"))
    upto = F.sum("copies").over(_upto("collection", "delivery", order=F.desc(value)))
    hit = group.withColumn("upto", upto).where("upto >= depth and upto - copies < depth")
    return hit.select("collection", "delivery", (F.col("depth") - F.col("upto") + F.col("copies")).alias("depth"), value)
