"""Trim and release trades as monthly deliveries arrive.

A stream stores arriving priced trades as they come.  Once it has caught up, every
delivery that is new is settled: all trades of one UTC month belong to one delivery,
however many files or micro-batches brought them.  A trade whose month was settled
before counts with the next delivery.

Settling judges a delivery's trades by the cutoff of their collection's prices up to
and including that delivery.  Cutoffs need only the highest prices of a collection, so
a table of these and the number of prices is carried on.  When prices have fallen so far
that this table does not reach down to a cutoff, the collection's earlier prices are
read again.

Trades that pass wait until their collection has been active in enough weeks.  Then
all of them are released, and later ones at once.

Each settling is a step with its own folder, and ends with a small file that says how
far it came.  A step that was cut short has no such file and is done again from the
step before, so nothing is lost or doubled.  Only the latest step's state is read.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tradeprep.config import BuildConfig
from tradeprep.functions.dates import utc_day
from tradeprep.operators.joins import join_per_key
from tradeprep.operators.ranks import depth_from_top, moving_cutoffs, value_range
from tradeprep.operators.sizing import broadcast_if_small, materialize
from tradeprep.sources.tables import CODEC, read_text, write_text
from tradeprep.streaming.trades import run_until_caught_up

#: Highest prices carried on, as a multiple of those that the present cutoff needs.
SPARE = 4

HISTORY = "delivery date, collection string, n_new long, n_seen long, local_p999 double, n_removed long"
_TOP = "collection string, price double, copies long"
_COUNTS = "collection string, n_before long, lowest double"
_WEEKS = "collection string, week_start date"


def take_deliveries(priced: DataFrame, root: str, config: BuildConfig = BuildConfig()) -> None:
    """Read everything that ``priced`` (a stream of trades in USD) has new, and settle it."""

    def store(batch: DataFrame, batch_id: int) -> None:
        price = F.col("price_usd")
        batch.where(price.isNotNull() & ~F.isnan(price)).write.mode("overwrite").option("compression", CODEC).parquet(f"{root}/arrived/batch_id={batch_id}")

    run_until_caught_up(priced.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(store))
    settle(priced.sparkSession, root, priced.schema, config)


def _steps(spark: SparkSession, root: str) -> list[dict]:
    """What each finished step noted, in order."""
    found: list[dict] = []
    while text := read_text(spark, f"{root}/steps/{len(found) + 1}.json"):
        found.append(json.loads(text))
    return found


def _read(spark: SparkSession, root: str, name: str, schema: StructType | str, steps: range) -> DataFrame:
    """The rows of table ``name`` that the ``steps`` wrote."""
    paths = [f"{root}/{name}/step={step}" for step in steps]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _write(rows: DataFrame, root: str, name: str, step: int) -> DataFrame:
    path = f"{root}/{name}/step={step}"
    rows.write.mode("overwrite").option("compression", CODEC).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_trimmed(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All trades that passed the cutoff of their delivery and the cap."""
    return _read(spark, root, "trimmed", schema, range(1, len(_steps(spark, root)) + 1))


def read_released(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All trades of collections that were active enough when the last delivery was settled."""
    return _read(spark, root, "released", schema, range(1, len(_steps(spark, root)) + 1))


def read_cutoff_history(spark: SparkSession, root: str) -> DataFrame:
    """The cutoff of every collection and delivery, with the prices behind it."""
    return _read(spark, root, "history", HISTORY, range(1, len(_steps(spark, root)) + 1))


def settle(spark: SparkSession, root: str, schema: StructType, config: BuildConfig = BuildConfig()) -> None:
    """Settle all trades that arrived since the last finished step."""
    done = _steps(spark, root)
    last = done[-1] if done else {"batch": -1, "delivery": None}
    step, before = len(done) + 1, range(len(done), len(done) + 1) if done else range(0)
    arrived = spark.read.schema(StructType([*schema, StructField("batch_id", LongType())])).parquet(f"{root}/arrived")
    fresh = arrived.where(F.col("batch_id") > last["batch"])
    newest = fresh.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return
    month = F.trunc(utc_day(fresh, "timestamp"), "month")
    if last["delivery"]:
        month = F.greatest(month, F.add_months(F.lit(last["delivery"]).cast("date"), 1))
    columns = [F.col(f"`{c}`") for c in schema.names]
    fresh = fresh.select(*columns, month.alias("_delivery"))

    known = _read(spark, root, "counts", _COUNTS, before)
    cutoffs = _settle_cutoffs(fresh, _read(spark, root, "top", _TOP, before), known, arrived.where(F.col("batch_id") <= last["batch"]), root, step, config)
    trimmed = _trim(fresh, cutoffs, root, step, config).select(*columns)
    _release(trimmed, _read(spark, root, "weeks", _WEEKS, before), _read(spark, root, "waiting", schema, before), root, step, config)
    newest_delivery = fresh.agg(F.max("_delivery").cast("string")).first()[0]
    write_text(spark, f"{root}/steps/{step}.json", json.dumps({"batch": newest, "delivery": newest_delivery}))


def _priced(rows: DataFrame, delivery: str) -> DataFrame:
    one = F.lit(1).cast("long").alias("copies")
    return rows.where("collection is not null").select("collection", F.expr(delivery).alias("delivery"), F.col("price_usd").cast("double").alias("price"), one)


def _settle_cutoffs(fresh: DataFrame, top: DataFrame, known: DataFrame, earlier: DataFrame, root: str, step: int, config: BuildConfig) -> DataFrame:
    """Cutoffs of the new deliveries; also carries on the highest prices and the counts."""
    r, k = int(config.quantile_resolution), int(config.quantile_offset)
    new = _priced(fresh, "_delivery")
    old = top.select("collection", F.lit(None).cast("date").alias("delivery"), "price", "copies")
    counts = known.select("collection", "n_before")
    found = _write(moving_cutoffs(old.unionByName(new), counts, r, k), root, "cutoffs-first", step)
    # Prices that were left out lie below the lowest one carried on, so a cutoff there may be wrong.
    doubtful = found.join(known, "collection").where("cutoff is null or cutoff < lowest").select("collection").distinct()
    doubtful = _write(doubtful, root, "read-again", step)
    if doubtful.limit(1).count():
        short = broadcast_if_small(doubtful, config.broadcast_max_rows)
        old = old.join(short, "collection", "left_anti").unionByName(_priced(earlier, "cast(null as date)").join(short, "collection", "left_semi"))
        again = moving_cutoffs(old.unionByName(new).join(short, "collection", "left_semi"), counts, r, k)
        found = found.join(short, "collection", "left_anti").unionByName(again)
    cutoffs = _write(found, root, "cutoffs", step)

    seen = cutoffs.groupBy("collection").agg(F.max("n_seen").alias("n_seen")).join(counts, "collection", "full")
    seen = seen.select("collection", F.coalesce("n_seen", "n_before").alias("n_before"))
    prices = old.unionByName(new).groupBy("collection", "price").agg(F.sum("copies").alias("copies")).withColumn("part", value_range(F.col("price")))
    parts = prices.groupBy("collection", "part").agg(F.sum("copies").alias("copies"))
    above = F.expr("sum(copies) over (partition by collection order by part desc rows between unbounded preceding and current row) - copies")
    parts = parts.withColumn("above", above).join(seen, "collection")
    kept = parts.where(F.col("above") < SPARE * depth_from_top(F.col("n_before"), r, k)).select("collection", "part")
    top = _write(prices.join(kept, ["collection", "part"]).select("collection", "price", "copies"), root, "top", step)
    held = top.groupBy("collection").agg(F.min("price").alias("lowest"), F.sum("copies").alias("held")).join(seen, "collection")
    # Nothing lies below the lowest price of a collection that is carried on whole.
    lowest = F.when(F.col("held") < F.col("n_before"), F.col("lowest")).otherwise(F.lit(float("-inf")))
    _write(held.select("collection", "n_before", lowest.alias("lowest")), root, "counts", step)
    return cutoffs


def _trim(fresh: DataFrame, cutoffs: DataFrame, root: str, step: int, config: BuildConfig) -> DataFrame:
    """Store and return the new trades at or below their cutoff and the cap; note what went."""
    named = cutoffs.select(F.struct("collection", "delivery").alias("_of"), F.col("cutoff").alias("_cutoff"), "n_new")
    own = F.struct(F.col("collection").alias("collection"), F.col("_delivery").alias("delivery"))
    joined = join_per_key(fresh, named.select("_of", "_cutoff"), own, "_of", "left", config.broadcast_max_rows, named, "n_new", "_of")
    price = F.col("price_usd")
    kept = joined.where((price <= F.lit(float(config.max_price_usd))) & (F.col("_cutoff").isNull() | (price <= F.col("_cutoff"))))
    trimmed = _write(kept.drop("_of", "_cutoff"), root, "trimmed", step)
    left = trimmed.groupBy("collection", F.col("_delivery").alias("delivery")).agg(F.count(F.lit(1)).alias("n_kept"))
    history = cutoffs.join(left, ["collection", "delivery"], "left")
    removed = (F.col("n_new") - F.coalesce("n_kept", F.lit(0))).alias("n_removed")
    _write(history.select("delivery", "collection", "n_new", "n_seen", F.col("cutoff").alias("local_p999"), removed), root, "history", step)
    return trimmed


def _release(trimmed: DataFrame, weeks: DataFrame, waiting: DataFrame, root: str, step: int, config: BuildConfig) -> None:
    """Release the trades of active collections and keep the others waiting."""
    named = trimmed.where("collection is not null")
    weeks = _write(weeks.unionByName(named.select("collection", "week_start")).distinct(), root, "weeks", step)
    active = weeks.groupBy("collection").agg(F.count("week_start").alias("weeks")).where(F.col("weeks") >= int(config.min_active_weeks))
    active = materialize(active.select(F.col("collection").alias("_active")))
    pending = waiting.unionByName(named)
    sizes = pending.groupBy(F.col("collection").alias("_active")).agg(F.count(F.lit(1)).alias("n_rows"))
    for name, how in (("released", "left_semi"), ("waiting", "left_anti")):
        mine = join_per_key(pending, active, pending["collection"], "_active", how, config.broadcast_max_rows, sizes, "n_rows", "_active")
        _write(mine, root, name, step)
