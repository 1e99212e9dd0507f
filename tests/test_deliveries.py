"""Streamed trimming and release against a plain month-by-month recomputation."""

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from oracle import spark_rows
from pyspark.sql import functions as F

from tradeprep import jobs
from tradeprep.config import BuildConfig
from tradeprep.operators.cutoffs import exact_cutoffs
from tradeprep.operators.filters import keep_active_collections
from tradeprep.operators.rates import convert_to_usd, normalize_rates
from tradeprep.streaming import deliveries
from tradeprep.streaming.trades import read_trade_stream


def plain_trim(priced, config):
    """The kept rows and the cutoff history, one month after the other."""
    rows = priced.withColumn("_m", F.date_format(F.timestamp_seconds(F.unix_seconds("timestamp")), "yyyy-MM")).collect()
    columns, seen, kept, history = priced.columns, defaultdict(list), [], Counter()
    for month in sorted({r["_m"] for r in rows if r["_m"]}):
        new = [r for r in rows if r["_m"] == month and r["price_usd"] is not None]
        for r in new:
            seen[r["collection"]].append(r["price_usd"])
        cut = {c: sorted(p)[max(1, -(-len(p) * config.quantile_offset // config.quantile_resolution)) - 1] for c, p in seen.items() if c}
        stay = [r for r in new if r["price_usd"] <= min(config.max_price_usd, cut.get(r["collection"], float("inf")))]
        kept += [tuple(r[c] for c in columns) for r in stay]
        count, left = Counter(r["collection"] for r in new), Counter(r["collection"] for r in stay)
        history.update((f"{month}-01", c, n, len(seen[c]), cut[c], n - left[c]) for c, n in count.items() if c)
    return Counter(kept), history


def take(spark, parts, root, schema, rates, config, files):
    stream = read_trade_stream(spark, parts, schema, max_files_per_trigger=files)
    deliveries.take_deliveries(convert_to_usd(stream, rates), root, config)


@pytest.fixture(scope="module")
def inputs(spark, sf01):
    trades = spark.read.parquet(os.path.join(sf01, "nft_trades.parquet"))
    return trades, normalize_rates(spark.read.parquet(os.path.join(sf01, "eth_usd_daily_raw.parquet"))).cache()


def test_deliveries_in_any_batches_with_restarts(spark, inputs, monkeypatch):
    # A low cutoff and nothing to spare make the stream read earlier prices again.
    monkeypatch.setattr(deliveries, "SPARE", 1)
    config = BuildConfig(quantile_offset=700, max_price_usd=20_000.0)
    trades, rates = inputs
    priced = convert_to_usd(trades, rates)
    root = tempfile.mkdtemp(prefix="tradeprep-deliveries-")
    month = F.date_format(F.timestamp_seconds(F.unix_seconds("timestamp")), "yyyy-MM")
    for i, upto in enumerate(["2021-06", "2022-01", "9999"]):
        low = ["", "2021-06", "2022-01"][i]
        part = trades.where((month > low) & (month <= upto) if i else month.isNull() | (month <= upto))
        part.repartition(3 + i).write.parquet(os.path.join(root, "parts", f"arrival-{i}"))
        take(spark, os.path.join(root, "parts"), os.path.join(root, "state"), trades.schema, rates, config, files=2)
    state = os.path.join(root, "state")
    take(spark, os.path.join(root, "parts"), state, trades.schema, rates, config, files=2)  # nothing new
    assert len(deliveries._steps(spark, state)) == 3
    assert spark.read.parquet(os.path.join(state, "read-again", "step=3")).count() > 0
    kept, history = plain_trim(priced, config)
    trimmed = deliveries.read_trimmed(spark, state, priced.schema)
    assert Counter(map(tuple, trimmed.collect())) == kept
    got = deliveries.read_cutoff_history(spark, state)
    assert Counter((str(r["delivery"]), *r[1:]) for r in got.collect()) == history
    released = deliveries.read_released(spark, state, priced.schema)
    assert spark_rows(released) == spark_rows(keep_active_collections(trimmed))
    # A step cut short is done again from the one before it.
    os.remove(os.path.join(state, "steps", "3.json"))
    deliveries.settle(spark, state, priced.schema, config)
    trimmed = deliveries.read_trimmed(spark, state, priced.schema)
    assert Counter(map(tuple, trimmed.collect())) == kept
    assert spark_rows(deliveries.read_released(spark, state, priced.schema)) == spark_rows(keep_active_collections(trimmed))


def test_late_trades_count_with_the_next_delivery(spark, inputs):
    trades, rates = inputs
    root = tempfile.mkdtemp(prefix="tradeprep-late-")
    some = trades.where("collection is not null").orderBy(F.desc("timestamp"), "tx_hash", "log_index")
    priced = convert_to_usd(some, rates).where("price_usd is not null and usd_eth_rate is not null").limit(3)
    for i in range(2):  # the same trades arrive twice
        priced.select(*trades.columns).write.parquet(os.path.join(root, "parts", f"arrival-{i}"))
        take(spark, os.path.join(root, "parts"), os.path.join(root, "state"), trades.schema, rates, BuildConfig(), files=9)
    history = deliveries.read_cutoff_history(spark, os.path.join(root, "state")).groupBy("delivery").agg(F.sum("n_new").alias("n")).orderBy("delivery").collect()
    assert sum(r["n"] for r in history) == 2 * priced.count() and len(history) >= 2


@pytest.mark.parametrize("most", [2_000_000, 0])
def test_release_does_not_gather_a_collection_in_one_task(spark, monkeypatch, tmp_path, most):
    plans, write = {}, deliveries._write

    def watched(rows, root, name, step):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        return write(rows, root, name, step)

    monkeypatch.setattr(deliveries, "_write", watched)
    rows = [("busy", w, w) for w in range(1, 10)] + [("busy", None, 0), ("quiet", 1, 1), ("quiet", 1, 2), (None, 1, 3)]
    trades = spark.createDataFrame(rows, "collection string, w int, n int").select("collection", F.make_date(F.lit(2024), "w", F.lit(1)).alias("week_start"), "n")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")  # as if the stored weeks were a large table
    try:
        deliveries._release(trades, trades.select("collection", "week_start").limit(0), trades.limit(0), str(tmp_path), 1, BuildConfig(broadcast_max_rows=most))
    finally:
        spark.conf.unset(threshold)
    read = lambda name: Counter(r["collection"] for r in spark.read.parquet(f"{tmp_path}/{name}/step=1").collect())
    assert read("released") == {"busy": 10} and read("waiting") == {"quiet": 2}
    for name in ("released", "waiting"):
        assert "BroadcastHashJoin" in plans[name]
        assert most == 0 or "SortMergeJoin" not in plans[name]


def test_last_cutoffs_equal_the_batch_cutoffs(spark, sf001):
    history = jobs.collection_cutoff_history(spark, sf001)
    last = history.groupBy("collection").agg(F.max_by(F.struct("n_seen", "local_p999"), "delivery").alias("l")).select("collection", "l.*")
    trades = convert_to_usd(jobs.read_trades(spark, sf001), normalize_rates(jobs.read_quotes(spark, sf001)))
    assert spark_rows(last) == spark_rows(exact_cutoffs(trades).where("collection is not null"))
    trimmed = jobs.stream_trim_price_outliers(spark, sf001)
    assert spark_rows(jobs.stream_prepare_trades(spark, sf001)) == spark_rows(keep_active_collections(trimmed))
