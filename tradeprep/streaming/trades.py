"""Structured Streaming versions of pricing and of the activity counts.

Trade parts arriving in a folder are read as a file stream with a declared
schema, so no part is listed twice and progress lives in a checkpoint folder.
Every query here survives a stop: a restart on the same checkpoint resumes at
the first unprocessed part, and the sinks are exactly-once.

* ``stream_convert_to_usd`` appends priced rows through the Parquet file sink,
  whose metadata log lists only committed files; reading the sink folder back
  with ``spark.read.parquet`` shows each row once.
* ``stream_collection_activity`` keeps running per-collection counts in the
  state store.  Each micro-batch writes its updated collections to its own
  batch folder (replaced if the batch is replayed), and the current table is
  the latest row per collection.

Trimming and the release of active collections are in ``deliveries``.

Lateness never drops a row: there is no watermark, and the only state is one
bounded row per collection (counts and its set of weeks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeprep.operators.rates import convert_to_usd
from tradeprep.operators.sizing import broadcast_if_small


def read_trade_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Trade parts under ``source_dir`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def run_until_caught_up(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_convert_to_usd(
    trades: DataFrame,
    rates: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    broadcast_max_rows: int = 2_000_000,
    run: bool = True,
) -> DataFrame:
    """Price a trade stream against a static rate table and append the rows.

    The rate table is joined as a broadcast (after its size check); its rows
    are the same as in the batch build, so the rows appended over the whole
    stream equal ``convert_to_usd`` on all parts.  With ``run`` the query
    processes everything available and stops; the sink folder is returned as
    a batch DataFrame.
    """
    static = broadcast_if_small(rates, broadcast_max_rows)
    priced = convert_to_usd(trades, static, broadcast_max_rows=broadcast_max_rows)
    writer = (
        priced.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    if run:
        run_until_caught_up(writer)
    return trades.sparkSession.read.schema(priced.schema).parquet(sink_path)


def _replace_batch_folder(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def latest_per_key(batches: DataFrame, key: str, value_columns: list[str]) -> DataFrame:
    """Latest row of every key over batch folders, by batch id.

    ``max_by`` is an ordinary aggregate, so a key present in many batches is
    reduced partially in every task.
    """
    latest = batches.groupBy(key).agg(
        F.max_by(F.struct(*value_columns), F.col("batch_id")).alias("_latest")
    )
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in value_columns])


def stream_collection_activity(
    trades: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    run: bool = True,
) -> DataFrame:
    """Running ``(collection, n_trades, active_weeks, last_trade)`` per collection.

    A streaming aggregation in update mode: the state store keeps each
    collection's count, its set of distinct non-NULL weeks (at most one entry
    per week) and its latest trade time, and partial aggregation inside every
    micro-batch shrinks a large collection before the shuffle.
    """
    activity = trades.groupBy("collection").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.size(F.collect_set("week_start")).cast("bigint").alias("active_weeks"),
        F.max("timestamp").alias("last_trade"),
    )
    writer = (
        activity.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, batch_id: _replace_batch_folder(df, sink_path, batch_id))
    )
    if run:
        run_until_caught_up(writer)
    return read_collection_activity(trades.sparkSession, sink_path)


def read_collection_activity(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current activity table from the batch folders of ``stream_collection_activity``."""
    batches = spark.read.parquet(sink_path)
    return latest_per_key(batches, "collection", ["n_trades", "active_weeks", "last_trade"])
