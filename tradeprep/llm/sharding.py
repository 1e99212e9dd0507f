"""Contiguous shards of nearly equal bytes.

Rows are range-partitioned and sorted by the order columns.  Every partition
keeps running totals of bytes and rows while it streams through, the totals of
the partitions (one small row each) give every partition its global offset,
and the global byte line is cut at equal targets.  A row goes to the shard in
which the middle of its bytes falls, so shards are contiguous in the given
order and differ from the target by less than the largest row.

Nulls sort first; a null text has no bytes; equal and repeated rows are kept
and may fall on both sides of a cut; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeprep.llm.shared import stored


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, rows, total = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column("_size").to_numpy()
        before = np.cumsum(sizes) - sizes + total
        added = [np.full(len(sizes), part), np.arange(rows, rows + len(sizes)), before]
        names = batch.schema.names + ["_part", "_row", "_before"]
        yield pa.RecordBatch.from_arrays(batch.columns + [pa.array(a, pa.int64()) for a in added], names)
        rows, total = rows + len(sizes), total + int(sizes.sum())


def shard_by_bytes(rows: DataFrame, size: str, order_by: list[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's
    place in its shard, without gaps from 0).

    ``size`` is an SQL expression for the positive size of a row.  Columns of
    ``rows`` named ``shard`` or ``slot`` are replaced; all others stay.
    """
    rows = rows.drop("shard", "slot")
    # Whole rows travel as one column, so no name of theirs can clash.
    sized = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"), F.expr(size).cast("long").alias("_size"))
    order = [F.col(f"row.`{c}`") for c in order_by]
    ordered = sized.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = T.StructType([*sized.schema, *(T.StructField(c, T.LongType()) for c in ("_part", "_row", "_before"))])
    placed = stored(ordered.mapInArrow(_running_totals, schema), "shard-order")

    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_part").agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows_before"),
    )
    everything = placed.agg(F.sum("_size")).first()[0] or 1
    middle = (F.col("_bytes_before") + F.col("_before")) + F.col("_size") / 2
    shard = F.least(F.floor(middle * shards / everything), F.lit(shards - 1)).cast("int")
    cut = placed.join(F.broadcast(offsets), "_part").withColumn("shard", shard)
    cut = cut.withColumn("_row", F.col("_rows_before") + F.col("_row"))
    first = cut.groupBy("shard").agg(F.min("_row").alias("_first"))
    return cut.join(F.broadcast(first), "shard").select("row.*", "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard of 16, contiguous by ``doc_id``, with its size
    in bytes and the checksum of its text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = shard_by_bytes(docs, "size", ["doc_id", "text_crc32"], 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
