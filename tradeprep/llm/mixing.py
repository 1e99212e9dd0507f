"""Mix sources to target weights with a low-discrepancy schedule.

Every source gets a target number of words, dealt in blocks of ``BLOCK_WORDS``
words; its last block may be shorter, so every source meets its target.  The
schedule is a line of slots, one per block.  Slot ``i`` has the golden-ratio point
``i * phi mod 1``, and the rank of that point among all points, laid on the
cumulative block counts, names the source of the slot.  Ranks are a permutation, so
a source gets exactly as many slots as it has blocks, however few, and every stretch
of the schedule is mixed close to the targets.  The slots of a source are ranked and
take its blocks in turn.  The documents of a source, in a fixed shuffled order, form
a line of words that is cut into its blocks and may be gone through twice.

Ranks and word positions are running sums over two levels (within a bounded
chunk, then over chunk totals), so a source with most of the rows is spread
over many tasks.  Only built-in column functions are used.

A null text has no words; a null source is a source of its own, after all
others; documents without words are never taken; repeated rows are separate
documents; an empty table gives an empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeprep.llm.shared import free_name, stored, with_text_key

BLOCK_WORDS = 128
#: Rows ranked together by one window group.
CHUNK_ROWS = 1 << 16
WEIGHTS = (5, 2, 1)
#: Golden-ratio steps on a circle of 2**42 points; as the step is odd, no point comes twice.
_HALF = 1 << 21
_CIRCLE = _HALF**2
_STEP = int(_CIRCLE * (5**0.5 - 1) / 2) | 1

WORD_COUNT = r"coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0)"


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...], share: float, most: float) -> dict[str | None, float]:
    """Words to take from each source: ``share`` of all words dealt by weight,
    at most ``most`` times a source's own words, with any excess dealt again
    among the others.  Weights repeat over the sources in code point order,
    null last."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), list(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        if not full:
            return target | {s: unit * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ = [s for s in open_ if s not in full]
        left = max(left, 0.0)
    return target


def _ranked(rows: DataFrame, groups: list[str], chunk: Column, order: str, rank: str) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 by ``order`` within ``groups``.  ``chunk``
    grows with ``order`` and bounds how many rows one window holds."""
    rows = rows.withColumn("chunk", chunk)
    totals = rows.groupBy(*groups, "chunk").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*groups).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)  # a row per chunk, so few
    totals = totals.select(*groups, "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*groups, "chunk").orderBy(order)) - 1
    placed = rows.withColumn("within", within).join(totals, [*groups, "chunk"])
    return placed.withColumn(rank, F.col("before") + F.col("within")).drop("chunk", "before", "within")


def schedule(spark: SparkSession, words: list[int]) -> DataFrame:
    """Slots (``slot``, ``source_no``, ``rank``) of all blocks that ``words`` of each source fill."""
    blocks = [-(-n // BLOCK_WORDS) for n in words] or [0]
    first = F.array(*(F.lit(sum(blocks[:i])).cast("long") for i in range(len(blocks))))
    width = -(-_CIRCLE // max(1, -(-sum(blocks) // CHUNK_ROWS)))
    # The product of slot and step, in two halves so that it fits 64 bits.
    low, high = F.col("slot") % _HALF * _STEP, F.floor(F.col("slot") / _HALF) * _STEP % _HALF * _HALF
    points = spark.range(sum(blocks)).withColumnRenamed("id", "slot").withColumn("point", (low + high) % _CIRCLE)
    line = _ranked(points, [], F.floor(F.col("point") / width), "point", "place")
    line = line.withColumn("source_no", F.size(F.filter(first, lambda at: at <= F.col("place"))) - 1)
    line = _ranked(line.select("slot", "source_no"), ["source_no"], F.floor(F.col("slot") / CHUNK_ROWS), "slot", "rank")
    return line.select("slot", "source_no", "rank")


def lay_out(docs: DataFrame, rows: int) -> DataFrame:
    """``docs`` (``doc_id``, ``source_no``, ``size``) with ``start``, the place of
    each document's first word in its source's shuffled line, and a unique
    (``source_no``, ``chunk``, ``place``)."""
    chunks = max(1, -(-rows // CHUNK_ROWS))
    shuffled = docs.withColumn("spot", F.xxhash64("doc_id", "size", F.lit("mix")))
    shuffled = shuffled.withColumn("chunk", F.pmod(F.col("spot"), F.lit(chunks)))
    totals = shuffled.groupBy("source_no", "chunk").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_no", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("source_no", "chunk").orderBy("spot", "doc_id", "size")
    upto = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = shuffled.withColumn("place", F.row_number().over(order)).withColumn("start", upto - F.col("size"))
    return placed.join(totals, ["source_no", "chunk"]).withColumn("start", F.col("before") + F.col("start")).drop("before", "spot")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: int = 2) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (``doc_id``, ``text``, ``source``).

    Returns the documents with ``size``, ``source_size``, ``target`` and ``taken``
    words, plus their ``text_key`` (hash of the text), and the mix itself: for
    every slot in order the documents and the words (``first_word``, ``words``)
    that it takes.  The sources must be few enough to list.
    """
    spark = docs.sparkSession
    counted = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), F.expr(WORD_COUNT).cast("long").alias("size"))
    counted = stored(counted, "mix-sizes")
    totals = counted.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sizes = {r["source"]: r["size"] for r in totals}
    targets = source_targets(sizes, weights, share, most)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    known = [(i, s, sizes[s], float(targets[s]), math.ceil(targets[s])) for i, s in enumerate(names)]
    sources = F.broadcast(spark.createDataFrame(known, "source_no int, source string, source_size long, target double, due long"))
    named = counted.join(sources, counted["source"].eqNullSafe(sources["source"])).drop("source")
    placed = stored(lay_out(named, sum(r["rows"] for r in totals)), "mix-order")

    passes = placed.where("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
    passes = passes.withColumn("at", F.col("start") + F.col("pass") * F.col("source_size"))
    passes = passes.withColumn("end", F.least(F.col("at") + F.col("size"), "due")).where("at < end")
    pieces = passes.withColumn("rank", F.explode(F.sequence(F.floor(F.col("at") / BLOCK_WORDS), F.floor((F.col("end") - 1) / BLOCK_WORDS))))
    first = F.greatest(F.col("rank") * BLOCK_WORDS, F.col("at"))
    last = F.least((F.col("rank") + 1) * BLOCK_WORDS, "end")
    pieces = pieces.select("source_no", "chunk", "place", "doc_id", "text_key", "rank", (first - F.col("at")).alias("first_word"), (last - first).alias("words"))
    mix = pieces.join(schedule(spark, [due for *_, due in known]), ["source_no", "rank"])
    taken = mix.groupBy("source_no", "chunk", "place").agg(F.sum("words").alias("taken"))
    result = placed.join(taken, ["source_no", "chunk", "place"], "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    return (
        result.select("doc_id", "text_key", "size", "source_size", "target", "taken"),
        mix.select("slot", "doc_id", "text_key", "first_word", "words"),
    )


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """``docs`` as often as the mix takes them: a document appears once for every
    pass over its source that takes at least half of its words."""
    taken = mix_documents(docs)[0].where("size > 0")
    times = taken.withColumn("times", F.floor(F.col("taken") / F.col("size") + 0.5).cast("int"))
    name = free_name(docs, "_times")
    times = times.groupBy("doc_id", "text_key").agg(F.max("times").alias(name)).where(F.col(name) > 0)
    return with_text_key(docs, stored(times, "mix-times"), "inner").withColumn(name, F.explode(F.sequence(F.lit(1), name))).drop(name)


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_documents(docs)[0].drop("text_key")
