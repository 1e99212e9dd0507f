"""Draw the documents that are most like a target collection, by importance weights.

Word runs are hashed into buckets.  Counting both collections gives every bucket a
gain, the logarithm of how much more common it is in the target.  These gains lie in
one array, with which a second reading of the texts scores each document: its weight
is the mean gain of its runs.  Adding Gumbel noise to the weights and taking the
highest sums draws documents without replacement, in proportion to their weights.

The highest sums are found by a distributed radix sort from the lowest digit to the
highest.  Each pass counts the rows of every digit in every stretch of the current
order.  Running totals of these counts say where the rows of a stretch with one digit
go; there they keep their order.  After the last pass a row's place is its rank.  All
stretches are of bounded size, also when most rows have the same key.

Gains, weights and noise are thousandths, rounded down.  A null text has no words; a
document without runs weighs 0.  Documents with equal sums are drawn by smaller
``doc_id``, a null one first; of repeated rows with equal keys any may come first.  An
empty target makes rare buckets gain most; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeprep.llm.shared import split_texts, stored, with_text_key
from tradeprep.llm.words import ALPHANUMERIC, pieces, split_words

BUCKETS, RUN_WORDS, MIN_WORDS, SEED = 10_000, 1, 20, 2024
#: Bits of a digit, and rows of a stretch, in the radix sort.
DIGIT_BITS, STRETCH = 12, 1 << 20
#: Bytes of a run hashed together with others; the rest of a longer run is hashed alone.
_SHORT = 48


def _crc_steps() -> np.ndarray:
    """What each byte value adds to a CRC-32."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, np.uint32(0xEDB88320) ^ (steps >> 1), steps >> 1)
    return steps


_STEPS = _crc_steps()


def crc32_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``, one byte of all spans at a time."""
    lengths = end - start
    order = np.argsort(-lengths, kind="stable")
    start, lengths = start[order], lengths[order]
    state = np.full(len(start), 0xFFFFFFFF, np.uint32)
    for i in range(min(_SHORT, int(lengths.max(initial=0)))):
        live = int(np.searchsorted(-lengths, -i, side="left"))  # the spans longer than i
        old = state[:live]
        state[:live] = _STEPS[(old ^ data[start[:live] + i]) & 0xFF] ^ (old >> 8)
    out = np.empty(len(start), np.uint32)
    out[order] = ~state
    for i in range(int(np.searchsorted(-lengths, -_SHORT, side="left"))):
        out[order[i]] = zlib.crc32(data[start[i] : start[i] + lengths[i]].tobytes())
    return out


def run_buckets(column: pa.Array, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every run of 1 to ``longest`` words, and the words of each text."""
    words = split_words(column, ALPHANUMERIC)
    lengths = words.end - words.start
    # The words again with one space after each, so that every run is a span.
    end = np.cumsum(lengths + 1) - 1
    start = end - lengths
    line = np.full(int(end[-1]) + 1 if len(end) else 0, 32, np.uint8)
    line[np.repeat(start - words.start, lengths) + _places(words.start, lengths)] = words.data[_places(words.start, lengths)]
    text, found = words.text, []
    for n in range(1, longest + 1):
        first = np.flatnonzero(text[: len(text) - n + 1] == text[n - 1 :]) if len(text) >= n else np.zeros(0, np.int64)
        found.append((text[first], crc32_spans(line, start[first], end[first + n - 1]) % buckets))
    return np.concatenate([t for t, _ in found]), np.concatenate([b for _, b in found]), words.counts


def _places(start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every place of the spans, in order."""
    total = np.cumsum(lengths)
    return np.arange(int(total[-1]) if len(total) else 0) + np.repeat(start - (total - lengths), lengths)


def count_buckets(texts: DataFrame, buckets: int = BUCKETS, longest: int = RUN_WORDS) -> np.ndarray:
    """How many word runs of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                total += np.bincount(run_buckets(piece.column("text"), buckets, longest)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "runs"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():
        out[row["bucket"]] = row["runs"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more common each bucket is in ``target``."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratio = lambda s, t: (t + 1.0) * all_corpus / ((s + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = RUN_WORDS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, ``text_key`` (hash of the text),
    ``n_words``, ``n_features`` (word runs) and ``weight``."""
    gains = bucket_gains(count_buckets(docs, buckets, longest), count_buckets(target, buckets, longest))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                text, bucket, words = run_buckets(piece.column("text"), buckets, longest)
                runs = np.bincount(text, minlength=len(words))
                total = np.bincount(text, weights=gains[bucket], minlength=len(words)).astype(np.int64)
                columns = [pa.array(words), pa.array(runs), pa.array(total // np.maximum(runs, 1))]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("text_key"), *columns], ["doc_id", "text_key", "n_words", "n_features", "weight"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(score, "doc_id long, text_key long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """Noise in thousandths that depends on ``seed`` and ``doc_id`` only."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def radix_sort(rows: DataFrame, keys: list[tuple[str, int]], digit_bits: int = DIGIT_BITS, stretch: int = STRETCH) -> DataFrame:
    """``rows`` with ``place``, their place from 0 in ascending order of ``keys``: the
    names of columns of non-negative integers with their largest values, the most
    important key first.  The result is stored."""
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "radix-start")
    part = F.shiftright("place", 33)  # at first, a stretch is what one task wrote
    for key, largest in reversed(keys):
        for low in range(0, max(1, int(largest).bit_length()), digit_bits):
            digit = F.shiftright(F.col(key), low).bitwiseAND((1 << digit_bits) - 1)
            rows = stored(_counting_pass(rows.withColumns({"_part": part, "_digit": digit})), "radix-pass")
            part = F.floor(F.col("place") / stretch)
    return rows


def _counting_pass(rows: DataFrame) -> DataFrame:
    """Order ``rows`` by ``_digit``, those with the same one as before."""
    counts = rows.groupBy("_digit", "_part").agg(F.count("*").alias("n"))
    earlier = lambda by: by.rowsBetween(Window.unboundedPreceding, -1)
    digits = counts.groupBy("_digit").agg(F.sum("n").alias("n"))  # a row per value of a digit
    digits = digits.select("_digit", F.coalesce(F.sum("n").over(earlier(Window.orderBy("_digit"))), F.lit(0)).alias("_below"))
    within = F.coalesce(F.sum("n").over(earlier(Window.partitionBy("_digit").orderBy("_part"))), F.lit(0))
    offsets = counts.withColumn("_before", within).join(F.broadcast(digits), "_digit").drop("n")
    moved = rows.withColumn("_own", F.row_number().over(Window.partitionBy("_digit", "_part").orderBy("place")) - 1)
    moved = moved.join(offsets, ["_digit", "_part"]).withColumn("place", F.col("_below") + F.col("_before") + F.col("_own"))
    return moved.select(*(c for c in rows.columns if c not in ("_part", "_digit")))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``docs`` weighed against ``target`` (``text``), with the ``score`` that decides and
    the ``rank`` from 1 of the ``percent`` of documents drawn; others have none.

    Only documents of ``min_words`` words or more can be drawn.
    """
    weighed = stored(weigh(docs, target).withColumn("score", F.col("weight") + gumbel_noise(seed)), "importance")
    usable = weighed.where(F.col("n_words") >= min_words)
    size = usable.agg(*(f(c).alias(f"{n}_{c}") for c in ("score", "doc_id") for n, f in (("low", F.min), ("high", F.max))), F.count("*").alias("rows")).first()
    low, high = size["low_doc_id"] or 0, size["high_doc_id"] or 0
    keyed = usable.withColumns({"_down": F.lit(size["high_score"]) - F.col("score"), "_up": F.coalesce(F.col("doc_id") - low + 1, F.lit(0))})
    placed = radix_sort(keyed, [("_down", (size["high_score"] or 0) - (size["low_score"] or 0)), ("_up", high - low + 1)])
    rank = F.when(F.col("place") < percent * size["rows"] // 100, F.col("place") + 1).alias("rank")
    columns = ["doc_id", "text_key", "n_words", "n_features", "weight", "score"]
    others = weighed.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    return placed.select(*columns, rank).union(others)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10) -> DataFrame:
    """The drawn ``docs`` with all their columns.  Of repeated rows, all are kept if one is drawn."""
    drawn = stored(importance_ranks(docs, target, percent).where("rank is not null").select("doc_id", "text_key").distinct(), "drawn")
    return with_text_key(split_texts(docs, drawn)[1], drawn, "left_semi")


def document_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much every document resembles the benchmark, and the tenth drawn by that."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return importance_ranks(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
