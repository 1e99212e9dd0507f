"""Find benchmark passages in documents by winnowing.

A text's fingerprints are the smallest hash of ``GRAM`` words in every run of
``SPAN`` consecutive grams.  Two texts that share GRAM + SPAN - 1 = 13 words in a
row share a fingerprint, so no shared window of 13 words is missed.  The
fingerprints of all benchmark items set bits in a bitmap of fixed size, which
every task holds.  Where a document's fingerprint meets a set bit, the hit is
extended: each 13-word window around it is emitted and joined, word for word,
with the windows of the items.

An item of fewer than 13 words is one window; such short windows are found by
the hash of their whole length instead.  Null and empty texts have no words and
no hits.  Rows that repeat a document get equal results; rows with one
``doc_id`` and different texts are judged apart.  An empty benchmark hits
nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeprep.llm.bitmaps import BITS, build_bitmap, in_bitmap
from tradeprep.llm.shared import drop_texts, stored
from tradeprep.llm.words import ALPHANUMERIC, Words, gram_hashes, pieces, split_words

WINDOW, GRAM = 13, 8
SPAN = WINDOW - GRAM + 1


def winnow(grams: np.ndarray, span: int) -> np.ndarray:
    """Places of the smallest hash of every ``span`` consecutive ``grams``."""
    if len(grams) < span:
        return np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(grams, span)
    return np.unique(runs.argmin(axis=1) + np.arange(len(runs)))


def _window_text(words: Words, first: int, size: int) -> str:
    return " ".join(words.data[a:b].tobytes().decode() for a, b in zip(words.start[first : first + size], words.end[first : first + size]))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every item with its fingerprints' bits."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            words = split_words(piece.column("text"), ALPHANUMERIC)
            rows = []
            for item, a, b in zip(piece.column("item_id").to_pylist(), words.first[:-1], words.first[1:]):
                size = min(WINDOW, int(b - a))
                grams = gram_hashes(words.hash[a:b], GRAM if size == WINDOW else max(size, 1))
                for at in range(a, b - size + 1) if size else ():
                    own = grams[at - a : at - a + SPAN] if size == WINDOW else grams
                    rows.append((item, size, _window_text(words, at, size), int(own.min() % np.uint64(BITS))))
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["item_id", "size", "window", "bit"])


def _finder(bits: np.ndarray, short: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    known = partial(in_bitmap, bits)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits_type = pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32()), ("window", pa.string())]))
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = split_words(piece.column("text"), ALPHANUMERIC)
                owner = words.text
                hits: list[list[tuple[int, int, str]]] = [[] for _ in range(piece.num_rows)]

                def add(starts: np.ndarray, size: int) -> None:
                    inside = (starts >= 0) & (starts + size <= len(owner))
                    starts = starts[inside]
                    starts = starts[owner[starts] == owner[starts + size - 1]]
                    for at in starts.tolist():
                        i = owner[at]
                        hits[i].append((at - int(words.first[i]), size, _window_text(words, at, size)))

                grams = gram_hashes(words.hash, GRAM)
                marks = np.flatnonzero(known(grams))
                # Only grams that a winnowed window could have chosen: the smallest of some run around them.
                around = np.unique((marks[:, None] - np.arange(SPAN)).ravel()) if len(marks) else marks
                around = around[(around >= 0) & (around + SPAN <= len(grams))]
                if len(around):
                    runs = np.lib.stride_tricks.sliding_window_view(grams, SPAN)[around]
                    add(around[known(runs.min(axis=1))], WINDOW)
                for size in short:
                    add(np.flatnonzero(known(gram_hashes(words.hash, size))), size)
                columns = [piece.column("doc_id"), piece.column("text_key"), pa.array(words.counts, pa.int64()), pa.array(hits, hits_type)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_words", "hits"])

    return find


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Judge every document (``doc_id``, ``text``) against the ``items``
    (``item_id``, ``text``): one row per document with ``text_key`` (the hash of
    its text), ``n_words``, ``n_hit`` words inside shared windows, and the
    ``items`` found, as a sorted array of strings."""
    windows = stored(
        items.select(F.col("item_id").cast("long"), "text").mapInArrow(_item_windows, "item_id long, size int, window string, bit long"), "benchmark-windows"
    )
    short = [r["size"] for r in windows.where(F.col("size") < WINDOW).select("size").distinct().collect()]
    found = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _finder(build_bitmap(windows, F.col("bit")), sorted(short)),
        "doc_id long, text_key long, n_words long, hits array<struct<start:int,size:int,window:string>>",
    )
    found = stored(found, "benchmark-hits")

    document = ["doc_id", "text_key"]
    hits = found.where(F.size("hits") > 0).dropDuplicates(document).select(*document, F.inline("hits"))
    known = windows.select("window", "item_id").distinct()
    shared = stored(hits.join(known, "window").select(*document, "start", "size", "item_id"), "benchmark-shared")
    spans = shared.select(*document, "start", (F.col("start") + F.col("size")).alias("stop")).distinct()
    earlier = Window.partitionBy(*document).orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("stop") - F.greatest("start", F.coalesce(F.max("stop").over(earlier), F.lit(0)))
    hit_words = spans.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy(*document).agg(F.sum("fresh").alias("n_hit"))
    hit_items = shared.select(*document, F.col("item_id").cast("string")).distinct().groupBy(*document)
    hit_items = hit_items.agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    verdicts = hit_words.join(hit_items, hit_words["doc_id"].eqNullSafe(hit_items["doc_id"]) & (hit_words["text_key"] == hit_items["text_key"]))
    verdicts = verdicts.select(hit_words["doc_id"].alias("_doc"), hit_words["text_key"].alias("_key"), "n_hit", "items")
    same = found["doc_id"].eqNullSafe(verdicts["_doc"]) & (found["text_key"] == verdicts["_key"])
    return found.drop("hits").join(verdicts, same, "left").select(
        *document, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """At least a twentieth of the document's words are shared."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``items`` contaminate."""
    bad = find_contamination(docs, items).where(is_contaminated()).select("doc_id", "text_key").distinct()
    return drop_texts(docs, stored(bad, "contaminated"))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and benchmark items shared by every document with the benchmark."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = find_contamination(docs, items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )
