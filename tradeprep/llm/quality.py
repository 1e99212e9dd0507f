"""Quality classifier: a factorisation machine over whole texts.

A text becomes the frequencies of its hashed words, statistics of its structure
(shares of capitals, digits, symbols and separators, word lengths, repetition),
its length, and numeric metadata columns if any are named.  A missing or infinite
metadata value says nothing, neither good nor bad.  The model adds a weight per feature and a low-rank weight per
pair of features.  All pairs are scored in time linear in the features by the
identity  sum_{i<j} <v_i, v_j> x_i x_j = (|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2) / 2.

The model is fitted on at most ``FIT_ROWS`` labelled texts and then scores every
text where it lies.  Null and empty texts have all features at zero words and
get a score like any other.  Without labels of both kinds every text scores the
share of label 1, or 0.5 without labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeprep.llm.labelled import fold, labelled_texts
from tradeprep.llm.shared import free_name
from tradeprep.llm.words import SPACED, pieces, split_words, text_bytes

FIT_ROWS = 8000
#: Text bytes turned into features at a time; several arrays of eight times that size are held.
FEATURE_BYTES = 1 << 20
WORD_BUCKETS = 256
FACTORS = 6
KEEP_SCORE = 0.3

_BYTE_CLASSES = np.zeros((5, 256), dtype=bool)
_BYTE_CLASSES[0, 65:91] = True  # capitals
_BYTE_CLASSES[1, 48:58] = True  # digits
_BYTE_CLASSES[2, [ord(c) for c in "!?#$%&*+<=>@\\^_~"]] = True  # symbols
_BYTE_CLASSES[3, [ord(c) for c in "|/[]{}();:\t"]] = True  # separators
_BYTE_CLASSES[4, [10]] = True  # line ends
STRUCTURE = len(_BYTE_CLASSES) + 5


def features(rows: pa.RecordBatch, metadata: tuple[str, ...] = ()) -> np.ndarray:
    """One row per ``text``: structure statistics, hashed word frequencies, then ``metadata``."""
    column = rows.column("text")
    n = len(column)
    raw, bounds = text_bytes(column)
    length = np.maximum(np.diff(bounds), 1)
    words = split_words(column, SPACED)
    count = np.maximum(words.counts, 1)
    out = np.zeros((n, STRUCTURE + WORD_BUCKETS), dtype=np.float32)
    for i, inside in enumerate(_BYTE_CLASSES):
        upto = np.concatenate([[0], np.cumsum(inside[raw])])
        out[:, i] = np.sqrt((upto[bounds[1:]] - upto[bounds[:-1]]) / length)
    at = len(_BYTE_CLASSES)
    owner = words.text
    out[:, at] = np.log1p(words.counts) / 5
    out[:, at + 1] = np.bincount(owner, words.end - words.start, n) / count / 10
    again = np.zeros(len(words.hash), dtype=bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (owner[1:] == owner[:-1])
    out[:, at + 2] = np.sqrt(np.bincount(owner, again, n) / count)
    distinct = np.unique((owner.astype(np.uint64) << np.uint64(40)) | (words.hash >> np.uint64(24)))
    out[:, at + 3] = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=n) / count
    out[:, at + 4] = words.counts == 0
    bucket = owner * WORD_BUCKETS + (words.hash % np.uint64(WORD_BUCKETS)).astype(np.int64)
    out[:, STRUCTURE:] = np.bincount(bucket, minlength=n * WORD_BUCKETS).reshape(n, WORD_BUCKETS) / count[:, None]
    known = [rows.column(name).cast(pa.float64()).to_numpy(zero_copy_only=False) for name in metadata]
    known = [np.where(np.isfinite(v), np.sign(v) * np.log1p(np.abs(v)), np.nan) for v in known]
    return np.column_stack([out, *known]).astype(np.float32)


@dataclass
class FactorisationMachine:
    """``bias`` + linear ``weights`` + pairwise ``factors`` over scaled features."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    metadata: tuple[str, ...] = ()

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.nan_to_num(np.clip((x - self.centre) / self.scale, -4, 4))

    def margins(self, z: np.ndarray) -> np.ndarray:
        pairs = ((z @ self.factors) ** 2 - (z**2) @ (self.factors**2)).sum(axis=1) / 2
        return self.bias + z @ self.weights + pairs

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(self.scaled(x)), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 0.02, decay: float = 2e-3) -> FactorisationMachine:
    """Fit by Adam on the logistic loss with weight decay."""
    width, share = x.shape[1], float(np.mean(y)) if len(y) else 0.5
    if share in (0.0, 1.0) or not len(y):
        flat = np.log((share * len(y) + 0.5) / ((1 - share) * len(y) + 0.5))
        return FactorisationMachine(flat, np.zeros(width), np.zeros((width, FACTORS)), np.zeros(width), np.ones(width))
    known = np.ma.masked_invalid(x)
    centre, scale = known.mean(axis=0).filled(0), known.std(axis=0).filled(0) + 1e-3
    # Words are many and each says little: their weight starts below that of the structure.
    scale[STRUCTURE : STRUCTURE + WORD_BUCKETS] *= 6
    model = FactorisationMachine(0.0, np.zeros(width), np.random.default_rng(7).normal(0, 0.01, (width, FACTORS)), centre, scale)
    z = model.scaled(x)
    first = [np.zeros(1), np.zeros(width), np.zeros((width, FACTORS))]
    second = [np.zeros(1), np.zeros(width), np.zeros((width, FACTORS))]
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(model.margins(z), -30, 30))) - y) / len(y)
        pair = z.T @ (error[:, None] * (z @ model.factors)) - ((z**2).T @ error)[:, None] * model.factors
        slopes = [np.array([error.sum()]), z.T @ error + decay * model.weights, pair + decay * model.factors]
        moves = []
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            moves.append(rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8))
        model.bias -= float(moves[0][0])
        model.weights -= moves[1]
        model.factors -= moves[2]
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, metadata: tuple[str, ...] = ()) -> FactorisationMachine:
    """Fit on at most ``rows`` labelled texts (``labels``: ``doc_id``, ``quality``) and
    their numeric columns ``metadata``."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", FEATURE_BYTES):
                found = [row.tobytes() for row in features(piece, metadata)]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("label"), pa.array(found, pa.binary())], ["doc_id", "label", "x"])

    sample = labelled_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), labels, "quality", rows, metadata)
    got = sample.mapInArrow(featurise, "doc_id long, label int, x binary").limit(rows).collect()
    got.sort(key=lambda r: (r["doc_id"], r["x"]))
    x = np.stack([np.frombuffer(r["x"], np.float32) for r in got]) if got else np.zeros((0, STRUCTURE + WORD_BUCKETS + len(metadata)))
    model = fit(x.astype(np.float64), np.array([float(r["label"] == 1) for r in got]))
    return replace(model, metadata=metadata)


def with_quality(docs: DataFrame, model: FactorisationMachine, column: str = "quality_score") -> DataFrame:
    """``docs`` with the score (0 to 1) of every ``text`` in ``column``, which replaces
    an earlier column of that name."""
    docs = docs.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", FEATURE_BYTES):
                scores = pa.array(model.score(features(piece, model.metadata)).astype(np.float64))
                yield pa.RecordBatch.from_arrays([*piece.columns, scores], [*piece.schema.names, column])

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField(column, T.DoubleType())]))


def keep_good(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` that a model fitted on the labelled ones does not reject."""
    score = free_name(docs, "_quality")
    return with_quality(docs, train(docs, labels, metadata=metadata), score).where(F.col(score) >= KEEP_SCORE).drop(score)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learnt outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "n_chars")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), metadata=("n_chars",))
    scored = with_quality(docs, model, "score")
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
