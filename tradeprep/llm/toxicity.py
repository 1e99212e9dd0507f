"""Toxicity by a weighted lexicon, matched with Aho-Corasick.

Texts are folded first: letter case, accents, look-alike letters of other
scripts and digits that stand for letters all map to one plain form, and
everything else that is not a letter becomes a space.  The lexicon holds whole
words and word beginnings, weighted by how much more often they occur in
texts labelled toxic than in others.  Phrases on the exception list cover the
entries inside them.  The matched weight per word and in total gives the score
through a logistic curve.

Lexicon and curve are learnt from at most ``FIT_ROWS`` labelled texts.  Null and
empty texts match nothing.  Without toxic labels nothing is in the lexicon and
every text scores low.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeprep.llm.labelled import fold as fold_of
from tradeprep.llm.labelled import labelled_texts

FIT_ROWS = 16000
MAX_ENTRIES = 5000
TOXIC_SCORE = 0.5
STEMS = range(4, 9)

#: Harmless phrases around words that can insult.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "stupid mistake of mine", "scum line", "good loser")

#: Letters that look like Latin ones, and digits and signs written for letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}


class _Folding(dict):
    """Character map of ``str.translate``, filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        plain = unicodedata.normalize("NFKD", char).lower()
        plain = "".join(LOOK_ALIKES.get(c, c) for c in plain if not unicodedata.combining(c) and unicodedata.category(c) != "Cf")
        # l and i are one letter, as 1 stands for both
        self[code] = "".join(c if c.isalpha() else " " for c in plain).replace("l", "i")
        return self[code]


_FOLDING = _Folding()


def folded(text: str | None) -> str:
    """``text`` in plain form, with single spaces around every word."""
    return f" {' '.join((text or '').translate(_FOLDING).split())} "


@dataclass
class Lexicon:
    """Entries begin with a space; those of whole words also end with one."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    curve: tuple[float, float, float] = (-4.0, 0.0, 0.0)
    _matcher: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_matcher": None}

    def matcher(self) -> ahocorasick.Automaton:
        if self._matcher is None:
            self._matcher = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                self._matcher.add_word(entry, (len(entry), weight))
            for phrase in self.exceptions:
                self._matcher.add_word(folded(phrase), (len(folded(phrase)), 0.0))
            self._matcher.make_automaton()
        return self._matcher

    def matched(self, text: str | None) -> tuple[float, int]:
        """Weight of the entries in the text, one per word, and its words."""
        plain = folded(text)
        words = plain.count(" ") - 1
        if not self.weights or not plain.strip():
            return 0.0, max(words, 0)
        best: dict[int, float] = {}
        covered: list[tuple[int, int]] = []
        for end, (length, weight) in self.matcher().iter(plain):
            start = end - length + 1
            if weight:
                best[start] = max(best.get(start, 0.0), weight)
            else:
                covered.append((start, end))
        if covered:
            best = {s: w for s, w in best.items() if not any(a <= s < b for a, b in covered)}
        return sum(best.values()), words

    def score(self, text: str | None) -> float:
        bias, total, rate = self.curve
        margin = bias + np.dot((total, rate), signals(*self.matched(text)))
        return 1 / (1 + math.exp(-min(30.0, max(-30.0, margin))))


def signals(weight: float, words: int) -> tuple[float, float]:
    """Matched weight, in total and per hundred words, on a log scale."""
    return math.log1p(weight), math.log1p(100 * weight / max(words, 20))


def _entries(text: str) -> set[str]:
    words = set(folded(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if len(w) > n}


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column("text")[at : at + 500].to_pylist(), batch.column("label")[at : at + 500].to_pylist()):
                counts[label == 1].update(_entries(text or ""))
            entries = list(counts[0].keys() | counts[1].keys())
            columns = [pa.array(entries, pa.string()), *(pa.array([c[e] for e in entries], pa.int64()) for c in counts)]
            yield pa.RecordBatch.from_arrays(columns, ["entry", "clean", "toxic"])


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a small ridge."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.05 * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3)
        w -= np.linalg.solve(curve, slope)
    return tuple(w)


def learn_lexicon(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn entries from three quarters of the labelled texts and the score
    curve from the rest (``labels``: ``doc_id``, ``toxic``)."""
    sample = labelled_texts(docs, labels, "toxic", rows)
    quarter = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(4)) == 0
    kinds = {r["label"]: r["count"] for r in sample.where(~quarter).groupBy("label").count().collect()}
    toxic, clean = kinds.get(1, 0), sum(n for label, n in kinds.items() if label != 1)
    counted = sample.where(~quarter).select("text", "label").mapInArrow(_count_entries, "entry string, clean long, toxic long")
    odds = F.log((F.col("toxic") / max(toxic, 1)) / ((F.col("clean") + 0.5) / (clean + 1)))
    found = counted.groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    found = found.where("toxic >= 4").withColumn("weight", odds).where("weight > 2")
    best = found.orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "entry").limit(MAX_ENTRIES).collect()
    lexicon = Lexicon({r["entry"]: r["weight"] for r in best}, exceptions)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [signals(*lexicon.matched(t.as_py())) for t in batch.column("text")]
            total, rate = zip(*got) if got else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(total, pa.float64()), pa.array(rate, pa.float64()), batch.column("label")], ["total", "rate", "label"])

    rest = sample.where(quarter).select("text", "label").mapInArrow(match, "total double, rate double, label int").collect()
    if best and any(r["label"] == 1 for r in rest) and any(r["label"] != 1 for r in rest):
        lexicon.curve = _fit_curve(np.array([[r["total"], r["rate"]] for r in rest]), np.array([float(r["label"] == 1) for r in rest]))
    return lexicon


def with_toxicity(docs: DataFrame, lexicon: Lexicon, column: str = "toxicity") -> DataFrame:
    """``docs`` with the score (0 to 1) of every ``text`` in ``column``, which replaces
    an earlier column of that name."""
    docs = docs.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([lexicon.score(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, column])

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField(column, T.DoubleType())]))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learnt outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = with_toxicity(docs, lexicon, "score")
    return scored.select("doc_id", (fold_of() == 0).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
