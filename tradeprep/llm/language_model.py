"""Score texts with a word-pair language model held as a weighted automaton.

The model counts every word and every pair of neighbouring words of the
training texts; each text also ends in an end token, which starts the next.
As an automaton, every word is a state.  A seen pair is an arc that carries the
smoothed probability of the next word; any other word is reached by the state's
failure arc, whose weight leads to the probabilities of single words.  With
``c`` for counts and ``m`` for ``SMOOTHING``:

    arc      (c(u w) + m * p(w)) / (c(u) + m)
    failure  m / (c(u) + m), then p(w) = (c(w) + 0.5) / (N + 0.5 * (V + 1))

so the probabilities after any word add up to those of single words.

Neither counts nor model are ever in one place.  Texts are dealt into chunks.
A chunk sends its distinct words and pairs, packed and cut by hash range, to
the range's task, which adds up the counts of all chunks and answers each with
the totals for what it asked.  So every chunk gets exactly the part of the
automaton that its own texts pass through, and goes through them once from left
to right.

Null and empty texts consist of the end token alone.  Repeated rows count and
are scored as often as they occur.  Without training texts every word has the
probability 1 (V and N are zero).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.llm.labelled import fold
from tradeprep.llm.shared import stored
from tradeprep.llm.words import SPACED, gram_hashes, split_words

CHUNK_BYTES = 8 << 20
SMOOTHING = 1000.0
#: Stands for the end of a text; no word hashes to it but by a chance of 2**-64.
END = np.uint64(0x5DEECE66D1234567)


@dataclass
class Tokens:
    """Tokens of a chunk: distinct words and pairs, and where each token has its own."""

    words: np.ndarray
    word_at: np.ndarray
    pairs: np.ndarray
    pair_at: np.ndarray
    state_at: np.ndarray
    first: np.ndarray


def tokenise(texts: pa.ChunkedArray) -> Tokens:
    found = split_words(pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string()), SPACED)
    line = np.concatenate([[END], np.insert(found.hash, found.first[1:], END)])
    words, at = np.unique(line, return_inverse=True)
    pairs, pair_at = np.unique(gram_hashes(line, 2), return_inverse=True)
    return Tokens(words, at[1:], pairs, pair_at, at[:-1], found.first + np.arange(len(found.first)))


def _cuts(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where sorted hashes pass from one of ``ranges`` equal hash ranges to the next."""
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


def _ask(ranges: int) -> Callable[[pa.Table], pa.Table]:
    def ask(texts: pa.Table) -> pa.Table:
        t = tokenise(texts.column("text"))
        learn = np.repeat(~texts.column("held_out").to_numpy(), np.diff(t.first)).astype(np.float64)
        own = np.bincount(t.word_at, learn, len(t.words)).astype(np.uint32)
        own_pairs = np.bincount(t.pair_at, learn, len(t.pairs)).astype(np.uint32)
        a, b = _cuts(t.words, ranges), _cuts(t.pairs, ranges)
        pack = lambda values, cuts: pa.array([values[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())
        return pa.table(
            {
                "chunk": pa.array(np.full(ranges, texts.column("chunk")[0].as_py()), pa.int32()), "range": pa.array(np.arange(ranges), pa.int32()),
                "words": pack(t.words, a), "word_counts": pack(own, a), "pairs": pack(t.pairs, b), "pair_counts": pack(own_pairs, b),
            }
        )

    return ask


def _totals(keys: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[list[bytes], np.ndarray]:
    """Add up packed counts over all rows; each row's keys with their totals."""
    packed = [np.frombuffer(k.as_buffer(), np.uint64) for k in keys]
    distinct, at = np.unique(np.concatenate(packed), return_inverse=True)
    total = np.bincount(at, np.concatenate([np.frombuffer(c.as_buffer(), np.uint32) for c in counts]), len(distinct)).astype(np.int64)
    answers = np.split(total[at], np.cumsum([len(p) for p in packed])[:-1])
    return [a.tobytes() for a in answers], total


def _answer(asked: pa.Table) -> pa.Table:
    words, total = _totals(asked.column("words"), asked.column("word_counts"))
    pairs, _ = _totals(asked.column("pairs"), asked.column("pair_counts"))
    once = np.arange(asked.num_rows) == 0
    return pa.table(
        {
            "chunk": asked.column("chunk"), "range": asked.column("range"), "word_counts": pa.array(words, pa.binary()), "pair_counts": pa.array(pairs, pa.binary()),
            "tokens": pa.array(once * total.sum()), "vocabulary": pa.array(once * (total > 0).sum()),
        }
    )


@dataclass
class Automaton:
    """The part of the model that one chunk of texts passes through."""

    single: np.ndarray
    failure: np.ndarray
    arc: np.ndarray
    seen: np.ndarray

    @classmethod
    def build(cls, t: Tokens, words: np.ndarray, pairs: np.ndarray, tokens: int, vocabulary: int, smoothing: float) -> Automaton:
        single = (words + 0.5) / (tokens + 0.5 * (vocabulary + 1))
        state, word = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        state[t.pair_at], word[t.pair_at] = t.state_at, t.word_at
        arc = (pairs + smoothing * single[word]) / (words[state] + smoothing)
        return cls(np.log10(single), np.log10(smoothing / (words + smoothing)), np.log10(arc), pairs > 0)

    def traverse(self, t: Tokens) -> np.ndarray:
        """Log-probability of every token, given the state reached before it."""
        fallen = self.failure[t.state_at] + self.single[t.word_at]
        return np.where(self.seen[t.pair_at], self.arc[t.pair_at], fallen)


def _score(tokens: int, vocabulary: int, smoothing: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        t = tokenise(texts.column("text"))
        answers = answers.sort_by("range")
        words, pairs = (np.frombuffer(b"".join(v.as_py() for v in answers.column(c)), np.int64) for c in ("word_counts", "pair_counts"))
        model = Automaton.build(t, words, pairs, tokens, vocabulary, smoothing)
        add = lambda values: np.add.reduceat(values, t.first[:-1])
        return pa.table(
            {
                "doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": np.diff(t.first),
                "n_known": add((words[t.word_at] > 0).astype(np.int64)), "train_tokens": np.full(texts.num_rows, tokens),
                "base_score": add(model.single[t.word_at]), "score": add(model.traverse(t)),
            }
        )

    return score


def score_texts(docs: DataFrame, held_out: Column, smoothing: float = SMOOTHING) -> DataFrame:
    """Learn from the ``docs`` (``doc_id``, ``text``) that are not ``held_out`` and
    score all: ``n_tokens``, ``n_known``, ``train_tokens``, and the log10 probability
    by single words (``base_score``) and by the model (``score``)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int")
    dealt = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"), chunk.alias("chunk"))
    asked = dealt.groupBy("chunk").applyInArrow(_ask(chunks), "chunk int, range int, words binary, word_counts binary, pairs binary, pair_counts binary")
    answers = asked.groupBy("range").applyInArrow(_answer, "chunk int, range int, word_counts binary, pair_counts binary, tokens long, vocabulary long")
    answers = stored(answers, "ngram-totals")
    whole = answers.agg(F.sum("tokens").alias("tokens"), F.sum("vocabulary").alias("vocabulary")).first()
    scored = dealt.groupBy("chunk").cogroup(answers.drop("tokens", "vocabulary").groupBy("chunk"))
    return scored.applyInArrow(
        _score(whole["tokens"] or 0, whole["vocabulary"] or 0, smoothing),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probabilities of every document under a model of four folds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, fold() == 1)
