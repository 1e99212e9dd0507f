"""Importance resampling against a plain recomputation.  All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from tradeprep.llm import resampling


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def buckets(text, longest, size):
    w = words(text)
    return [zlib.crc32(" ".join(w[i : i + n]).encode()) % size for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def sentence(rng, n, start=0):
    return " ".join(f"word{rng.randint(start, start + 300)}" for _ in range(n))


def plain_ranks(docs, target, percent):
    s, t = (Counter(b for text in texts for b in buckets(text, 1, 10_000)) for texts in ([d[1] for d in docs], target))
    all_s, all_t = sum(s.values()) + 10_000.0, sum(t.values()) + 10_000.0
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1.0) * all_s / ((s[b] + 1.0) * all_t)))
    out = []
    for doc_id, text in docs:
        own = buckets(text, 1, 10_000)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    usable = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r: i + 1 for i, r in enumerate(usable[: percent * len(usable) // 100])}
    return Counter((*r, rank.get(r)) for r in out)


def test_run_buckets_follow_zlib():
    texts = ["Ab, c d é-1", None, "", "x" * 500 + " y " + "z" * 48 + " " + "v" * 47, "--", "one"]
    for longest in (1, 2, 3):
        text, bucket, counts = resampling.run_buckets(pa.array(texts), 997, longest)
        assert counts.tolist() == [len(words(t)) for t in texts]
        got = [sorted(bucket[text == i].tolist()) for i in range(len(texts))]
        assert got == [sorted(buckets(t, longest, 997)) for t in texts]


def test_ranks_equal_a_plain_recomputation(table):
    rng = random.Random(3)
    docs = [(i * 7 - 50, sentence(rng, rng.randint(1, 60), 200 * (i % 3))) for i in range(700)]
    docs += [(10**12, None), (10**12 + 1, ""), (10**12 + 2, "É " * 5000), (10**12 + 3, sentence(rng, 30))]
    target = [sentence(rng, 40) for _ in range(50)] + [None, ""]
    rows = table([(i, t, "x", 0) for i, t in docs], "doc_id long, text string, rank string, score int").repartition(5)
    wanted = table([(t,) for t in target], "text string")
    got = resampling.importance_ranks(rows, wanted, 10).select("doc_id", "n_features", "weight", "score", "rank").collect()
    want = plain_ranks(docs, target, 10)
    assert Counter(map(tuple, got)) == want
    drawn = resampling.resample(rows, wanted, 10)
    assert drawn.columns == rows.columns
    assert {r["doc_id"] for r in drawn.collect()} == {r[0] for r in want if r[4]}


def test_radix_sort_over_many_stretches(table):
    rng = np.random.default_rng(4)
    rows = [(int(a), int(b)) for a, b in zip(rng.choice([0, 1, 5, 70_000], 5000, p=[0.6, 0.2, 0.1, 0.1]), rng.integers(0, 300, 5000))]
    placed = resampling.radix_sort(table(rows, "a long, b long").repartition(7), [("a", 70_000), ("b", 300)], digit_bits=5, stretch=64).collect()
    assert [r["place"] for r in sorted(placed, key=lambda r: r["place"])] == list(range(5000))
    assert [(r["a"], r["b"]) for r in sorted(placed, key=lambda r: r["place"])] == sorted(rows)


def test_odd_tables(table):
    schema = "doc_id long, text string"
    text = " ".join(["same"] * 30)
    repeated = resampling.importance_ranks(table([(1, text)] * 10 + [(None, text)] * 10, schema), table([], "text string"), 50).collect()
    assert sorted(r["rank"] or 0 for r in repeated) == [0] * 10 + list(range(1, 11))
    empty = table([], schema)
    assert resampling.importance_ranks(empty, table([("a",)], "text string")).count() == 0
    assert resampling.resample(empty, empty).count() == 0
