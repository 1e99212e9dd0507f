"""Byte-pair encoding against the tiktoken library, and decoding against the texts.

The texts and the small vocabulary are made up for the tests.
"""

import hashlib
import os
import pickle
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tradeprep.llm.byte_pairs import MATCH_LEAF, MERGED, SPLIT_PATTERN, TEXT_LEAF, BytePairEncoder, decode_ids, encode_texts, read_ranks


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def reference(tokens):
    encoding = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


ODD = [
    None, "", " ", "\n\n\t ", "a", "<|endoftext|> is plain text", "don't  stop\r\n\r\n", "é中文   x", "\U0001f600" * 50, "a\x00b",
    "word " * 40_000, "a" * 3000, "=" * 3000, " " * 70_000 + "x", "x1" * TEXT_LEAF, "ab" * MERGED + " tail",
]


def test_equals_tiktoken_on_odd_texts(table, tokens):
    rows = [(i, text, f"old {i}") for i, text in enumerate(ODD)] + [(1, "again", None), (1, "again", None), (None, "no id", None)]
    docs = table(rows, "doc_id long, text string, token_ids string")
    encoded = encode_texts(docs, tokens)
    assert encoded.columns == ["doc_id", "token_ids"]
    want = reference(tokens)
    sort = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r))
    assert sort((r["doc_id"], bytes(r["token_ids"])) for r in encoded.collect()) == sort((i, want(t or "")) for i, t, _ in rows)
    decoded = decode_ids(encoded, tokens).select("doc_id", F.sha2("text_bytes", 256)).collect()
    assert sort(map(tuple, decoded)) == sort((i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t, _ in rows)


def test_equals_tiktoken_on_random_bytes(tokens):
    encoder, want, rng = BytePairEncoder(tokens), reference(tokens), random.Random(5)
    for _ in range(400):
        letters = rng.choice(["ab", "a", "the in", "0123456789abcdef", "é中a", "aA ", "=-"])
        text = "".join(rng.choice(letters) for _ in range(rng.randint(1, 900)))
        assert encoder.encode(text) == want(text), text


def test_ascii_texts_are_split_by_the_same_rules(tokens):
    encoder, want, rng = BytePairEncoder(tokens), reference(tokens), random.Random(11)
    texts = ["".join(chr(rng.choice([rng.randrange(128), 32, 39, 115, 10])) for _ in range(200)) for _ in range(300)]
    assert encoder.encode_all(texts) == [want(text) for text in texts]


def test_new_short_matches_are_merged_together(tokens, monkeypatch):
    encoder, want, rng = BytePairEncoder(tokens), reference(tokens), random.Random(3)
    calls = []
    monkeypatch.setattr(encoder, "merged", lambda data: calls.append(data) or encoder._merge(data))
    texts = [" ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(1, 15))) for _ in range(50)) for _ in range(40)]
    assert encoder.encode_all(texts) == [want(text) for text in texts]
    assert not calls


def test_encoders_are_sent_to_tasks_as_their_vocabulary(tokens):
    encoder = BytePairEncoder(tokens)
    encoder.encode("some words to remember")
    copy = pickle.loads(pickle.dumps(encoder))
    assert not copy.known and copy.encode("some words") == encoder.encode("some words")


def test_vocabularies_without_some_bytes():
    encoder = BytePairEncoder([b"a", b"b", b"ab", b"aba"])
    assert encoder.encode("abab") == np.array([2, 2], "<u4").tobytes()
    with pytest.raises(KeyError):
        encoder.encode("abc")
    assert BytePairEncoder([b"a", b"b"]).encode("ab") == np.array([0, 1], "<u4").tobytes()


def test_unreachable_tokens_and_overlapping_merges():
    # "abcd" is in the vocabulary, but the merges of other tokens come first.
    tokens = [bytes([i]) for i in range(256)] + [b"bc", b"ab", b"aa", b"aaa", b"cda", b"abcd", b"da", b"bcda"]
    encoder, rng = BytePairEncoder(tokens), random.Random(7)
    for _ in range(300):
        data = bytes(rng.choice(b"abcd") for _ in range(rng.randint(1, 3 * MERGED)))
        assert encoder.reduce(data) == encoder._merge(data)
        short = data[:MATCH_LEAF]
        assert encoder._merge_all([short]) == [b"".join([encoder.packed[t] for t in encoder._merge(short)])]


def test_empty_table(table, tokens):
    empty = encode_texts(table([], "doc_id long, text string"), tokens)
    assert decode_ids(empty, tokens).count() == 0


def test_rank_files_with_gaps_are_refused(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="gaps"):
        read_ranks(str(path))
