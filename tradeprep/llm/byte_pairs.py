"""Byte-level BPE encoding and decoding by tree reduction.

The encoding of a text is put together from the encodings of its halves, and those
from their halves.  A text is halved where the split pattern ends a match whatever
comes next, so its parts simply follow each other.  A long match is halved between
any two bytes.  Its halves are joined by encoding a window around the cut anew: at
first one token of either side, then twice as many on each side that is not settled.
The short matches that many texts bring are leaves, and their merges are done for all
of them together.

A side is settled when the window's outer token and its neighbour outside, encoded
together, give the same two tokens.  Merges inside a token never depend on what lies
outside, so the first merge across a border would also happen in the two tokens
alone.  A row of tokens whose neighbours all pass this test is therefore the encoding
of its bytes, and the tokens outside the window stay as they are.

Token ids are kept packed, as little-endian unsigned 32-bit integers.  A null text
counts as empty and has no tokens; the strings of special tokens are ordinary text;
repeated rows are encoded alike; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeprep.llm.words import pieces

#: The pattern that 50k byte-level vocabularies were made with; each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Finds the same matches in ASCII text, in half the time.
_ASCII_PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
#: No match goes on from a character that is not white space to one that is.
_MATCH_ENDS = regex.compile(r"(?<=\S)(?=\s)")

#: Characters of a text, and bytes of a match, that are not halved any further.
TEXT_LEAF, MATCH_LEAF = 1 << 16, 16
#: Longest bytes whose neighbours are joined one by one.
MERGED = 256
#: Different matches, leaves, windows and borders remembered by one task.
REMEMBERED = 1 << 18


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank in each line) in order of rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} have gaps or repeats")
    return [token for _, token in ranked]


class BytePairEncoder:
    """Encodes texts with the ``tokens`` of a vocabulary, given in order of rank."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pattern = tokens, pattern
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        #: By last byte, the lengths of the tokens that end in it, longest first.
        self.lengths: dict[int, list[int]] = {}
        for last, length in sorted({(token[-1], len(token)) for token in tokens}, reverse=True):
            self.lengths.setdefault(last, []).append(length)
        #: Bytes that are no tokens get numbers after those of the tokens.
        numbers = self.ranks | {byte: len(tokens) + i for i, byte in enumerate(sorted({bytes([b]) for b in range(256)} - self.ranks.keys()))}
        self.byte_numbers = np.array([numbers[bytes([b])] for b in range(256)], np.int32)
        self.n_numbers = len(numbers)
        #: Neighbours that join to a token, as one number for both, in order, and its rank.
        joined = {-1: 0} | {
            numbers[token[:cut]] * self.n_numbers + numbers[token[cut:]]: rank
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in numbers and token[cut:] in numbers
        }
        self.neighbours = np.array(sorted(joined), np.int64)
        self.joined = np.array([joined[pair] for pair in self.neighbours.tolist()], np.int32)
        self.split = regex.compile(pattern).findall
        self.split_ascii = re.compile(_ASCII_PATTERN).findall if pattern == SPLIT_PATTERN else self.split
        self.known: dict[str, bytes] = {}
        self.merged = lru_cache(REMEMBERED)(self._merge)
        self.settled = lru_cache(REMEMBERED)(self._settled)

    def __reduce__(self):
        return BytePairEncoder, (self.tokens, self.pattern)

    def encode(self, text: str) -> bytes:
        """The packed token ids of ``text``."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The packed token ids of each text."""
        parts = [self._parts(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        matches = [(self.split_ascii if part.isascii() else self.split)(part) for part in chain.from_iterable(parts)]
        self._learn(set().union(*matches).difference(self.known))
        ids = iter([b"".join(map(self.known.__getitem__, found)) for found in matches])
        return [b"".join(islice(ids, len(of_text))) for of_text in parts]

    def _parts(self, text: str) -> list[str]:
        """``text``, halved where a match ends while it is long."""
        cut = _MATCH_ENDS.search(text, len(text) // 2) if len(text) > TEXT_LEAF else None
        return self._parts(text[: cut.start()]) + self._parts(text[cut.start() :]) if cut else [text]

    def _learn(self, matches: set[str]) -> None:
        """Remember the packed token ids of ``matches``."""
        leaves: dict[int, list[tuple[str, bytes]]] = {}
        for match in matches:
            data = match.encode()
            if data in self.ranks:
                self.known[match] = self.packed[data]
            elif len(data) <= MATCH_LEAF:
                leaves.setdefault(-(-len(data) // 4), []).append((match, data))
            else:
                self.known[match] = b"".join([self.packed[t] for t in self.reduce(data)])
        for alike in leaves.values():
            self.known.update(zip([match for match, _ in alike], self._merge_all([data for _, data in alike])))

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each two neighbours join to, or else a number above all ranks."""
        pairs = left.astype(np.int64) * self.n_numbers + right
        at = np.minimum(np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)
        return np.where(self.neighbours[at] == pairs, self.joined[at], self.n_numbers)

    def _merge_all(self, leaves: list[bytes]) -> list[bytes]:
        """The packed token ids of short matches of about one size, each merged as by ``_merge``.

        A column of ``ids`` holds one match.  Every round does the next merge of all
        matches that have one left.
        """
        sizes = np.array([len(data) for data in leaves])
        places = np.arange(sizes.max())[:, None]
        ids = np.zeros((len(leaves), len(places)), np.int32)
        ids[places.T < sizes[:, None]] = self.byte_numbers[np.frombuffer(b"".join(leaves), np.uint8)]
        ids = np.ascontiguousarray(ids.T)
        ranks = np.full(ids.shape, self.n_numbers, np.int32)
        inside = places[1:] < sizes
        ranks[:-1][inside] = self._ranks_of(ids[:-1][inside], ids[1:][inside])
        columns, done = np.arange(len(leaves)), [b""] * len(leaves)
        while len(columns):
            here = np.arange(len(columns))
            at = ranks.argmin(axis=0)
            rank = ranks[at, here]
            left = rank < self.n_numbers
            if not left.all():
                if (unknown := ids[:, ~left] >= len(self.tokens)).any():
                    raise KeyError(f"byte {self.byte_numbers.tolist().index(ids[:, ~left][unknown][0])} is no token")
                packed = np.ascontiguousarray(ids[:, ~left].T, "<u4").tobytes()
                starts = range(0, len(packed), 4 * len(ids))
                for column, start, size in zip(columns[~left].tolist(), starts, (4 * sizes[~left]).tolist()):
                    done[column] = packed[start : start + size]
                columns, sizes, ids, ranks, at, rank = columns[left], sizes[left], ids[:, left], ranks[:, left], at[left], rank[left]
                here = here[: len(columns)]
            if not len(columns):
                break
            sizes = sizes - 1
            for place in range(int(at.min()), len(ids) - 1):
                np.copyto(ids[place], ids[place + 1], where=at < place)
                np.copyto(ranks[place], ranks[place + 1], where=at <= place)
            ids, ranks = ids[: sizes.max()], ranks[: sizes.max()]
            ids[at, here] = rank
            for first, fits in ((at, at + 1 < sizes), (at - 1, at > 0)):
                place, column = first[fits], here[fits]
                ranks[place, column] = self._ranks_of(ids[place, column], ids[place + 1, column])
        return done

    def reduce(self, data: bytes) -> list[bytes]:
        """The tokens of one match, joined from those of its halves."""
        if len(data) <= MATCH_LEAF:
            return self.merged(data)
        return self.join(self.reduce(data[: len(data) // 2]), self.reduce(data[len(data) // 2 :]))

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of the bytes of ``left`` and ``right`` together."""
        i = j = 1
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            window = self._window(b"".join(left[-i:] + right[:j]))
            left_settled = i == len(left) or self.settled(left[-i - 1], window[0])
            right_settled = j == len(right) or self.settled(window[-1], right[j])
            if left_settled and right_settled:
                return left[:-i] + window + right[j:]
            i, j = i if left_settled else 2 * i, j if right_settled else 2 * j

    def _settled(self, *tokens: bytes) -> bool:
        return self._merge(b"".join(tokens)) == list(tokens)

    def _window(self, data: bytes) -> list[bytes]:
        """The tokens of ``data``.  Past the size of a leaf, the last token of every
        prefix is found from the prefixes before it, which takes time in proportion."""
        if len(data) <= MERGED:
            return self.merged(data)
        last = [b""]
        for end in range(1, len(data) + 1):
            for length in self.lengths[data[end - 1]]:
                token = data[max(0, end - length) : end]
                before = last[end - length : end - length + 1] if length < end else []
                if token in self.ranks and self.settled(*before, token):
                    last.append(token)
                    break
        tokens, end = [], len(data)
        while end:
            tokens.append(last[end])
            end -= len(last[end])
        return tokens[::-1]

    def _merge(self, data: bytes) -> list[bytes]:
        """Join the neighbours with the lowest rank, the first of equals, while any have one."""
        rank, none = self.ranks.get, len(self.ranks)
        at = list(range(len(data) + 1))
        pairs = [rank(data[i : i + 2], none) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            del at[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank(data[at[i] : at[i + 2]], none)
            if i:
                pairs[i - 1] = rank(data[at[i - 1] : at[i + 1]], none)
        return [data[a:b] for a, b in zip(at, at[1:])]


def _replaced(batch: pa.RecordBatch, old: str, new: str, values: pa.Array) -> pa.RecordBatch:
    rest = [c for c in batch.schema.names if c != old]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), values], [*rest, new])


def _result_schema(rows: DataFrame, old: str, new: str) -> T.StructType:
    return T.StructType([*(f for f in rows.schema if f.name != old), T.StructField(new, T.BinaryType())])


def encode_texts(rows: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``rows`` with their column ``text`` replaced by ``token_ids``, the packed ids
    of its tokens.  An earlier column of that name is left out."""
    rows = rows.drop("token_ids")
    # Each Python process builds the encoder once, and its tasks share what it remembers.
    encoder = rows.sparkSession.sparkContext.broadcast(BytePairEncoder(tokens, pattern))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                ids = encoder.value.encode_all([text or "" for text in piece.column("text").to_pylist()])
                yield _replaced(piece, "text", "token_ids", pa.array(ids, pa.binary()))

    return rows.mapInArrow(encode, _result_schema(rows, "text", "token_ids"))


def decode_ids(rows: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``rows`` with their column ``token_ids`` replaced by ``text_bytes``, the bytes
    that the tokens stand for.  An earlier column of that name is left out; null ids
    give no bytes."""
    rows = rows.drop("text_bytes")
    vocabulary = rows.sparkSession.sparkContext.broadcast(tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            texts = [b"".join(map(known.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch.column("token_ids").to_pylist()]
            yield _replaced(batch, "token_ids", "text_bytes", pa.array(texts, pa.binary()))

    return rows.mapInArrow(decode, _result_schema(rows, "token_ids", "text_bytes"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of tokens of every document, with digests of its token ids and of
    the bytes decoded from them."""
    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), tokens)
    counted = encoded.select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids"
    )
    return decode_ids(counted, tokens).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text_bytes", 256).alias("decoded_sha256"))
