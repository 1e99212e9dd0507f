"""Vectorised word splitting and hashing of Arrow text columns.

Texts are handled as UTF-8 bytes with numpy, so no Python object is made per
word.  Both word rules used in this package separate words by ASCII bytes
only, and every byte of a multi-byte character is 0x80 or above, so bytes and
characters give the same words.

``split_words`` finds the words of a whole column and gives each a 64-bit
hash of its bytes with ``A``-``Z`` lower-cased.  ``gram_hashes`` combines the
hashes of consecutive words.  A null text has no words.  Equal words always
hash alike; two different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the working memory for texts of any length.
BLOCK_BYTES = 1 << 20
#: Text bytes handled as one piece by ``pieces``; a longer text is one piece.
PIECE_BYTES = 4 << 20

_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(int(_PRIME), BLOCK_BYTES + 1)
_INVERSES = _powers(_inverse(int(_PRIME)), BLOCK_BYTES + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _PRIME)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _mask(separators: str) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    inside[[ord(c) for c in separators]] = False
    return inside


#: Words are runs without ASCII white space.
SPACED = _mask("\t\n\x0b\x0c\r ")
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = _mask("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


@dataclass
class Words:
    """The words of ``n`` texts, in order.

    ``data`` holds the lower-cased bytes of all texts, ``start`` and ``end``
    the bounds of each word in it, ``hash`` its hash, and ``first[i]`` to
    ``first[i + 1]`` are the words of text ``i``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text index of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the bounds of each text in them."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[bounds[0] : bounds[-1]] if raw else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def _hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span, from running sums over blocks of bytes."""
    out = np.zeros(len(start), dtype=np.uint64)
    lengths = end - start
    i = 0
    while i < len(start):
        base = start[i]
        j = int(np.searchsorted(end, base + BLOCK_BYTES, side="right"))
        if j <= i:  # one word longer than a block: carry its sum from block to block
            total = np.uint64(0)
            for at in range(base, end[i], BLOCK_BYTES):
                part = _BYTE_VALUES[data[at : min(at + BLOCK_BYTES, end[i])]]
                total = mix(np.array([total], np.uint64))[0] ^ np.sum(part * _POWERS[: len(part)], dtype=np.uint64)
            out[i] = total
            i += 1
            continue
        values = _BYTE_VALUES[data[base : end[j - 1]]]
        values *= _POWERS[: len(values)]
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values, out=sums[1:])
        s, e = start[i:j] - base, end[i:j] - base
        out[i:j] = (sums[e] - sums[s]) * _INVERSES[s]
        i = j
    return mix(out ^ (lengths.astype(np.uint64) * _PRIME))


def split_words(column: pa.Array, inside: np.ndarray) -> Words:
    """Find and hash the words of every text; ``inside`` says which bytes are
    part of a word (``SPACED`` or ``ALPHANUMERIC``)."""
    raw, bounds = text_bytes(column)
    data = _LOWER[raw]
    on = inside[data]
    begins = on.copy()
    begins[1:] &= ~on[:-1]
    stops = on.copy()
    stops[:-1] &= ~on[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = on[edges]
    stops[edges - 1] = on[edges - 1]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(stops) + 1
    return Words(data, start, end, _hash_spans(data, start, end), np.searchsorted(start, bounds))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive word hashes; empty with fewer words."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    size = len(words) - n + 1
    out = np.full(size, n, dtype=np.uint64)
    for i in range(n):
        out *= _PRIME
        out += words[i : i + size]
        out ^= out >> np.uint64(29)
    return mix(out)


def pieces(batch: pa.RecordBatch, column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts hold about ``size`` bytes, so that the
    arrays built per slice stay small."""
    if not batch.num_rows:
        return
    sizes = np.diff(text_bytes(batch.column(column))[1])
    group = (np.cumsum(sizes) - sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(a, b - a)
