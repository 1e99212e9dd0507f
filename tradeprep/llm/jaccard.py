"""Exact Jaccard join of whole texts on word n-grams, with signature trees.

Each text becomes the set of its distinct hashed ``SHINGLE``-word runs (a shorter
text is one run).  Two texts link when their sets overlap by ``SIMILARITY`` percent
of the union or more; texts connected by links form a group.

1.  Every distinct set gets a bitmap signature of two to four bits per shingle.
    Shingles that many texts share are counted, so that they come last in the
    common order of shingles.
2.  Linked sets must share one of the first fifth of their shingles in that order.
    The rows of each shared shingle point to one of its sets.  Pairs of these whose
    sizes allow a link are checked and joined into groups, which settles most copies
    with one pair each.
3.  Only shingles that still join different groups are left.  Their sets meet by
    the smallest group of the shingle, unless none of another group is near in size.
    The signatures of those that meet form a tree whose nodes hold the OR of the
    bitmaps below and the range of sizes.  Going down two branches at a time, node
    pairs are dropped when even their largest possible overlap is too small, as are
    sets of one group.
4.  What remains is checked shingle by shingle, and the groups are joined anew.

The groups are complete: no two texts of different groups link.  All links of a text lie
inside its group, so ``with_link_counts`` compares the sets of each group with each
other, block by block, and counts the texts that every text links with.  Equal texts
count by their number and are not compared.

The frequency of shingles decides their order only, never the result.  Null texts and texts without words have no shingles
and link with nothing, not even each other.  Rows with equal texts are one group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeprep.llm.bitmaps import BITS, build_bitmap, in_bitmap
from tradeprep.llm.components import connected_components
from tradeprep.llm.shared import drop_texts, split_texts, stored, with_text_key
from tradeprep.llm.words import SPACED, gram_hashes, mix, pieces, split_words

SHINGLE, SIMILARITY = 5, 80
#: Shingles in more than this share of the texts come last in the order; at most so many are listed.
COMMON_SHARE, COMMON_MOST = 0.002, 1 << 17
#: Sets compared by one tree, and children of a node.
TREE_SETS, FANOUT = 4096, 16
#: Sizes of linked sets differ by less than this factor, so they lie in the same or adjoining bands of it.
SIZE_BAND = 101 / SIMILARITY
#: Pairs of sets compared at a time, and bytes of their signatures.
PAIRS, PAIR_BYTES = 1 << 17, 1 << 25
#: Sets and shingles of a block whose links are counted against another block, and shingles looked at together.
LINK_SETS, LINK_SHINGLES, LINK_STEP = 2048, 1 << 21, 2048


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = split_words(column, SPACED)
    grams = gram_hashes(words.hash, SHINGLE)
    for a, b in zip(words.first[:-1], words.first[1:]):
        yield np.unique(grams[a : b - SHINGLE + 1]) if b - a >= SHINGLE else gram_hashes(words.hash[a:b], max(1, b - a))


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _signature(shingles: np.ndarray) -> bytes:
    bits = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    out = np.zeros(bits, np.uint8)
    out[(shingles & np.uint64(bits - 1)).astype(np.int64)] = 1
    return np.packbits(out, bitorder="little").tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per text; the first row of a piece also carries the shingles that
    several of its distinct texts share, with their counts."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            sets = list(shingle_sets(piece.column("text")))
            ids = [_set_id(s) if len(s) else None for s in sets]
            distinct = list({i: s for i, s in zip(ids, sets) if len(s)}.values())
            found, counts = np.unique(np.concatenate(distinct), return_counts=True) if distinct else (np.zeros(0, np.uint64),) * 2
            often = counts >= 3
            common = np.stack([found[often], counts[often].astype(np.uint64)]).tobytes()
            columns = [
                piece.column("doc_id"), piece.column("text_key"), pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_signature(s) if len(s) else None for s in sets], pa.binary()), pa.array([common] + [None] * (len(sets) - 1), pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "set_id", "n_shingles", "signature", "common"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column("common"):
            shingles, counts = np.frombuffer(packed.as_buffer(), np.int64).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(counts)], ["shingle", "texts"])


def _prefixes(common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The first shingles of each distinct set, one of which every partner shares."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for piece in pieces(batch, "text"):
                firsts, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for shingles in shingle_sets(piece.column("text")):
                    if not len(shingles) or (own := _set_id(shingles)) in seen:
                        continue
                    if len(seen) < 1 << 20:  # repeated sets are harmless, so the memory for them is bounded
                        seen.add(own)
                    last = np.isin(shingles, common)
                    most = len(shingles) - -(-SIMILARITY * len(shingles) // 100) + 1
                    firsts.append(np.concatenate([shingles[~last], shingles[last]])[:most])
                    owners.append(np.full(most, own))
                # 48 bits are enough here: texts that meet by chance fail the later checks.
                columns = [pa.array((np.concatenate(firsts) >> np.uint64(16)).view(np.int64)), pa.array(np.concatenate(owners))]
                yield pa.RecordBatch.from_arrays(columns, ["shingle", "set_id"])

    return prefixes


def _point(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by shingle: every set but the shingle's first, with that first one."""
    shingle, centre = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        own, sets = batch.column("shingle").to_numpy(), batch.column("set_id").to_numpy()
        new = np.concatenate([[own[0] != shingle], own[1:] != own[:-1]])
        at = np.maximum.accumulate(np.where(new, np.arange(len(own)), -1))
        centres = np.where(at >= 0, sets[at], centre)
        shingle, centre = own[-1], centres[-1]
        keep = sets != centres
        keep[1:] &= (sets[1:] != sets[:-1]) | new[1:]
        yield pa.RecordBatch.from_arrays([pa.array(a[keep]) for a in (own, sets, centres)], ["shingle", "set_id", "centre"])


def _may_link(size_a: np.ndarray, size_b: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    return (100 + SIMILARITY) * overlap >= SIMILARITY * (size_a + size_b)


def _ones(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=-1, dtype=np.int64)


def _halved(bits: np.ndarray) -> np.ndarray:
    half = bits.shape[-1] // 2
    return bits[..., :half] | bits[..., half:]


class SignatureTree:
    """Sets in order of size under nodes of ``FANOUT`` children, level by level."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, groups: np.ndarray, places: np.ndarray):
        order = np.lexsort((groups, sizes))
        self.groups, self.places = groups[order], places[order]
        sizes = sizes[order]
        #: Per level, sets first: bitmap, smallest and largest size, fewest bits of a set.
        self.levels = [(bits[order], sizes, sizes, _ones(bits[order]))]
        while len(self.levels[-1][1]) > 1:
            below, cuts = self.levels[-1], np.arange(0, len(self.levels[-1][1]), FANOUT)
            self.levels.append(tuple(f.reduceat(x, cuts) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.minimum), below)))

    def pairs(self, other: SignatureTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of sets of different groups whose signatures allow a link."""
        while len(self.levels) < len(other.levels):
            self.levels.append(self.levels[-1])
        while len(other.levels) < len(self.levels):
            other.levels.append(other.levels[-1])
        yield from self._down(other, len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))

    def _down(self, other: SignatureTree, level: int, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        (bits_a, low_a, high_a, ones_a), (bits_b, low_b, high_b, ones_b) = self.levels[level], other.levels[level]
        keep = (100 * high_a[i] >= SIMILARITY * low_b[j]) & (100 * high_b[j] >= SIMILARITY * low_a[i])
        if self is other:
            keep &= i <= j
        if not level:
            keep &= self.groups[i] != other.groups[j]
        i, j = i[keep], j[keep]
        shared = _ones(bits_a[i] & bits_b[j])
        overlap = np.minimum(high_a[i] - np.maximum(ones_a[i] - shared, 0), high_b[j] - np.maximum(ones_b[j] - shared, 0))
        keep = _may_link(low_a[i], low_b[j], overlap)
        i, j = i[keep], j[keep]
        if not level:
            if len(i):
                yield self.places[i], other.places[j]
            return
        step = max(1, min(PAIRS, PAIR_BYTES // bits_a[:1].nbytes) // FANOUT**2)
        for at in range(0, len(i), step):
            down_i, down_j = (self._children(t, level, k[at : at + step]) for t, k in ((self, i), (other, j)))
            a, b = np.broadcast_arrays(down_i[:, :, None], down_j[:, None, :])
            real = (a >= 0) & (b >= 0)
            yield from self._down(other, level - 1, a[real], b[real])

    @staticmethod
    def _children(tree: SignatureTree, level: int, nodes: np.ndarray) -> np.ndarray:
        if tree.levels[level] is tree.levels[level - 1]:  # a level added to match a taller tree
            return nodes[:, None]
        below = nodes[:, None] * FANOUT + np.arange(FANOUT)
        return np.where(below < len(tree.levels[level - 1][1]), below, -1)


def _cell_pairs(ids: np.ndarray, sizes: np.ndarray, groups: np.ndarray, signatures: list[bytes]) -> Iterator[np.ndarray]:
    """Pairs of one family's sets to check.  Signatures differ in length by size;
    linked sets by one step at most, and the longer one is folded."""
    lengths = np.array([len(s) for s in signatures])
    trees: dict[int, SignatureTree] = {}
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        bits = np.frombuffer(b"".join(signatures[k] for k in at), np.uint64).reshape(len(at), -1)
        trees[length] = SignatureTree(bits, sizes[at], groups[at], at)
        found = list(trees[length].pairs(trees[length]))
        if length // 2 in trees:
            found += trees[length // 2].pairs(SignatureTree(_halved(bits), sizes[at], groups[at], at))
        for a, b in found:
            yield np.stack([np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b])])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by cell: the pairs to check of every cell, once per batch."""
    held: list[pa.RecordBatch] = []

    def pairs(table: pa.Table) -> pa.RecordBatch:
        cells = np.stack([table.column(c).to_numpy() for c in ("family", "one", "two")])
        ids, sizes, groups = (table.column(c).to_numpy() for c in ("set_id", "n_shingles", "root"))
        signatures = table.column("signature").to_pylist()
        cuts = [0, *(np.flatnonzero((cells[:, 1:] != cells[:, :-1]).any(axis=0)) + 1).tolist(), len(ids)]
        found = [np.zeros((2, 0), np.int64)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            found += _cell_pairs(ids[a:b], sizes[a:b], groups[a:b], signatures[a:b])
        distinct = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(distinct[0]), pa.array(distinct[1])], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        cell = [batch.column(c).to_numpy() for c in ("family", "one", "two")]
        same = np.all([c == c[-1] for c in cell], axis=0)
        last = len(same) - int(same[::-1].argmin()) if not same.all() else 0
        if last or held and any(held[-1].column(c)[-1] != batch.column(c)[0] for c in ("family", "one", "two")):
            yield pairs(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield pairs(pa.Table.from_batches(held))


def _whole_sets(needed: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = in_bitmap(needed, batch.column("text_key").to_numpy().view(np.uint64))
            for piece in pieces(batch.filter(pa.array(wanted)), "text"):
                sets = [s for s in shingle_sets(piece.column("text")) if len(s)]
                columns = [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["set_id", "shingles"])

    return whole


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for one, two in zip(batch.column("one"), batch.column("two")):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, two))
            at = np.minimum(np.searchsorted(x, y), len(x) - 1)
            linked.append(bool(_may_link(len(x), len(y), np.count_nonzero(x[at] == y))))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _allowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures allow a link."""
    for batch in batches:
        keep = []
        for one, two, n, m in zip(*(batch.column(c).to_pylist() for c in ("one", "two", "n", "m"))):
            x, y = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
            if len(x) != len(y):
                x, y = (_halved(x), y) if len(x) == 2 * len(y) else (x, _halved(y)) if len(y) == 2 * len(x) else (x[:0], y[:0])
            shared = int(_ones(x & y))
            keep.append(len(x) > 0 and bool(_may_link(n, m, min(n - int(_ones(x)) + shared, m - int(_ones(y)) + shared))))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _attach(pairs: DataFrame, sets: DataFrame, **columns: tuple[str, str]) -> DataFrame:
    """Join the columns of both sets of each pair; ``columns`` maps a column of
    ``sets`` to its names for ``a`` and ``b``."""
    for i, side in enumerate("ab"):
        own = sets.select(F.col("set_id").alias(side), *(F.col(c).alias(names[i]) for c, names in columns.items()))
        pairs = pairs.join(own, side)
    return pairs


def _whole(docs: DataFrame, sets: DataFrame, ids: DataFrame) -> DataFrame:
    """``set_id`` and all ``shingles`` of the sets in ``ids``, read from one of their texts."""
    text_bit = F.pmod(F.col("text_key"), F.lit(BITS))
    needed = build_bitmap(sets.join(ids, "set_id", "left_semi"), text_bit)
    whole = docs.mapInArrow(_whole_sets(needed), "set_id long, shingles binary").join(ids, "set_id", "left_semi")
    return whole.groupBy("set_id").agg(F.first("shingles").alias("shingles"))


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that link, by their whole shingle sets."""
    ids = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    whole = _whole(docs, sets, ids)  # not stored: both joins below read the one shuffle that removes repeated sets
    return stored(_attach(pairs, whole, shingles=("one", "two")).mapInArrow(_check, "a long, b long"), "shingle-links")


def _blocks(members: DataFrame) -> DataFrame:
    """The size bands of each family that hold or adjoin sets of different groups,
    and the number of ``blocks`` that the sets of all these bands are dealt to."""
    bands = members.groupBy("family", "band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("sets"))
    reach = bands.select("family", F.explode(F.expr("sequence(band - 1, band + 1)")).alias("band"), "low", "high")
    mixed = reach.groupBy("family", "band").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low <> high")
    total = F.sum("sets").over(Window.partitionBy("family"))  # a row per band, so a few dozen at most
    return bands.join(mixed, ["family", "band"], "left_semi").select("family", "band", F.ceil(total / TREE_SETS).cast("int").alias("blocks"))


def _overlaps(sets: list[np.ndarray], first: int) -> np.ndarray:
    """How many shingles each of the ``first`` sets shares with each of the others, or
    with each other if there are no others."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[shared][order], column[order]
    rest = first if first < len(sets) else 0
    out = np.zeros((first, len(sets) - rest), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, LINK_STEP):
        a, b = np.searchsorted(column, [start, start + LINK_STEP])
        holds = np.zeros((len(sets), LINK_STEP), np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        out += holds[:first] @ holds[rest:].T
    return out.astype(np.int64)


def _cell_links(cell: pa.Table) -> pa.RecordBatch:
    """How many texts of the other sets of its cell each set links with."""
    one, two = cell.column("one")[0].as_py(), cell.column("two")[0].as_py()
    cell = cell.sort_by("block")
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in cell.column("shingles")]
    sizes, copies, blocks = np.array([len(s) for s in sets]), cell.column("copies").to_numpy(), cell.column("block").to_numpy()
    first = int(np.searchsorted(blocks, one, side="right"))
    rest = first if one != two else 0
    links = np.zeros(len(sets), np.int64)
    if len(sets) > rest:
        linked = _may_link(sizes[:first, None], sizes[rest:], _overlaps(sets, first))
        if one == two:
            np.fill_diagonal(linked, False)
        links[:first] = linked @ copies[rest:]
        if one != two:
            links[first:] = copies[:first] @ linked
    return pa.RecordBatch.from_arrays([cell.column("set_id").combine_chunks(), pa.array(links)], ["set_id", "links"])


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by cell: the links counted in every cell."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("root", "one", "two"))))
        at = 0
        while at < len(keys):
            end = next((i for i in range(at, len(keys)) if keys[i] != keys[at]), len(keys))
            if held and keys[at] != last:
                yield _cell_links(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(at, end - at))
            last, at = keys[at], end
    if held:
        yield _cell_links(pa.Table.from_batches(held))


def with_link_counts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` (from ``near_duplicates`` on ``docs``) with ``n_links``, the number of other
    documents whose texts link with the document's."""
    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text")
    sets = found.where("root is not null").groupBy("root", "set_id")
    sets = stored(sets.agg(F.count("*").alias("copies"), F.min("n_shingles").alias("n_shingles"), F.min("text_key").alias("text_key")), "link-sets")
    groups = sets.groupBy("root").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"), F.sum("copies").alias("texts"))
    sets = stored(sets.join(groups, "root"), "link-groups")
    # The sets of a group of one or two are all linked.
    blocks = F.ceil(F.greatest(F.col("sets") / LINK_SETS, F.col("shingles") / LINK_SHINGLES)).cast("int")
    large = sets.where("sets > 2").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    cells = large.withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)")))
    cells = cells.select("root", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"), "block", "set_id", "copies")
    cells = cells.join(_whole(keyed, sets, large.select("set_id")), "set_id").repartition("root", "one", "two").sortWithinPartitions("root", "one", "two")
    links = cells.mapInArrow(_count_links, "set_id long, links long").groupBy("set_id").agg(F.sum("links").alias("links"))
    counted = sets.join(links, "set_id", "left")
    own = F.when(F.col("sets") > 2, F.col("links") + F.col("copies")).otherwise(F.col("texts")) - 1
    counted = stored(counted.select("set_id", own.alias("n_links")), "link-counts")
    return found.join(counted, "set_id", "left").withColumn("n_links", F.coalesce("n_links", F.lit(0)).cast("long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document (``doc_id``, ``text``): ``text_key`` (hash of its text),
    ``n_shingles``, ``component_id``, the smallest ``doc_id`` of its group, and
    ``root`` and ``set_id``, keys of the group and of the set of shingles (null for
    texts without any)."""
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    described = stored(
        keyed.mapInArrow(_describe, "doc_id long, text_key long, set_id long, n_shingles long, signature binary, common binary"), "shingle-signatures"
    )
    rows = described.count()
    common = described.where("common is not null").select("common").mapInArrow(_unpack, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    common = common.where(F.col("texts") > COMMON_SHARE * rows).orderBy(F.desc("texts"), "shingle").limit(COMMON_MOST).collect()
    last = np.array([r["shingle"] for r in common], np.int64).view(np.uint64)
    sets = stored(described.where("set_id is not null").groupBy("set_id").agg(*(F.min(c).alias(c) for c in ("text_key", "n_shingles", "signature"))), "shingle-distinct")

    first = keyed.select("text").mapInArrow(_prefixes(last), "shingle long, set_id long")
    sorted_rows = first.repartition("shingle").sortWithinPartitions("shingle", F.xxhash64("shingle", "set_id"))
    shared = stored(sorted_rows.mapInArrow(_point, "shingle long, set_id long, centre long"), "shingle-shared")
    ordered = (F.least("set_id", "centre").alias("a"), F.greatest("set_id", "centre").alias("b"))
    # Sizes rule out most pairs, so the much longer signatures travel for the rest only.
    stars = _attach(shared.select(*ordered).distinct(), sets, n_shingles=("n", "m")).where(f"100 * least(n, m) >= {SIMILARITY} * greatest(n, m)")
    stars = _attach(stars, sets, signature=("one", "two"))
    checked = stored(stars.mapInArrow(_allowed, "a long, b long"), "shingle-stars")
    links = _links(keyed, sets, checked)
    roots = connected_components(links)

    root = lambda node: roots.select(F.col("node").alias(node), F.col("root").alias(f"{node}_root"))
    grouped = shared.join(root("set_id"), "set_id", "left").join(root("centre"), "centre", "left")
    grouped = grouped.withColumn("root", F.coalesce("set_id_root", "set_id")).withColumn("centre_root", F.coalesce("centre_root", "centre"))
    apart = grouped.where("root <> centre_root").select("shingle").distinct()
    left = grouped.join(apart, "shingle", "left_semi")
    members = stored(left.select("shingle", "set_id", "root").union(left.select("shingle", "centre", "centre_root")).distinct(), "shingle-members")
    # The shingles of one text family have the same smallest group, so their sets meet once, not once per shingle.
    family = members.groupBy("shingle").agg(F.min("root").alias("family"))
    members = members.join(family, "shingle").select("family", "set_id", "root").distinct().join(sets.select("set_id", "n_shingles"), "set_id")
    members = stored(members.withColumn("band", F.floor(F.log("n_shingles") / math.log(SIZE_BAND))).drop("n_shingles"), "shingle-families")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    cells = members.join(_blocks(members), ["family", "band"]).withColumn("block", block).withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)")))
    cells = cells.select("family", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"), "set_id", "root")
    cells = cells.join(sets.select("set_id", "n_shingles", "signature"), "set_id").repartition("family", "one", "two").sortWithinPartitions("family", "one", "two")
    pairs = cells.mapInArrow(_compare, "a long, b long").distinct().join(checked, ["a", "b"], "left_anti")
    more = _links(keyed, sets, stored(pairs, "shingle-pairs"))
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    found = described.select("doc_id", "text_key", "set_id", "n_shingles").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    found = found.withColumn("root", F.coalesce("root", "set_id"))
    smallest = found.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    return found.join(smallest, "root", "left").select("doc_id", "text_key", "n_shingles", component, "root", "set_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest ``doc_id``
    (of several, the one with the smallest ``text_key``).  Texts without words all stay."""
    found = stored(near_duplicates(docs), "groups").where("root is not null")
    heads = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("rows"))
    heads = heads.groupBy("root").agg(F.min(F.struct("doc_id", "text_key", "rows")).alias("head")).select("root", "head.*")
    own = found.groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("n"))
    same = own["doc_id"].eqNullSafe(heads["doc_id"]) & (own["text_key"] == heads["text_key"]) & (own["root"] == heads["root"])
    dropped = stored(own.join(heads, same, "left_anti").select("doc_id", "text_key"), "group-copies")
    repeated = stored(heads.where("rows > 1").select("doc_id", "text_key"), "group-repeats")
    once = with_text_key(split_texts(docs, repeated)[1], repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return drop_texts(docs, dropped.union(repeated)).unionByName(once)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group and the number of links of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return with_link_counts(docs, stored(near_duplicates(docs), "groups")).select("doc_id", "n_shingles", "component_id", "n_links")
