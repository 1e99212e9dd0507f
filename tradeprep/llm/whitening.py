"""Whiten embeddings: uncorrelated components of variance 1, by falling variance.

Components of vectors are scaled and floored to integers, so sums are exact in any
order.  The covariance is never formed.  Every task reduces its centred rows block by
block to one triangular factor, and factors are stacked and reduced again until one
is left.  It has the size of a vector in both directions, whatever the number of rows,
and its singular values and right singular vectors are those of all centred rows.

Vectors that are null, or hold null or non-finite entries, take no part.  A shorter
vector counts as padded with zeros.  Directions without any variance are left out, so
there may be fewer components than asked for.  Repeated rows count each time; without
vectors there are no components.  Scaled entries of 2**52 or more raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.llm.bidiagonal import directions
from tradeprep.llm.shared import stored

SCALE, COMPONENTS = 64, 32
#: Triangular factors reduced to one at a time.
TOGETHER = 64


@dataclass(frozen=True)
class Whitening:
    """What whitening needs from the vectors it was fitted on: their number, the sum of
    each scaled dimension, the whitening ``weights`` (a column per component) and the
    share of all variance that each component explains."""

    rows: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray

    def centred(self, whole: np.ndarray) -> np.ndarray:
        return whole - self.sums / max(self.rows, 1)


def whole_vectors(column: pa.Array, scale: int, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of a column of double lists take part, and their scaled and floored
    entries, padded with zeros to ``width`` (by default to the longest)."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    whole = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False))
    row = np.repeat(np.arange(len(column)), lengths)
    usable = column.is_valid().to_numpy(zero_copy_only=False).copy()
    usable[row[~np.isfinite(whole)]] = False
    place = np.arange(len(whole)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keep = usable[row]
    if (np.abs(whole[keep]) >= 2.0**52).any():
        raise ValueError("an embedding has entries too large to scale to whole numbers")
    out = np.zeros((len(column), int(lengths.max(initial=0)) if width is None else width), np.int64)
    out[row[keep], place[keep]] = whole[keep]
    return usable, out[usable]


def _vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))


def _totals(vectors: DataFrame, scale: int) -> tuple[int, np.ndarray]:
    """The number of vectors that take part and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, np.zeros(0, np.int64)
        for batch in batches:
            whole = whole_vectors(batch.column("embedding"), scale)[1]
            size = max(len(total), whole.shape[1])
            total = np.pad(total, (0, size - len(total))) + np.pad(whole.sum(axis=0), (0, size - whole.shape[1]))
            rows += len(whole)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total))), pa.array([rows, *total.tolist()], pa.int64())], ["dimension", "total"])

    found = _vectors(vectors).mapInArrow(add, "dimension long, total long").groupBy("dimension").agg(F.sum("total").alias("total"))
    totals = {r["dimension"]: r["total"] for r in found.collect()}
    return totals.pop(-1, 0), np.array([totals[i] for i in range(len(totals))], np.int64)


def _pack(part: int, factor: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([factor.tobytes()], pa.binary())], ["part", "factor"])


def _stacked(factors: list[bytes], width: int) -> np.ndarray:
    rows = np.concatenate([np.frombuffer(f, float).reshape(-1, width) for f in factors] or [np.zeros((0, width))])
    return np.linalg.qr(rows, mode="r")


def triangular_factor(vectors: DataFrame, centre: Whitening, scale: int) -> np.ndarray:
    """The triangular factor of all centred vectors."""
    width = len(centre.sums)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for batch in batches:
            rows = centre.centred(whole_vectors(batch.column("embedding"), scale, width)[1])
            factor = np.linalg.qr(np.concatenate([factor, rows]), mode="r")
        yield _pack(TaskContext.get().partitionId(), factor)

    def reduce_factors(key: tuple, table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_pack(key[0].as_py(), _stacked(table.sort_by("part").column("factor").to_pylist(), width))])

    factors = stored(_vectors(vectors).mapInArrow(reduce_rows, "part long, factor binary"), "whitening-factors")
    while factors.count() > TOGETHER:
        groups = factors.groupBy(F.floor(F.col("part") / TOGETHER).alias("group"))
        factors = stored(groups.applyInArrow(reduce_factors, "part long, factor binary"), "whitening-factors")
    return _stacked([bytes(r["factor"]) for r in factors.orderBy("part").collect()], width)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> Whitening:
    """Fit at most ``components`` whitening directions on ``vectors`` (``embedding``)."""
    rows, sums = _totals(vectors, scale)
    centre = Whitening(rows, sums, np.zeros((len(sums), 0)), np.zeros(0))
    if not len(sums):
        return centre
    factor = triangular_factor(vectors, centre, scale)
    square = np.zeros((len(sums), len(sums)))
    square[: len(factor)] = factor
    values, vectors_ = directions(square)
    kept = int(np.count_nonzero(values[:components] > 8 * len(sums) * np.finfo(float).eps * max(values[0], np.abs(sums / rows).max())))
    chosen = vectors_[:, :kept]
    chosen = chosen * np.sign(chosen[np.abs(chosen).argmax(axis=0), np.arange(kept)])  # so that reruns agree in sign
    return Whitening(rows, sums, chosen * (np.sqrt(rows) / values[:kept]), values[:kept] ** 2 / (values**2).sum())


def whiten(vectors: DataFrame, fitted: Whitening, scale: int = SCALE) -> DataFrame:
    """``vec_id``, the ``whitened`` components and the exact ``deviation`` of every vector
    that takes part: the squared distance of its scaled entries from their mean, times
    the squared number of fitted rows; null where that exceeds a long."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, whole = whole_vectors(batch.column("embedding"), scale, len(fitted.sums))
            flat = (fitted.centred(whole) @ fitted.weights).ravel()
            # Whole numbers wrap around beyond 64 bits, so a sum that fits is right whatever came before.
            exact = ((fitted.rows * whole - fitted.sums) ** 2).sum(axis=1)
            about = (fitted.rows * fitted.centred(whole)) ** 2
            size = fitted.weights.shape[1]
            columns = [
                batch.column("vec_id").filter(pa.array(usable)),
                pa.array(exact, mask=about.sum(axis=1) >= 2.0**63 * (1 - 1e-9)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1) * size, pa.int32()), pa.array(flat)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    return _vectors(vectors).mapInArrow(apply, "vec_id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry of the covariance of ``whitened`` less the identity."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            rows = batch.column("whitened").flatten().to_numpy().reshape(-1, components)
            rows = np.concatenate([rows, np.ones((len(rows), 1))], axis=1)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["entry", "total"])

    if not components:
        return 0.0
    sums = whitened.select("whitened").mapInArrow(add, "entry long, total double").groupBy("entry").agg(F.sum("total").alias("total"))
    total = np.zeros((components + 1, components + 1))
    for row in sums.collect():
        total.flat[row["entry"]] = row["total"]
    total /= total[-1, -1]
    return float(np.abs(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]) - np.eye(components)).max())


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, a row for each."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    fitted = fit_whitening(vectors)
    rows = whiten(vectors, fitted)
    error = identity_error(rows, len(fitted.explained))
    explained = F.array(*(F.lit(float(x)) for x in fitted.explained)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "place").alias("explained"), F.lit(error).alias("identity_error"),
    )
