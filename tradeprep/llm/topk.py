"""Exact top-k search by inner product, with a table of pivot distances.

Components are scaled and floored to integers, so scores are exact.  Every
vector is lifted by one more coordinate to a common length, which makes the
nearest vectors those with the highest inner products.  The distances of all
vectors to many pivots are computed once.  For a query, the largest
difference between its own and a candidate's pivot distances bounds their
distance from below, hence the score from above.  Candidates are evaluated in
the order of this bound until no remaining bound reaches the k-th best score.

Queries and candidates are cut into blocks, and every pair of blocks is a task
of bounded size; the k best of each pair are merged.  Scores against a fixed
seed of candidates give every query a first threshold.

Vectors that are null, or hold null or non-finite components, take no part.  Scaled
components of 2**31 or more raise an error.  A shorter vector counts as padded with zeros.
Equal scores are ordered by smaller ``vec_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeprep.llm.shared import stored

SEEDS, PIVOTS = 1024, 32
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16384
#: Queries evaluated together, and candidates per step of the bound order.
TOGETHER, STEP = 64, 4096
#: Below every score; can be negated.
_NONE = -(2**63) + 1


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Packed float64 vectors as rows, padded with zeros to ``width``."""
    out = np.zeros((len(column), width))
    for i, packed in enumerate(column):
        values = np.frombuffer(packed.as_buffer(), np.float64)
        out[i, : len(values)] = values
    return out


def _pack(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed, widths, norms = [], [], [], []
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                values = vector.values
                if values is None or values.null_count or vec_id is None:
                    continue
                whole = np.floor(scale * values.to_numpy(zero_copy_only=False).astype(np.float64))
                if np.isfinite(whole).all():
                    if (np.abs(whole) >= 2**31).any():
                        raise ValueError(f"vector {vec_id} has components too large for exact scores")
                    ids.append(vec_id)
                    packed.append(whole.tobytes())
                    widths.append(len(whole))
                    norms.append(float(whole @ whole))
            columns = [pa.array(ids, pa.int64()), pa.array(packed, pa.binary()), pa.array(widths, pa.int32()), pa.array(norms, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "width", "norm"])

    return pack


def _inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of integer rows; as floats where those are exact."""
    largest = a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0)
    if largest < 2**24:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    return (a @ b.T).astype(np.int64) if largest < 2**53 else a.astype(np.int64) @ b.astype(np.int64).T


def _search(seeds: np.ndarray, seed_ids: np.ndarray, width: int, longest: float, k: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    pivots = seeds[:PIVOTS]
    lift = np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0))

    def distances(x: np.ndarray, lifted: bool) -> np.ndarray:
        norm = (x**2).sum(1)
        extra = np.sqrt(np.maximum(longest - norm, 0)) if lifted else np.zeros(len(x))
        squared = (longest if lifted else norm[:, None]) + longest - 2 * (x @ pivots.T + extra[:, None] * lift)
        return np.sqrt(np.maximum(squared, 0)).T.astype(np.float32)

    def search(key: tuple, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out: list[np.ndarray] = [np.zeros((0, 3), np.int64)]
        if queries.num_rows and candidates.num_rows:
            order = np.argsort(candidates.column("vec_id").to_numpy())
            ids = candidates.column("vec_id").to_numpy()[order]
            x = _matrix(candidates.column("vector"), width)[order]
            table = distances(x, True)
            q_ids, q = queries.column("vec_id").to_numpy(), _matrix(queries.column("vector"), width)
            for at in range(0, len(q), TOGETHER):
                out += _block(q_ids[at : at + TOGETHER], q[at : at + TOGETHER], ids, x, table)
        found = np.concatenate(out)
        return pa.table({"query_id": found[:, 0], "vec_id": found[:, 1], "score": found[:, 2]})

    def _block(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, table: np.ndarray) -> list[np.ndarray]:
        first = _inner(q, seeds)
        first[q_ids[:, None] == seed_ids] = _NONE
        floor = np.partition(first, -k, axis=1)[:, -k] if len(seeds) > k else np.full(len(q), _NONE)
        away = np.zeros((len(q), len(ids)), np.float32)
        for own, others in zip(distances(q, False), table):
            np.maximum(away, np.abs(own[:, None] - others), out=away)
        # The margin covers the rounding of distances held in single precision.
        away = np.maximum(away.astype(np.float64) - 1e-5 * np.sqrt(longest) - 1e-3, 0)
        bound = ((q**2).sum(1)[:, None] + longest - away**2) / 2 + 1
        reach = np.where(bound >= floor[:, None], bound, -np.inf).max(axis=0)
        order = np.argsort(-reach, kind="stable")
        best_score = np.full((len(q), 0), 0, np.int64)
        best_at = np.zeros((len(q), 0), np.int64)
        rows = np.arange(len(q))[:, None]
        for at in range(0, len(order), STEP):
            some = order[at : at + STEP]
            if reach[some[0]] == -np.inf or best_score.shape[1] >= k and (bound[:, order[at:]].max(axis=1) < best_score[:, k - 1]).all():
                break
            scores = _inner(q, x[some])
            scores[q_ids[:, None] == ids[some]] = _NONE
            scores = np.concatenate([best_score, scores], axis=1)
            places = np.concatenate([best_at, np.broadcast_to(some, (len(q), len(some)))], axis=1)
            if scores.shape[1] > k:  # all that reach the k-th best, so ties are settled by id
                edge = np.partition(scores, -k, axis=1)[:, -k]
                most = int((scores >= edge[:, None]).sum(axis=1).max())
                pick = np.argpartition(-scores, min(most, scores.shape[1]) - 1, axis=1)[:, :most]
                scores, places = scores[rows, pick], places[rows, pick]
            sort = np.lexsort((places, -scores), axis=1)[:, :k]
            best_score, best_at = scores[rows, sort], places[rows, sort]
        real = best_score > _NONE
        return [np.stack([np.broadcast_to(q_ids[:, None], best_at.shape)[real], ids[best_at[real]], best_score[real]], axis=1)]

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 64) -> DataFrame:
    """The ``k`` highest scores of every query against all other ``vectors``
    (``vec_id``, ``embedding``): ``query_id``, ``rank`` from 1, ``vec_id``, ``score``."""
    packed = vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_pack(scale), "vec_id long, vector binary, width int, norm double")
    packed = stored(packed, "vectors")
    size = packed.agg(F.count("*").alias("rows"), F.max("width").alias("width"), F.max("norm").alias("longest"), F.count_if(is_query).alias("queries")).first()
    seeds = packed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SEEDS).select("vec_id", "vector").collect()
    width = size["width"] or 0
    seed_rows = _matrix(pa.array([bytes(r["vector"]) for r in seeds], pa.binary()), width)
    search = _search(seed_rows, np.array([r["vec_id"] for r in seeds], np.int64), width, size["longest"] or 0.0, k)

    query_blocks, blocks = -(-size["queries"] // QUERY_BLOCK) or 1, -(-size["rows"] // CANDIDATE_BLOCK) or 1
    spot = F.xxhash64("vec_id", F.lit("block"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = packed.where(is_query).select("vec_id", "vector", F.pmod(spot, F.lit(query_blocks)).cast("int").alias("q")).withColumn("c", every(blocks))
    candidates = packed.select("vec_id", "vector", F.pmod(spot, F.lit(blocks)).cast("int").alias("c")).withColumn("q", every(query_blocks))
    pairs = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c"))
    found = pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_k(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, 20)
