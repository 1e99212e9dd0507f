"""Per-collection USD price cutoffs: exact nearest rank, or within a rank error.

The cutoff of a collection is the value at rank ``max(1, ceil(n * k / R))``
of its ``n`` priced trades (``price_usd`` neither NULL nor NaN) in ascending
order.  A NULL collection is a group of its own; it never matches a trade
later, because joins on ``collection`` are not null-safe.

Exact cutoffs without sorting a whole collection in one task
------------------------------------------------------------
A window ``PARTITION BY collection ORDER BY price`` would sort every
collection inside a single task, and one collection may hold a third of all
trades.  Instead the exact value is found by narrowing a value band around
the target rank with grouped aggregations, all of which combine partially in
every task before any shuffle:

1. A small mergeable sketch (``percentile_approx`` at accuracy 10,000, so
   its summaries stay small and cheap to merge) gives each collection a grid
   of 1,001 quantile boundaries and its exact count.  The two boundaries that
   surely enclose the target rank form the first band: about a thousandth of
   the collection.
2. While some band may still hold more than a million values (only a very
   large collection's can), a refinement pass counts, per collection, the
   trades below the band exactly and sketches only the trades inside it; the
   same grid rule on that sketch shrinks the band by another factor of about
   a thousand.
3. A last pass counts trades per (collection, value inside the band), and a
   running sum over those few rows, after the exact count below the band,
   finds the value whose cumulative count first reaches the target rank.

If a sketch ever misses, step 3 notices (the rank falls outside the band)
and those collections are redone with the band opened to all of their
values, so the result is exact in every case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_QUANTILE_OFFSET, DEFAULT_QUANTILE_RESOLUTION
from tradeprep.operators.joins import join_per_key
from tradeprep.operators.ranks import nearby_values, priced_values, target_rank
from tradeprep.operators.sizing import broadcast_if_small, materialize

CUTOFF_COLUMNS = ("collection", "n_priced", "local_p999")

_BELOW, _INSIDE, _ABOVE = 0, 1, 2


def _pick_rank(counted: DataFrame, ranks: DataFrame) -> DataFrame:
    """Value holding rank ``_r`` in ``counted`` (``_key, _j, _tag, _v, _c``).

    Within each collection and offset ``_j``, rows are ordered below-band
    first, then band values ascending, then the above-band row; the picked
    row is the one whose running count first reaches ``_r``.  ``_tag`` tells
    whether it lies inside the band.
    """
    w = (
        Window.partitionBy("_key", "_j")
        .orderBy("_tag", "_v")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cum = counted.withColumn("_cum", F.sum("_c").over(w))
    return (
        cum.join(ranks, cum["_key"].eqNullSafe(ranks["_rk"]) & (cum["_j"] == ranks["_rj"]))
        .where((F.col("_cum") >= F.col("_r")) & ((F.col("_cum") - F.col("_c")) < F.col("_r")))
        .select("_key", "_j", "_n", "_tag", F.col("_v").alias("_cutoff"))
    )


GRID_POINTS = 1000


def _grid_band(
    n: Column, r: Column, grid: Column, accuracy: int, band_margin: float | None
) -> tuple[Column, Column, Column]:
    """Grid boundaries that enclose rank ``r`` of ``n`` values, and about how
    many values lie between them.

    ``grid[i]`` approximates the value at rank ``ceil(i * n / G)`` with a
    rank error of at most ``n / accuracy``; widening by that error (plus one
    for rounding) on both sides keeps the target between the two picks.
    ``band_margin`` replaces the error with a share of ``n``.
    """
    g = GRID_POINTS
    slack = F.ceil(n / F.lit(float(accuracy))) + 1 if band_margin is None else F.ceil(n * F.lit(float(band_margin)))
    a = F.greatest(F.lit(0), F.floor((r - slack) * F.lit(g) / n)).cast("int")
    b = F.least(F.lit(g), F.ceil((r + slack) * F.lit(g) / n)).cast("int")
    size = F.ceil((b - a) * n / F.lit(g)) + 2 * slack + 1
    return grid[a], grid[b], size.cast("bigint")


def exact_quantiles(
    trades: DataFrame,
    offsets: dict[str, int],
    resolution: int = DEFAULT_QUANTILE_RESOLUTION,
    key: str = "collection",
    value: str = "price_usd",
    accuracy: int = 10_000,
    broadcast_max_rows: int = 2_000_000,
    band_margin: float | None = None,
    max_refinements: int = 3,
    max_band_rows: int = 1_000_000,
) -> DataFrame:
    """Exact nearest-rank values of several quantiles per collection at once.

    ``offsets`` maps an output column name to its offset ``k`` out of
    ``resolution``.  Returns ``(collection, n_priced, <one column per
    name>)``, computed from per-key tables kept in the checkpoint folder, so
    reading it again does not rescan the trades.  All quantiles share every
    pass: each priced trade meets one band per offset.  ``accuracy`` is the
    sketch accuracy.  Refinement passes run, at most ``max_refinements``
    times, while some band may still hold more than ``max_band_rows`` values,
    so that the final per-collection window stays small.  ``band_margin`` (a
    share of the band's population) replaces the sketch's stated error when
    widening a band.
    """
    names = list(offsets)
    ks = [int(offsets[n]) for n in names]
    vals = priced_values(trades, key, value)
    grid_q = [i / GRID_POINTS for i in range(GRID_POINTS + 1)]

    summary = materialize(
        vals.groupBy("_key").agg(
            F.count(F.lit(1)).alias("_n"),
            F.percentile_approx("_value", grid_q, accuracy).alias("_grid"),
        ).select(F.col("_key").alias("_rk"), "_n", "_grid")
    )
    counts = summary.select("_rk", "_n")
    per_offset = summary.select(
        "_rk",
        "_n",
        "_grid",
        F.explode(
            F.array(*[F.struct(F.lit(j).alias("_rj"), target_rank(F.col("_n"), resolution, k).alias("_r")) for j, k in enumerate(ks)])
        ).alias("_e"),
    ).select("_rk", "_n", "_grid", "_e._rj", "_e._r")
    lo, hi, size = _grid_band(F.col("_n"), F.col("_r"), F.col("_grid"), accuracy, band_margin)
    bands = materialize(per_offset.select("_rk", "_rj", "_n", "_r", lo.alias("_lo"), hi.alias("_hi"), size.alias("_size")))

    def with_bands(current: DataFrame) -> DataFrame:
        return join_per_key(
            vals, current, vals["_key"], "_rk", "inner", broadcast_max_rows,
            counts=counts, count_column="_n", key_column="_rk", null_safe=True,
        )

    for _ in range(int(max_refinements)):
        largest = bands.agg(F.max("_size").alias("m")).first()["m"]
        if largest is None or largest <= max_band_rows:
            break
        joined = with_bands(bands)
        inside = (F.col("_value") >= F.col("_lo")) & (F.col("_value") <= F.col("_hi"))
        refined = joined.groupBy("_rk", "_rj").agg(
            F.first("_n").alias("_n"),
            F.first("_r").alias("_r"),
            F.first("_lo").alias("_lo"),
            F.first("_hi").alias("_hi"),
            F.sum(F.when(F.col("_value") < F.col("_lo"), 1).otherwise(0)).alias("_below"),
            F.sum(F.when(inside, 1).otherwise(0)).alias("_m"),
            F.percentile_approx(F.when(inside, F.col("_value")), grid_q, accuracy).alias("_grid"),
        )
        local_r = F.col("_r") - F.col("_below")
        lo2, hi2, size2 = _grid_band(F.col("_m"), local_r, F.col("_grid"), accuracy, band_margin)
        usable = (local_r >= 1) & (local_r <= F.col("_m"))
        bands = materialize(
            refined.select(
                "_rk",
                "_rj",
                "_n",
                "_r",
                F.when(usable, lo2).otherwise(F.col("_lo")).alias("_lo"),
                F.when(usable, hi2).otherwise(F.col("_hi")).alias("_hi"),
                F.when(usable, size2).otherwise(F.col("_m")).alias("_size"),
            )
        )

    tag = (
        F.when(F.col("_value") < F.col("_lo"), _BELOW)
        .when(F.col("_value") > F.col("_hi"), _ABOVE)
        .otherwise(_INSIDE)
    )
    counted = (
        with_bands(bands)
        .select("_key", "_rj", tag.alias("_tag"), "_value")
        .groupBy(
            "_key",
            F.col("_rj").alias("_j"),
            "_tag",
            F.when(F.col("_tag") == _INSIDE, F.col("_value")).alias("_v"),
        )
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranks = bands.select("_rk", "_n", "_rj", "_r")
    picked = materialize(_pick_rank(counted, broadcast_if_small(ranks, broadcast_max_rows)))

    result = picked.where(F.col("_tag") == _INSIDE).select("_key", "_j", "_n", "_cutoff")
    missed = picked.where(F.col("_tag") != _INSIDE).select(F.col("_key").alias("_mk"), F.col("_j").alias("_mj"))
    if missed.limit(1).count() > 0:
        missed = broadcast_if_small(missed, broadcast_max_rows)
        missed_ranks = ranks.join(missed, ranks["_rk"].eqNullSafe(missed["_mk"]) & (ranks["_rj"] == missed["_mj"]), "left_semi")
        missed_keys = missed.select("_mk").distinct()
        values = (
            vals.join(missed_keys, vals["_key"].eqNullSafe(missed_keys["_mk"]), "left_semi")
            .groupBy("_key", F.col("_value").alias("_v"))
            .agg(F.count(F.lit(1)).alias("_c"))
        )
        full = values.join(missed, values["_key"].eqNullSafe(missed["_mk"])).select(
            "_key", F.col("_mj").alias("_j"), F.lit(_INSIDE).alias("_tag"), "_v", "_c"
        )
        result = result.unionByName(_pick_rank(full, missed_ranks).select("_key", "_j", "_n", "_cutoff"))

    wide = result.groupBy("_key").agg(
        F.max("_n").alias("n_priced"),
        *[F.max(F.when(F.col("_j") == j, F.col("_cutoff"))).alias(name) for j, name in enumerate(names)],
    )
    return wide.select(F.col("_key").alias(key), "n_priced", *names)


def exact_cutoffs(
    trades: DataFrame,
    resolution: int = DEFAULT_QUANTILE_RESOLUTION,
    offset: int = DEFAULT_QUANTILE_OFFSET,
    key: str = "collection",
    value: str = "price_usd",
    accuracy: int = 10_000,
    broadcast_max_rows: int = 2_000_000,
    name: str = "local_p999",
    band_margin: float | None = None,
) -> DataFrame:
    """Exact nearest-rank cutoff per collection: ``(collection, n_priced, <name>)``."""
    return exact_quantiles(
        trades,
        {name: offset},
        resolution,
        key=key,
        value=value,
        accuracy=accuracy,
        broadcast_max_rows=broadcast_max_rows,
        band_margin=band_margin,
    )


def approx_cutoffs(
    trades: DataFrame,
    resolution: int = DEFAULT_QUANTILE_RESOLUTION,
    offset: int = DEFAULT_QUANTILE_OFFSET,
    key: str = "collection",
    value: str = "price_usd",
    accuracy: int = 1_000_000,
    name: str = "local_p999",
) -> DataFrame:
    """Cutoff per collection whose rank is off by at most ``n / accuracy``, rounded up.

    It is always one of the collection's prices, and ``n_priced`` is exact.  Counted
    value ranges narrow enough for that error give it without looking at single prices.
    """
    return nearby_values(trades, resolution, offset, key, value, accuracy, name)


def price_cutoffs(trades: DataFrame, config) -> DataFrame:
    """Cutoffs of ``config.cutoff_method`` with the thresholds of ``config``.

    ``config.rank_accuracy`` bounds the rank error of the approximate method; the
    exact method uses small sketches only to narrow its bands.
    """
    if config.cutoff_method == "approx":
        return approx_cutoffs(trades, config.quantile_resolution, config.quantile_offset, accuracy=config.rank_accuracy)
    return exact_cutoffs(
        trades,
        config.quantile_resolution,
        config.quantile_offset,
        broadcast_max_rows=config.broadcast_max_rows,
    )
