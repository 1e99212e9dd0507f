"""Sensitivity of the trimmed and final row counts to the filter thresholds.

Rather than rerunning the build once per combination, the sweep computes the
exact cutoffs of every collection for all quantile offsets together, flags
each trade against every (offset, cap) pair in one pass, and reduces the flags
per (collection, week) and then per collection.  The activity thresholds are
then applied to the per-collection counts, so the whole grid costs one scan of
the priced trades plus one shared cutoff computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_QUANTILE_RESOLUTION
from tradeprep.operators.cutoffs import exact_quantiles
from tradeprep.operators.joins import join_per_key

# Threshold grid of the sweep: quantile offsets out of 1000, USD price caps
# and minimum numbers of active weeks.
SWEEP_OFFSETS = (990, 995, 999, 1000)
SWEEP_CAPS = (1_000_000.0, 5_000_000.0, 10_000_000.0)
SWEEP_MIN_WEEKS = (4, 8, 12, 26)


def filter_threshold_sweep(
    priced: DataFrame,
    offsets: tuple[int, ...] = SWEEP_OFFSETS,
    caps: tuple[float, ...] = SWEEP_CAPS,
    min_weeks: tuple[int, ...] = SWEEP_MIN_WEEKS,
    resolution: int = DEFAULT_QUANTILE_RESOLUTION,
    accuracy: int = 10_000,
    broadcast_max_rows: int = 2_000_000,
) -> DataFrame:
    """``(k, cap, min_weeks, n_trimmed, n_final, n_collections)`` for every
    combination of the three grids."""
    cut = exact_quantiles(
        priced, {f"_cut_{k}": k for k in offsets}, resolution, accuracy=accuracy, broadcast_max_rows=broadcast_max_rows
    )
    named = cut.where(F.col("collection").isNotNull())
    counts = named.select(F.col("collection").alias("_ck"), "n_priced")
    cut = named.select(F.col("collection").alias("_ck"), *[f"_cut_{k}" for k in offsets])
    joined = join_per_key(priced, cut, priced["collection"], "_ck", "left", broadcast_max_rows, counts, "n_priced", "_ck")
    p = F.col("price_usd")
    combos = [(k, i) for k in offsets for i in range(len(caps))]

    def passes(k: int, i: int):
        c = F.col(f"_cut_{k}")
        return (p <= F.lit(float(caps[i]))) & (c.isNull() | (p <= c))

    flags = joined.select(
        priced["collection"].alias("collection"),
        "week_start",
        *[F.when(passes(k, i), 1).otherwise(0).alias(f"_p_{k}_{i}") for k, i in combos],
    )
    per_week = flags.groupBy("collection", "week_start").agg(*[F.sum(f"_p_{k}_{i}").alias(f"_p_{k}_{i}") for k, i in combos])
    per_collection = per_week.groupBy("collection").agg(
        *[F.sum(f"_p_{k}_{i}").alias(f"_n_{k}_{i}") for k, i in combos],
        *[
            F.sum(F.when(F.col("week_start").isNotNull() & (F.col(f"_p_{k}_{i}") > 0), 1).otherwise(0)).alias(f"_w_{k}_{i}")
            for k, i in combos
        ],
    )
    named = F.col("collection").isNotNull()
    totals = per_collection.agg(
        *[F.sum(f"_n_{k}_{i}").alias(f"t_{k}_{i}") for k, i in combos],
        *[
            F.sum(F.when(named & (F.col(f"_w_{k}_{i}") >= w), F.col(f"_n_{k}_{i}")).otherwise(0)).alias(f"f_{k}_{i}_{w}")
            for k, i in combos
            for w in min_weeks
        ],
        *[
            F.sum(F.when(named & (F.col(f"_w_{k}_{i}") >= w), 1).otherwise(0)).alias(f"c_{k}_{i}_{w}")
            for k, i in combos
            for w in min_weeks
        ],
    )
    rows = [(k, i, w) for k, i in combos for w in min_weeks]
    stacked = ", ".join(f"{k}, {float(caps[i])!r}D, {w}, `t_{k}_{i}`, `f_{k}_{i}_{w}`, `c_{k}_{i}_{w}`" for k, i, w in rows)
    return totals.selectExpr(
        f"stack({len(rows)}, {stacked}) AS (k, cap, min_weeks, n_trimmed, n_final, n_collections)"
    ).select(
        F.col("k").cast("int"),
        F.col("cap").cast("double"),
        F.col("min_weeks").cast("int"),
        F.coalesce("n_trimmed", F.lit(0)).cast("bigint").alias("n_trimmed"),
        F.coalesce("n_final", F.lit(0)).cast("bigint").alias("n_final"),
        F.coalesce("n_collections", F.lit(0)).cast("bigint").alias("n_collections"),
    )
