"""A weekly price index that compares every collection only with itself.

The index is the least-squares fit of ``ln(price) = collection level + week level``.
A plain weekly mean would rise whenever dearer collections happen to trade.  Here a
collection that traded in two weeks says how prices moved between them, and the fit
reconciles all of these moves.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeprep.operators.sizing import materialize


def _week_moves(cells: DataFrame) -> DataFrame:
    """How log prices moved between any two weeks, over the collections traded in both.

    Eliminating the collection levels from the normal equations leaves one term for
    each two weeks of a collection, with weight ``n_a * n_b / n``.  Summed over the
    collections these are at most as many rows as the calendar has pairs of weeks, and
    every task adds up its own terms before they are shuffled.
    """
    cell = F.struct("week", "n", "level")
    weeks = cells.groupBy("collection").agg(F.sort_array(F.collect_list(cell)).alias("weeks"), F.sum("n").alias("n"))
    later = F.expr("slice(weeks, place + 2, size(weeks))")
    pairs = weeks.select("n", "weeks", F.posexplode("weeks").alias("place", "a")).select("n", "a", F.explode(later).alias("b"))
    weight = F.col("a.n") * F.col("b.n") / F.col("n")
    return pairs.groupBy(F.col("a.week").alias("a"), F.col("b.week").alias("b")).agg(
        F.sum(weight).alias("weight"), F.sum(weight * (F.col("b.level") - F.col("a.level"))).alias("move")
    )


def _week_levels(weeks: list[date], moves: list[tuple[date, date, float, float]]) -> list[tuple[date, date, float]]:
    """``(week, base week, level above the base week)``: solves the fit within each set of linked weeks."""
    at = {week: i for i, week in enumerate(weeks)}
    links, pull = np.zeros((len(weeks), len(weeks))), np.zeros(len(weeks))
    for a, b, weight, move in moves:
        links[at[a], at[b]] = links[at[b], at[a]] = weight
        pull[at[b]] += move
        pull[at[a]] -= move
    levels, placed = [], np.zeros(len(weeks), dtype=bool)
    for base in range(len(weeks)):
        if placed[base]:
            continue
        linked, new = np.zeros(len(weeks), dtype=bool), np.arange(len(weeks)) == base
        while new.any():
            linked |= new
            new = (links[new] > 0).any(axis=0) & ~linked
        placed |= linked
        others = np.flatnonzero(linked)[1:]  # the base week comes first and has level 0
        system = np.diag(links[others].sum(axis=1)) - links[np.ix_(others, others)]
        levels.append((weeks[base], weeks[base], 0.0))
        levels += [(weeks[i], weeks[base], float(x)) for i, x in zip(others, np.linalg.solve(system, pull[others]))]
    return levels


def market_price_index(trades: DataFrame, key: str = "collection", week: str = "week_start", price: str = "price_usd") -> DataFrame:
    """One row per week: ``base_week``, ``n_trades``, ``n_collections`` and ``price_index``.

    Takes the rows with a positive price and a week; NULL collections count as one
    collection.  ``price_index`` is 1 in the base week, the earliest week that is linked
    through collections traded in both.  The trades are reduced to one row per collection and
    week, then to one per two weeks; only the latter, bounded by the calendar, are solved in
    one place.
    """
    p = F.col(f"`{price}`")
    cells = trades.where((p > 0) & F.col(f"`{week}`").isNotNull()).groupBy(F.col(f"`{key}`").alias("collection"), F.col(f"`{week}`").alias("week"))
    cells = materialize(cells.agg(F.count(F.lit(1)).alias("n"), F.avg(F.ln(p)).alias("level")))
    per_week = cells.groupBy("week").agg(F.sum("n").alias("n_trades"), F.count(F.lit(1)).alias("n_collections"))
    weeks = sorted(r["week"] for r in per_week.select("week").collect())
    levels = _week_levels(weeks, [tuple(r) for r in _week_moves(cells).collect()])
    solved = trades.sparkSession.createDataFrame(levels, "week date, base_week date, level double")
    return per_week.join(F.broadcast(solved), "week").select(
        F.col("week").alias("week_start"), "base_week", "n_trades", "n_collections", F.exp("level").alias("price_index")
    )
