"""The price index against a dense least-squares fit, and resales of a much traded token."""

import random
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest

from tradeprep.operators.price_index import market_price_index
from tradeprep.operators.resales import token_resales

MONDAY = date(2021, 1, 4)


def dense_index(rows):
    """Fit one unknown per collection and week at once; index against the first linked week."""
    weeks, names = sorted({r[1] for r in rows}), sorted({r[0] for r in rows})
    matrix = np.array([[r[0] == c for c in names] + [r[1] == w for w in weeks] for r in rows], dtype=float)
    level = np.linalg.lstsq(matrix, np.log([r[2] for r in rows]), rcond=None)[0][len(names):]
    base = {w: w for w in weeks}
    for _ in weeks:
        for c in names:
            traded = {r[1] for r in rows if r[0] == c}
            first = min(base[w] for w in traded)
            base.update({w: first for w in traded})
    return {w: (base[w], float(np.exp(level[i] - level[weeks.index(base[w])]))) for i, w in enumerate(weeks)}


def fitted(spark, rows):
    df = spark.createDataFrame(rows, "collection string, week_start date, price_usd double")
    return {r["week_start"]: r for r in market_price_index(df).collect()}


def made_up_trades(seed=3):
    """Collections of very different prices; those named ``late`` trade in weeks of their own."""
    rng = random.Random(seed)
    rows = []
    for name, level, weeks in [("a", 1e-3, range(0, 9)), ("b", 1e5, range(5, 14)), ("c", 20.0, range(0, 14, 3)), ("late", 7.0, range(20, 24))]:
        for w in weeks:
            rows += [(name, MONDAY + timedelta(weeks=w), level * 1.1**w * rng.lognormvariate(0, 0.4)) for _ in range(rng.randint(1, 5))]
    return rows + rows[:4]


def test_index_equals_a_dense_fit(spark):
    rows = made_up_trades()
    got, want = fitted(spark, rows + [("a", MONDAY, 0.0), ("a", MONDAY, None), ("a", None, 5.0)]), dense_index(rows)
    assert set(got) == set(want) and len({base for base, _ in want.values()}) == 2
    for week, (base, index) in want.items():
        mine = [r for r in rows if r[1] == week]
        assert got[week]["base_week"] == base
        assert got[week]["price_index"] == pytest.approx(index, rel=1e-9)
        assert (got[week]["n_trades"], got[week]["n_collections"]) == (len(mine), len({r[0] for r in mine}))


def test_dearer_collections_do_not_move_the_index(spark):
    rows = made_up_trades()
    dearer = [(c, w, p * 1e6 if c == "b" else p) for c, w, p in rows]
    got, want = fitted(spark, dearer), fitted(spark, rows)
    assert all(got[w]["price_index"] == pytest.approx(want[w]["price_index"], rel=1e-9) for w in want)


def test_index_of_no_trades(spark):
    assert fitted(spark, []) == {}


def test_index_of_final_trades(spark, sf001):
    from tradeprep import jobs

    rows = [(r["collection"], r["week_start"], r["price_usd"]) for r in jobs.keep_active_collections(spark, sf001).collect()]
    rows = [r for r in rows if r[1] is not None and r[2] > 0]
    got, want = {r["week_start"]: r for r in jobs.market_price_index(spark, sf001).collect()}, dense_index(rows)
    assert {w: r["base_week"] for w, r in got.items()} == {w: base for w, (base, _) in want.items()}
    assert all(got[w]["price_index"] == pytest.approx(index, rel=1e-6) for w, (_, index) in want.items())


def test_every_resale_of_a_busy_token(spark):
    rng, start = random.Random(5), datetime(2021, 1, 1, tzinfo=timezone.utc)
    # Many sales at one instant, idle months, and a second token with a single sale.
    times = [start + timedelta(hours=rng.choice([0, 1, 5, 200, 900, 5000]) + i // 9) for i in range(300)]
    sales = [("c", "1", t, i % 4, f"x{i % 50:02}", i, "ERC721", float(i)) for i, t in enumerate(times)]
    schema = "collection string, token_id string, timestamp timestamp, block_number long, tx_hash string, log_index int, token_type string, price_eth double"
    rates = spark.createDataFrame([(start.date(), 2.0), (start.date(), 4.0), (start.date(), None)], "date date, usd_eth_rate double")
    df = spark.createDataFrame([*sales, ("c", "2", start, 0, "y", 0, "ERC721", 1.0), ("c", "1", start, 0, "z", 0, "ERC1155", 1.0)], schema)
    got = {r["log_index"]: r for r in token_resales(df, rates).collect()}
    line = sorted(sales, key=lambda s: s[2:6])
    assert len(got) == len(line) - 1
    for before, after in zip(line, line[1:]):
        row = got[after[5]]
        assert (row["bought_eth"], row["sold_eth"]) == (before[7], after[7])
        assert row["sold_usd"] == (after[7] * 3.0 if after[2].date() == start.date() else None)
        assert row["bought_usd"] == (before[7] * 3.0 if before[2].date() == start.date() else None)
