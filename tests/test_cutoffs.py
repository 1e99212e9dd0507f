"""Per-collection cutoffs against a brute-force nearest rank.

The values are made up for the test: one collection holding most rows, ties,
zero and negative prices, NULL and NaN prices and a NULL collection.
"""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tradeprep.operators.cutoffs import approx_cutoffs, exact_cutoffs, exact_quantiles
from tradeprep.operators.ranks import quantile_boundaries

SCHEMA = StructType([StructField("collection", StringType()), StructField("price_usd", DoubleType())])


def make_rows(seed=7):
    rnd = random.Random(seed)
    rows = [("hot", float(rnd.randint(0, 5000))) for _ in range(30_000)]
    rows += [("hot", 1e9)] * 20
    for c in range(60):
        n = rnd.choice([1, 2, 3, 999, 1000, 1001, 1500])
        rows += [(f"c{c}", round(rnd.uniform(-5, 100), 2)) for _ in range(n)]
    rows += [("ties", 1.0)] * 2500
    rows += [(None, float(i)) for i in range(1200)]
    rows += [("odd", None), ("odd", float("nan")), ("odd", 0.0), ("odd", -3.0), ("only_null", None)]
    rnd.shuffle(rows)
    return rows


def brute(rows, resolution, offset):
    groups = defaultdict(list)
    for c, v in rows:
        if v is not None and not math.isnan(v):
            groups[c].append(v)
    out = {}
    for c, vals in groups.items():
        vals.sort()
        n = len(vals)
        r = max(1, -(-n * offset // resolution))
        out[c] = (n, vals[r - 1], vals)
    return out


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(8)


@pytest.mark.parametrize("offset", [0, 1, 500, 990, 999, 1000])
def test_exact_matches_brute_force(frame, rows, offset):
    want = brute(rows, 1000, offset)
    got = {r["collection"]: (r["n_priced"], r["local_p999"]) for r in exact_cutoffs(frame, 1000, offset).collect()}
    assert got == {c: (n, v) for c, (n, v, _) in want.items()}


def test_exact_recovers_when_the_sketch_band_misses(frame, rows):
    want = brute(rows, 1000, 999)
    got = exact_cutoffs(frame, 1000, 999, accuracy=10, band_margin=0.0).collect()
    assert {r["collection"]: (r["n_priced"], r["local_p999"]) for r in got} == {c: (n, v) for c, (n, v, _) in want.items()}


def test_small_collection_cutoff_is_its_maximum(frame, rows):
    want = brute(rows, 1000, 999)
    for r in exact_cutoffs(frame).collect():
        n, _, vals = want[r["collection"]]
        assert r["local_p999"] in vals
        if n < 1000:
            assert r["local_p999"] == vals[-1]


def _rank_window(vals, value):
    lo = next(i for i, v in enumerate(vals) if v == value) + 1
    hi = len(vals) - next(i for i, v in enumerate(reversed(vals)) if v == value)
    return lo, hi


def test_approx_rank_error_is_bounded(frame, rows):
    want = brute(rows, 1000, 999)
    for r in approx_cutoffs(frame).collect():
        n, _, vals = want[r["collection"]]
        assert r["n_priced"] == n
        target = max(1, -(-n * 999 // 1000))
        e = -(-n // 1_000_000) + 1
        lo, hi = _rank_window(vals, r["local_p999"])
        assert lo - e <= target <= hi + e


def test_grid_bounds_and_order(frame, rows):
    want = brute(rows, 100, 0)
    for r in quantile_boundaries(frame, 100).collect():
        n, _, vals = want[r["collection"]]
        grid = r["boundaries"]
        assert len(grid) == 101
        assert grid[0] == vals[0] and grid[-1] == vals[-1]
        assert grid == sorted(grid)
        e = -(-n // 1_000_000) + 1
        for i, v in enumerate(grid):
            target = max(1, -(-n * i // 100))
            lo, hi = _rank_window(vals, v)
            assert lo - e <= target <= hi + e


def test_several_offsets_in_one_pass(frame, rows):
    offsets = {"q0": 0, "q500": 500, "q990": 990, "q1000": 1000}
    got = {r["collection"]: r for r in exact_quantiles(frame, offsets, 1000).collect()}
    for name, k in offsets.items():
        want = brute(rows, 1000, k)
        assert {c: (r["n_priced"], r[name]) for c, r in got.items()} == {c: (n, v) for c, (n, v, _) in want.items()}


def test_several_offsets_recover_from_missed_bands(frame, rows):
    offsets = {"a": 10, "b": 999}
    got = {r["collection"]: r for r in exact_quantiles(frame, offsets, 1000, accuracy=10, band_margin=0.0).collect()}
    for name, k in offsets.items():
        want = brute(rows, 1000, k)
        assert {c: r[name] for c, r in got.items()} == {c: v for c, (_, v, _) in want.items()}


def test_exact_cutoffs_without_broadcasts_split_hot_collections(frame, rows):
    want = brute(rows, 1000, 999)
    got = exact_cutoffs(frame, 1000, 999, broadcast_max_rows=0).collect()
    assert {r["collection"]: (r["n_priced"], r["local_p999"]) for r in got} == {c: (n, v) for c, (n, v, _) in want.items()}


@pytest.mark.parametrize("accuracy", [10_000, 50])
def test_refinement_passes_keep_the_result_exact(frame, rows, accuracy):
    offsets = {"q5": 5, "q999": 999}
    got = {
        r["collection"]: r
        for r in exact_quantiles(frame, offsets, 1000, accuracy=accuracy, max_band_rows=10, max_refinements=3).collect()
    }
    for name, k in offsets.items():
        want = brute(rows, 1000, k)
        assert {c: r[name] for c, r in got.items()} == {c: v for c, (_, v, _) in want.items()}
