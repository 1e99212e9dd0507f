"""Whitening against numpy's eigenvectors.  All vectors are made up."""

import math

import numpy as np
import pytest

from tradeprep.llm import whitening
from tradeprep.llm.bidiagonal import directions

SCHEMA = "vec_id long, embedding array<float>, deviation string"


@pytest.mark.parametrize("name", ["random", "same", "chain", "rank", "zero", "one", "repeated", "isotropic"])
def test_directions_of_hard_matrices(name):
    rng = np.random.default_rng(1)
    chain = np.diag(np.abs(np.arange(21.0) - 10) + 11) + np.eye(21, k=1) + np.eye(21, k=-1)  # pairs of nearly equal values
    a = {
        "random": np.triu(rng.normal(size=(40, 40))),
        "same": np.eye(6),
        "chain": np.linalg.cholesky(chain).T,
        "rank": rng.normal(size=(10, 3)) @ rng.normal(size=(3, 10)),
        "zero": np.zeros((3, 3)),
        "one": np.array([[-2.0]]),
        "repeated": np.linalg.qr(np.repeat(rng.normal(size=(50, 8)), 2, axis=1), mode="r"),
        "isotropic": 3 * np.linalg.qr(rng.normal(size=(30, 30)))[0],
    }[name]
    values, vectors = directions(a)
    largest = max(values[0], 1e-300)
    assert np.allclose(values, np.linalg.svd(a)[1], atol=1e-14 * largest)
    assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-11)
    assert np.allclose(np.linalg.norm(a @ vectors, axis=0), values, atol=1e-11 * largest)


def test_whitened_rows_equal_eigenvectors(table, monkeypatch):
    monkeypatch.setattr(whitening, "TOGETHER", 2)  # so that factors are reduced in several rounds
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(900, 12)) * np.linspace(0.1, 1, 12) + 3).astype(np.float32)
    odd = [(-1, None), (-2, [None] * 12), (-3, [float("nan")] + [0.0] * 11), (-4, [float("inf")] * 12)]
    short = [(None, [1.0, 2.0]), (5000, []), (5000, [])]
    data = [(i, r.tolist()) for i, r in enumerate(rows)] + short
    vectors = table([(i, v, "x") for i, v in data + odd], SCHEMA).repartition(9)
    fitted = whitening.fit_whitening(vectors, 5)
    got = whitening.whiten(vectors, fitted)
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in list(v) + [0.0] * (12 - len(v))] for _, v in data])
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    e, axes = np.linalg.eigh(centred.T @ centred / n)
    e, axes = e[::-1], axes[:, ::-1]
    assert fitted.rows == n and np.allclose(fitted.explained, e[:5] / e.sum())
    want = {i: (((n * r - total) ** 2).sum(), c) for (i, _), r, c in zip(data, x, centred @ axes[:, :5] / np.sqrt(e[:5]))}
    found = got.collect()
    assert len(found) == n
    sign = np.sign(np.array(next(r["whitened"] for r in found if r["vec_id"] == 0)) * want[0][1])
    for r in found:
        assert r["deviation"] == want[r["vec_id"]][0]
        assert np.allclose(np.array(r["whitened"]) * sign, want[r["vec_id"]][1], atol=1e-9)
    assert whitening.identity_error(got, 5) < 1e-12


def test_few_and_equal_vectors(table):
    same = whitening.fit_whitening(table([(i, [0.5, 0.25], "x") for i in range(4)], SCHEMA))
    assert same.rows == 4 and len(same.explained) == 0
    line = table([(i, [float(i), 2.0 * i, 7.0], "x") for i in range(5)], SCHEMA)
    fitted = whitening.fit_whitening(line)
    assert np.allclose(fitted.explained, [1.0])
    assert whitening.identity_error(whitening.whiten(line, fitted), 1) < 1e-12


def test_empty_and_too_large(table):
    empty = table([], SCHEMA)
    fitted = whitening.fit_whitening(empty)
    assert fitted.rows == 0 and whitening.whiten(empty, fitted).count() == 0
    with pytest.raises(Exception, match="too large"):
        whitening.fit_whitening(table([(1, [1e30], "x")], SCHEMA))
    vast = table([(i, [1e8 * i], "x") for i in range(4)], SCHEMA)
    assert [r["deviation"] for r in whitening.whiten(vast, whitening.fit_whitening(vast)).collect()] == [None] * 4
