"""Right singular vectors of a small square matrix, through its bidiagonal form.

``directions`` reduces a matrix to an upper bidiagonal one by Householder reflections.
Its singular values come from the dqds algorithm: quotient-difference steps with
shifts below the smallest value left, which subtract nothing else and so keep small
values accurate.  Each vector comes from a twisted factorisation: one elimination from
the top and one from the bottom meet where they leave the smallest pivot.
"""

from __future__ import annotations

import math

import numpy as np

_EPS = float(np.finfo(float).eps)
#: Squared values nearer than this, relative to the larger, are kept orthogonal by hand.
_CLOSE = 1e-3


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor ``v`` of ``a = u @ b @ v.T``."""
    a, n = a.copy(), a.shape[1]
    v = np.eye(n)
    for k in range(n):
        _reflect(a[k:, k], a[k:, k:])
        if k < n - 2:
            _reflect(a[k, k + 1 :], a[k:, k + 1 :].T, v[:, k + 1 :].T)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _reflect(x: np.ndarray, *tables: np.ndarray) -> None:
    """Mirror the columns of ``tables`` in place, as it takes to put ``x`` on the first axis."""
    x = x.copy()
    x[0] += math.copysign(np.linalg.norm(x), x[0])
    size = x @ x
    if size:
        for table in tables:
            table -= np.outer(x * (2 / size), x @ table)


def squared_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squared singular values, falling, of the bidiagonal matrix whose squared
    diagonal and superdiagonal are ``q`` and ``e``; no entry may be 0."""
    q, e = q.tolist(), e.tolist()
    found, shifted, guess = [], 0.0, 0.0
    while len(q) > 1:
        if e[-1] <= _EPS**2 * (shifted + q[-1]):
            found.append(shifted + q.pop())
            e.pop()
            guess = 0.0
            continue
        shift = guess
        while (step := _dqds(q, e, shift)) is None:  # the shift was above the smallest value
            shift = shift / 4 if shift > _EPS * shifted else 0.0
        q, e, smallest = step
        shifted += shift
        guess = smallest * (1 - 4 * math.sqrt(e[-1] / (e[-1] + q[-1]))) if e[-1] < q[-1] / 16 else 0.0
    return np.sort([*found, *(shifted + x for x in q)])[::-1]


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One step; also the smallest pivot, or nothing if one is negative."""
    new_q, new_e = [], []
    d = smallest = q[0] - shift
    for i, between in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + between)
        ratio = q[i + 1] / new_q[i]
        new_e.append(between * ratio)
        d = d * ratio - shift
        smallest = min(smallest, d)
    return (new_q + [d], new_e, smallest) if d >= 0 else None


def _twisted(q: np.ndarray, e: np.ndarray, signs: np.ndarray, value: float) -> tuple[list[float], list[float], np.ndarray]:
    """Multipliers from the top and from the bottom, and the pivot left at each place,
    of the tridiagonal matrix (``q``, ``e`` squared entries) less ``value``."""
    n = len(q)
    tiny = _EPS**2 * max(q.max(), value)
    ratio = signs * np.sqrt(e / q[:-1])
    s, p = np.zeros(n), np.zeros(n)
    up, down = np.zeros(n - 1), np.zeros(n - 1)
    s[0], p[-1] = -value, q[-1] - value
    for i in range(n - 1):
        pivot = s[i] + q[i]
        up[i] = q[i] * ratio[i] / (pivot if abs(pivot) > tiny else tiny)
        s[i + 1] = up[i] * ratio[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        pivot = e[i] + p[i + 1]
        share = q[i] / (pivot if abs(pivot) > tiny else tiny)
        down[i] = ratio[i] * share
        p[i] = p[i + 1] * share - value
    return up, down, s + p + value


def _block_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit vectors, as columns, of an unreduced bidiagonal matrix."""
    n = len(diagonal)
    out = np.zeros((n, n))
    for k, value in enumerate(values):
        up, down, pivots = _twisted(diagonal**2, above**2, np.sign(above) * np.sign(diagonal[:-1]), value)
        near = [j for j in range(k) if values[j] - value <= _CLOSE * values[j]]
        best = 0.0
        for r in np.argsort(np.abs(pivots), kind="stable"):  # the first does, except among near values
            z = np.zeros(n)
            z[r] = 1
            for i in range(r - 1, -1, -1):
                z[i] = -up[i] * z[i + 1]
            for i in range(r, n - 1):
                z[i + 1] = -down[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= out[:, near] @ (out[:, near].T @ z)
            length = float(np.linalg.norm(z))
            if length > best:
                best, out[:, k] = length, z / length
            if best > 0.5:
                break
    return out


def directions(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of the square matrix ``a``, falling, and its right singular
    vectors as columns.  Values below the rounding error of the largest are
    reported as about that error."""
    diagonal, above, v = bidiagonalise(a)
    n, size = len(diagonal), float(np.abs(a).max(initial=0))
    if not size:
        return np.zeros(n), v
    diagonal = np.where(np.abs(diagonal) < _EPS * size, _EPS * size, diagonal)
    values, vectors = np.zeros(n), np.zeros((n, n))
    cuts = [0, *(np.flatnonzero(np.abs(above) <= _EPS * size) + 1).tolist(), n]
    for a0, a1 in zip(cuts[:-1], cuts[1:]):
        q, e = diagonal[a0:a1], above[a0 : a1 - 1]
        squared = squared_values(q**2, e**2)
        values[a0:a1] = np.sqrt(squared)
        vectors[a0:a1, a0:a1] = _block_vectors(q, e, squared) if a1 - a0 > 1 else 1
    order = np.argsort(-values, kind="stable")
    return values[order], v @ vectors[:, order]
