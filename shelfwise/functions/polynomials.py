"""Least-squares polynomials over evenly spaced positions, as Spark expressions.

A series here is an array of levels at positions ``x = 0 .. n-1``. Because
the positions are evenly spaced, the discrete orthogonal (Gram) polynomials
give an unweighted least-squares fit of any order as plain sums, with no
linear solver:

    t       = x - (n - 1) / 2
    b[k]    = k^2 (n^2 - k^2) / (4 (4 k^2 - 1))
    P[0] = 1, P[1] = t,  P[k+1] = t P[k] - b[k] P[k-1]
    Q[0] = 0, Q[1] = 1,  Q[k+1] = P[k] + t Q[k] - b[k] Q[k-1]    (Q[k] = P[k]')
    g[k]    = sum_x y[x] P[k](x) / sum_x P[k](x)^2
    fitted  = sum_k g[k] P[k],   slope = sum_k g[k] Q[k]

The same basis on ``window`` points yields the Savitzky-Golay smoothing
matrix. These functions return Columns built from Spark's array functions
(``transform``, ``aggregate``, ...), so the work runs on the executors, one
series per row. Sizes and orders may be Python ints or per-row Columns.
Only :func:`fit_at_points`, for uneven positions, works on NumPy arrays.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

IntLike = int | Column


def _c(v: IntLike) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _indices(count: IntLike) -> Column:
    """``[0, 1, ..., count-1]``; empty when ``count <= 0``."""
    c = _c(count)
    return F.filter(F.sequence(F.lit(0), F.greatest(c - 1, F.lit(0))), lambda i: i < c)


def _recurrence_factor(n: Column, k: Column) -> Column:
    kd = k.cast("double")
    nd = n.cast("double")
    return kd * kd * (nd * nd - kd * kd) / (F.lit(4.0) * (F.lit(4.0) * kd * kd - F.lit(1.0)))


def gram_basis(n: IntLike, order: IntLike, x: Column) -> Column:
    """Struct ``{ps, qs}``: ``P[0..order](x)`` and their derivatives for ``n`` points."""
    n_c, m = _c(n), _c(order)
    t = x.cast("double") - (n_c.cast("double") - F.lit(1.0)) / F.lit(2.0)
    init = F.struct(F.array(F.lit(1.0), t).alias("ps"), F.array(F.lit(0.0), F.lit(1.0)).alias("qs"))
    steps = F.filter(F.sequence(F.lit(1), F.greatest(m - 1, F.lit(1))), lambda k: k < m)

    def step(acc: Column, k: Column) -> Column:
        b = _recurrence_factor(n_c, k)
        ps, qs = acc["ps"], acc["qs"]
        p_next = t * ps[k] - b * ps[k - 1]
        q_next = ps[k] + t * qs[k] - b * qs[k - 1]
        return F.struct(
            F.concat(ps, F.array(p_next)).alias("ps"),
            F.concat(qs, F.array(q_next)).alias("qs"),
        )

    def finish(acc: Column) -> Column:
        return F.struct(
            F.slice(acc["ps"], 1, m + 1).alias("ps"),
            F.slice(acc["qs"], 1, m + 1).alias("qs"),
        )

    return F.aggregate(steps, init, step, finish)


def series_basis(n: IntLike, order: IntLike) -> Column:
    """``gram_basis`` at every position ``0 .. n-1``: array of ``{ps, qs}``."""
    return F.transform(_indices(n), lambda x: gram_basis(n, order, x))


def basis_norms(basis: Column, order: IntLike) -> Column:
    """``sum_x P[k](x)^2`` for ``k = 0 .. order``."""
    return F.transform(
        _indices(_c(order) + 1),
        lambda k: F.aggregate(basis, F.lit(0.0), lambda a, r: a + r["ps"][k] * r["ps"][k]),
    )


def gram_coefficients(levels: Column, basis: Column, norms: Column, order: IntLike) -> Column:
    """Least-squares coefficients of ``levels`` in the Gram basis."""
    n = F.size(levels)
    return F.transform(
        _indices(_c(order) + 1),
        lambda k: F.aggregate(
            _indices(n), F.lit(0.0), lambda a, x: a + levels[x].cast("double") * basis[x]["ps"][k]
        )
        / norms[k],
    )


def evaluate(basis: Column, coefficients: Column, field: str = "ps") -> Column:
    """Fitted values (``field='ps'``) or slopes (``field='qs'``) at every position."""
    return F.transform(
        basis,
        lambda r: F.aggregate(
            _indices(F.size(coefficients)),
            F.lit(0.0),
            lambda a, k: a + coefficients[k] * r[field][k],
        ),
    )


def power_coefficients(n: IntLike, order: IntLike, coefficients: Column) -> Column:
    """Convert Gram coefficients to power-basis ones, lowest power first.

    Runs the Gram recurrence on coefficient lists: multiplying by
    ``t = x - c`` shifts a list up one power and subtracts ``c`` times it.
    """
    n_c, m = _c(n), _c(order)
    centre = (n_c.cast("double") - F.lit(1.0)) / F.lit(2.0)
    width = m + 1
    unit = F.transform(_indices(width), lambda i: F.when(i == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    linear = F.transform(
        _indices(width),
        lambda i: F.when(i == 0, -centre).when(i == 1, F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    steps = F.filter(F.sequence(F.lit(1), F.greatest(m - 1, F.lit(1))), lambda k: k < m)

    def step(acc: Column, k: Column) -> Column:
        b = _recurrence_factor(n_c, k)
        cur, prev = acc[k], acc[k - 1]
        nxt = F.transform(
            _indices(width),
            lambda i: F.when(i > 0, cur[F.greatest(i - 1, F.lit(0))]).otherwise(F.lit(0.0))
            - centre * cur[i]
            - b * prev[i],
        )
        return F.concat(acc, F.array(nxt))

    polys = F.aggregate(steps, F.array(unit, linear), step, lambda acc: F.slice(acc, 1, width))
    return let(
        polys,
        lambda ps: F.transform(
            _indices(width),
            lambda i: F.aggregate(_indices(width), F.lit(0.0), lambda a, k: a + coefficients[k] * ps[k][i]),
        ),
    )


def derivative_coefficients(coefficients: Column) -> Column:
    """Derivative of a power-basis polynomial, lowest power first; NULL for NULL coefficients."""
    size = F.size(coefficients)
    derivative = F.transform(
        F.filter(F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))), lambda i: i < size),
        lambda i: coefficients[i] * i.cast("double"),
    )
    return F.when(coefficients.isNotNull(), derivative)


def exact_smoothing_matrix(window: int, order: int) -> list[list[float]]:
    """Savitzky-Golay matrix ``H = V (V'V)^-1 V'`` in exact fractions.

    Row ``r`` holds the weights giving the fitted value at window position
    ``r``; the middle row is the usual interior filter, the other rows give
    the first and last points of a series.
    """
    check_smoothing(window, order)
    half = window // 2
    v = [[Fraction(i - half) ** k for k in range(order + 1)] for i in range(window)]
    size = order + 1
    gram = [[sum(v[i][a] * v[i][b] for i in range(window)) for b in range(size)] for a in range(size)]
    inv = _invert(gram)
    rows = []
    for r in range(window):
        left = [sum(v[r][a] * inv[a][b] for a in range(size)) for b in range(size)]
        rows.append([float(sum(left[b] * v[j][b] for b in range(size))) for j in range(window)])
    return rows


def _invert(matrix: list[list[Fraction]]) -> list[list[Fraction]]:
    size = len(matrix)
    aug = [row[:] + [Fraction(int(i == j)) for j in range(size)] for i, row in enumerate(matrix)]
    for col in range(size):
        pivot = next(r for r in range(col, size) if aug[r][col] != 0)
        aug[col], aug[pivot] = aug[pivot], aug[col]
        lead = aug[col][col]
        aug[col] = [v / lead for v in aug[col]]
        for r in range(size):
            if r != col and aug[r][col] != 0:
                f = aug[r][col]
                aug[r] = [a - f * b for a, b in zip(aug[r], aug[col])]
    return [row[size:] for row in aug]


def check_smoothing(window: int, order: int) -> None:
    """Raise for parameters no Savitzky-Golay filter exists for."""
    if window < 1 or window % 2 == 0:
        raise ValueError(f"window must be odd and positive, got {window}")
    if not 0 <= order < window:
        raise ValueError(f"smoothing order must lie in 0..{window - 1}, got {order}")


def smoothing_matrix(window: IntLike, order: IntLike) -> Column:
    """Savitzky-Golay matrix as an ``array<array<double>>`` Column.

    With int parameters it is an exact literal computed once; with Column
    parameters it is built per row from the Gram basis on ``window`` points.
    """
    if isinstance(window, int) and isinstance(order, int):
        rows = exact_smoothing_matrix(window, order)
        return F.array(*[F.array(*[F.lit(w) for w in row]) for row in rows])
    w, p = _c(window), _c(order)

    def weights(local: Column, norms: Column) -> Column:
        return F.transform(
            _indices(w),
            lambda r: F.transform(
                _indices(w),
                lambda j: F.aggregate(
                    _indices(p + 1), F.lit(0.0), lambda a, k: a + local[r][k] * local[j][k] / norms[k]
                ),
            ),
        )

    return let(
        F.transform(_indices(w), lambda j: gram_basis(w, p, j)["ps"]),
        lambda local: let(
            F.transform(
                _indices(p + 1), lambda k: F.aggregate(local, F.lit(0.0), lambda a, r: a + r[k] * r[k])
            ),
            lambda norms: weights(local, norms),
        ),
    )


def smooth(levels: Column, matrix: Column, window: IntLike) -> Column:
    """Savitzky-Golay smoothing of a whole series; same length as ``levels``.

    The point at ``x`` reads the window starting at
    ``min(max(x - window div 2, 0), n - window)``, so the first and last
    points come from the polynomial of the first or last full window.
    Needs ``size(levels) >= window``.
    """
    w = _c(window)
    n = F.size(levels)
    half = F.floor(w / 2).cast("int")

    def at_with(m: Column, x: Column) -> Column:
        start = F.least(F.greatest(x - half, F.lit(0)), n - w)
        return F.aggregate(
            _indices(w),
            F.lit(0.0),
            lambda a, j: a + m[x - start][j] * levels[start + j].cast("double"),
        )

    return let(matrix, lambda m: F.transform(_indices(n), lambda x: at_with(m, x)))


def smooth_evenly(levels: Column, window: int, order: int) -> Column:
    """:func:`smooth` for fixed parameters: each point is one weighted sum of the levels around it."""
    rows = exact_smoothing_matrix(window, order)
    half, last = window // 2, F.size(levels) - window

    def weighted(v: Column, weights: list[float], start: Column) -> Column:
        return reduce(add, [v[start + j] * w for j, w in enumerate(weights)])

    def points(v: Column) -> Column:
        inner = F.transform(F.sequence(F.lit(0), last), lambda start: weighted(v, rows[half], start))
        if not half:
            return inner
        first = F.array(*[weighted(v, row, F.lit(0)) for row in rows[:half]])
        return F.concat(first, inner, F.array(*[weighted(v, row, last) for row in rows[half + 1 :]]))

    return let(F.transform(levels, lambda v: v.cast("double")), points)


def centred_positions(n: Column) -> Column:
    """Positions ``t = x - (n - 1) / 2`` of a series of ``n`` points."""
    return F.transform(F.sequence(F.lit(0), n - 1), lambda x: x - (n - 1) / F.lit(2.0))


def gram_powers(n: Column, order: int) -> list[list[Column | None]]:
    """Coefficients of ``P[0..order]`` in powers of ``t``; None where a power is missing."""
    polynomials: list[list[Column | None]] = [[F.lit(1.0)], [None, F.lit(1.0)]]
    for k in range(1, order):
        factor = _recurrence_factor(n, F.lit(k))
        raised = [None, *polynomials[k]]
        for power, c in enumerate(polynomials[k - 1]):
            if c is not None:
                raised[power] = -factor * c if raised[power] is None else raised[power] - factor * c
        polynomials.append(raised)
    return polynomials[: order + 1]


def gram_from_sums(levels: Column, ts: Column, powers: list[list[Column | None]]) -> Column:
    """Least-squares coefficients in the Gram basis from the sums of ``levels * t^k``."""
    n, order = F.size(levels), len(powers) - 1

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)

    def sums(values: Column, left: int) -> Column:
        if not left:
            return F.array(total(values))
        raised = F.zip_with(values, ts, lambda v, t: v * t)
        return F.concat(F.array(total(values)), let(raised, lambda r: sums(r, left - 1)))

    def coefficients(s: Column) -> Column:
        norm, found = n.cast("double"), []
        for k, polynomial in enumerate(powers):
            norm = norm * _recurrence_factor(n, F.lit(k)) if k else norm
            found.append(reduce(add, [c * s[power] for power, c in enumerate(polynomial) if c is not None]) / norm)
        return F.array(*found)

    return let(sums(levels, order), coefficients)


def in_powers(gram: Column, powers: list[list[Column | None]]) -> Column:
    """Coefficients in powers of ``t`` of the polynomial with coefficients ``gram`` in the Gram basis."""
    return F.array(*[
        reduce(add, [gram[k] * p[power] for k, p in enumerate(powers) if power < len(p) and p[power] is not None])
        for power in range(len(powers))
    ])


def evaluate_powers(ts: Column, coefficients: list[Column]) -> Column:
    """Values at ``ts`` of a polynomial, its coefficients given lowest power first."""
    return F.transform(ts, lambda t: reduce(lambda value, c: value * t + c, reversed(coefficients)))


def fit_at_points(xs: np.ndarray, levels: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares polynomials over any distinct positions: fitted values and slopes at each.

    The last axis holds the points of one fit. The orthogonal polynomials of
    unevenly spaced positions follow the same recurrence as the even ones,
    with a shift ``a[k]`` and a factor ``b[k]`` taken from sums over the
    positions. Needs more than ``order`` positions.
    """
    p, q = np.ones_like(xs), np.zeros_like(xs)
    p_before, q_before, norm_before = np.zeros_like(xs), np.zeros_like(xs), 1.0
    fitted, slope = np.zeros_like(xs), np.zeros_like(xs)
    for _ in range(order + 1):
        norm = (p * p).sum(axis=-1, keepdims=True)
        shift = (xs * p * p).sum(axis=-1, keepdims=True) / norm
        weight = (levels * p).sum(axis=-1, keepdims=True) / norm
        fitted, slope = fitted + weight * p, slope + weight * q
        factor = norm / norm_before
        p, p_before, q, q_before = (
            (xs - shift) * p - factor * p_before, p, p + (xs - shift) * q - factor * q_before, q,
        )
        norm_before = norm
    return fitted, slope


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once.

    The value is bound to a lambda variable, which the optimizer never
    inlines, so an expression used several times in ``body``, or a filter
    pushed below the projection, does not evaluate it again.
    """
    return F.transform(F.array(value), body)[0]
