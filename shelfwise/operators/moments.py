"""Polynomial fits that can be extended without their old points.

The least-squares polynomial over positions ``0 .. n-1`` depends on a series
only through its moments, the sums of ``level * t^k`` for k up to the order.
They are kept about the series' own middle, ``t = x - (n - 1) / 2``, where
they stay small. Moments of two neighbouring series add up once both are
shifted to the common middle, so a stored series gives its moments once, and
appended snapshots bring only their own.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions import polynomials as poly
from shelfwise.operators.trend import rates_of_slopes


def moments(levels: Column, order: int) -> Column:
    """Struct of ``n``, ``nulls`` (levels that are NULL, counted as 0 in the sums) and ``sums`` for powers 0 to ``order``."""
    middle = (F.size(levels) - 1) / F.lit(2.0)
    points = F.transform(levels, lambda level, x: F.struct(F.coalesce(level.cast("double"), F.lit(0.0)).alias("y"), (x - middle).alias("t")))

    def total(power: int) -> Column:
        return F.aggregate(points, F.lit(0.0), lambda acc, p: acc + p["y"] * _power(p["t"], power))

    return F.struct(
        F.size(levels).alias("n"),
        F.size(F.filter(levels, lambda v: v.isNull())).alias("nulls"),
        F.array(*[total(power) for power in range(order + 1)]).alias("sums"),
    )


def _power(value: Column, power: int) -> Column:
    out = F.lit(1.0)
    for _ in range(power):
        out = out * value
    return out


def joined_moments(left: Column, right: Column, order: int) -> Column:
    """Moments of a series followed by another, from the moments of both."""

    def shifted(sums: Column, by: Column) -> list[Column]:
        return [
            sum((comb(k, j) * _power(by, k - j) * sums[j] for j in range(k)), sums[k]) for k in range(order + 1)
        ]

    # Each middle moves towards the other series by half the other's length.
    both = zip(shifted(left["sums"], -right["n"] / F.lit(2.0)), shifted(right["sums"], left["n"] / F.lit(2.0)))
    return F.struct(
        (left["n"] + right["n"]).alias("n"),
        (left["nulls"] + right["nulls"]).alias("nulls"),
        F.array(*[a + b for a, b in both]).alias("sums"),
    )


def rates_from_moments(of: Column, order: int) -> Column:
    """Struct of the three trend rates of the fitted polynomial; NULL with a NULL level or too few points."""
    n = of["n"]
    factors = [k * k * (n * n - k * k) / F.lit(4.0 * (4 * k * k - 1)) for k in range(1, order + 1)]
    # products[j] is the sum of level * t^j * P[k], from which the next polynomial's follow.
    before: list[Column] = []
    products = [of["sums"][j] for j in range(order + 1)]
    norm, coefficients = n.cast("double"), []
    for k in range(order + 1):
        coefficients.append(products[0] / norm)
        if k < order:
            norm = norm * factors[k]
            following = [
                products[j + 1] - (factors[k - 1] * before[j] if k else F.lit(0.0)) for j in range(len(products) - 1)
            ]
            before, products = products, following
    slope = poly.let(F.array(*coefficients), lambda c: poly.evaluate(poly.series_basis(n, order), c, "qs"))
    return F.when((of["nulls"] == 0) & (n > order), poly.let(slope, rates_of_slopes))
