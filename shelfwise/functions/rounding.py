"""Rounding of the exact binary value of a double, half away from zero.

Spark's ``round`` decides ties on the shortest decimal text of a double, so
``round(2.675d, 2)`` gives 2.68 although the double nearest 2.675 lies below
the tie. Reports here promise the exact value rounded half away from zero,
as Python's ``round`` does for non-ties. The product ``v * 10^digits`` is
computed together with its exact rounding error (Dekker's two-product), and
the integer candidate is corrected by comparing against the true midpoints.
Everything is plain double arithmetic, so it stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2^27 + 1, splits a double into two 26-bit halves
_EXACT_LIMIT = 2.0**52  # beyond this every double is already an integer


def round_half_away(value: str | Column, digits: int = 2) -> Column:
    """Round ``value`` (double) to ``digits`` decimals, half away from zero.

    NULL, NaN and infinities pass through unchanged.
    """
    if not 0 <= digits <= 7:
        raise ValueError("digits must lie in 0..7")
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    scale = float(10**digits)
    a = F.abs(v)
    c = F.lit(_SPLITTER) * a
    a_hi = c - (c - a)
    a_lo = a - a_hi
    p = a * F.lit(scale)
    err = (a_hi * F.lit(scale) - p) + a_lo * F.lit(scale)
    n0 = F.floor(p + F.lit(0.5)).cast("double")
    below = ((p - (n0 - F.lit(0.5))) + err) < 0
    above = ((p - (n0 + F.lit(0.5))) + err) >= 0
    n = F.when(below, n0 - 1).when(above, n0 + 1).otherwise(n0)
    rounded = F.signum(v) * (n / F.lit(scale))
    plain = F.isnan(v) | (a >= F.lit(_EXACT_LIMIT / scale)) | (a == 0)
    return F.when(plain, v).otherwise(rounded)


def percentage(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """``numerator / denominator * 100`` in doubles, rounded; 0.0 for a zero denominator.

    The division comes before the multiplication, as the reports define it.
    """
    ratio = numerator.cast("double") / denominator.cast("double") * F.lit(100.0)
    return F.when(denominator == 0, F.lit(0.0)).otherwise(round_half_away(ratio, digits))
