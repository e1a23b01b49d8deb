"""How fast stock moves: smoothing, polynomial trend, slopes and rates.

For a series of levels at positions ``x = 0 .. n-1`` (date gaps ignored):

1. smooth with a Savitzky-Golay filter (``window``, ``savgol_order``); the
   first and last ``window div 2`` points come from the polynomial of the
   first or last full window;
2. fit the least-squares polynomial of ``fit_order`` in ``x`` to the
   smoothed levels (or to the raw ones with ``smooth=False``);
3. differentiate it: ``slope[x]``;
4. ``positive_rate = sum(max(slope, 0)) / n``,
   ``negative_rate = sum(min(slope, 0)) / n``, ``mean_rate = sum(slope) / n``.

Everything is computed on packed series arrays by Spark's array functions
(see ``functions.polynomials``), one series per row, in the same stage as
the packing aggregate. A series with a NULL level, fewer than ``window``
points or at most ``fit_order`` points gets NULL trend values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import polynomials as poly

IntLike = int | Column

DEFAULT_WINDOW = 7
DEFAULT_SAVGOL_ORDER = 3
DEFAULT_FIT_ORDER = 3

# Fits up to this order are written out as sums over powers of the position.
UNROLLED_ORDER = 6

RATE_COLUMNS = ["positive_rate", "negative_rate", "mean_rate"]


def check_parameters(window: int, savgol_order: int, fit_order: int) -> None:
    """Raise for parameters no trend can be computed with."""
    poly.check_smoothing(window, savgol_order)
    if fit_order < 0:
        raise ValueError(f"fit order must be >= 0, got {fit_order}")


def _c(v: IntLike) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def trend_struct(
    levels: Column,
    window: IntLike = DEFAULT_WINDOW,
    savgol_order: IntLike = DEFAULT_SAVGOL_ORDER,
    fit_order: IntLike = DEFAULT_FIT_ORDER,
    smooth: bool = True,
    coefficients: bool = False,
) -> Column:
    """One struct of trend arrays and rates for a levels array; NULL when no trend exists.

    Every intermediate (smoothed levels, basis, norms, coefficients, slopes)
    is bound once with :func:`poly.let`, so the expression stays linear in
    size however often its parts are used. Parameters given as ints are
    written out as plain sums; only per-row ones need the general form.
    """
    n = F.size(levels)
    fit_m = _c(fit_order)
    ok = ~F.exists(levels, lambda v: v.isNull()) & (n > fit_m)
    fixed = isinstance(fit_order, int) and fit_order <= UNROLLED_ORDER
    if not smooth:
        y = F.transform(levels, lambda v: v.cast("double"))
    elif isinstance(window, int) and isinstance(savgol_order, int):
        y = poly.smooth_evenly(levels, window, savgol_order)
    else:
        y = poly.smooth(levels, poly.smoothing_matrix(window, savgol_order), window)
    if smooth:
        ok = ok & (n >= _c(window))
    count = n.cast("double")

    def fields(y_: Column, fitted: Column, gram: Column, slope: Column) -> Column:
        out = [
            y_.alias("smoothed"),
            fitted.alias("fitted"),
            slope.alias("slope"),
            (F.aggregate(slope, F.lit(0.0), lambda a, s: a + F.greatest(s, F.lit(0.0))) / count).alias("positive_rate"),
            (F.aggregate(slope, F.lit(0.0), lambda a, s: a + F.least(s, F.lit(0.0))) / count).alias("negative_rate"),
            (F.aggregate(slope, F.lit(0.0), lambda a, s: a + s) / count).alias("mean_rate"),
        ]
        if coefficients:
            out.append(poly.power_coefficients(n, fit_m, gram).alias("coefficients"))
        return F.struct(*out)

    def fixed_fit(y_: Column, ts: Column) -> Column:
        powers = poly.gram_powers(n, fit_order)

        def evaluated(gram: Column, c: Column) -> Column:
            raised = [c[k] for k in range(fit_order + 1)]
            falling = [c[k] * float(k) for k in range(1, fit_order + 1)] or [F.lit(0.0)]
            fitted = poly.evaluate_powers(ts, raised)
            return poly.let(poly.evaluate_powers(ts, falling), lambda slope: fields(y_, fitted, gram, slope))

        return poly.let(
            poly.gram_from_sums(y_, ts, powers),
            lambda gram: poly.let(poly.in_powers(gram, powers), lambda c: evaluated(gram, c)),
        )

    def row_fit(y_: Column, basis: Column) -> Column:
        return poly.let(
            poly.gram_coefficients(y_, basis, poly.basis_norms(basis, fit_m), fit_m),
            lambda gram: poly.let(
                poly.evaluate(basis, gram, "qs"),
                lambda slope: fields(y_, poly.evaluate(basis, gram, "ps"), gram, slope),
            ),
        )

    at = poly.centred_positions(n) if fixed else poly.series_basis(n, fit_m)
    body = poly.let(y, lambda y_: poly.let(at, lambda at_: (fixed_fit if fixed else row_fit)(y_, at_)))
    return F.when(ok, body)


def with_trend(
    series: DataFrame,
    levels: str = "quantities",
    window: IntLike = DEFAULT_WINDOW,
    savgol_order: IntLike = DEFAULT_SAVGOL_ORDER,
    fit_order: IntLike = DEFAULT_FIT_ORDER,
    smooth: bool = True,
    coefficients: bool = False,
) -> DataFrame:
    """Add trend arrays and rates to packed series.

    Adds ``smoothed`` (raw levels as doubles when ``smooth=False``),
    ``fitted``, ``slope`` (arrays), ``positive_rate``, ``negative_rate``,
    ``mean_rate`` and, with ``coefficients=True``, ``coefficients`` (power
    basis, lowest power first). Parameters may be ints, checked here, or
    per-row Columns, which the caller must have validated.
    """
    if isinstance(window, int) and isinstance(savgol_order, int) and isinstance(fit_order, int):
        check_parameters(window, savgol_order, fit_order)
    trend = trend_struct(F.col(levels), window, savgol_order, fit_order, smooth, coefficients)
    return with_trend_struct(series, trend, coefficients)


def with_trend_struct(series: DataFrame, trend: Column, coefficients: bool = False) -> DataFrame:
    """Add the fields of a prebuilt :func:`trend_struct` column, which may be reused across DataFrames."""
    names = ["smoothed", "fitted", "slope", *RATE_COLUMNS] + (["coefficients"] if coefficients else [])
    out = series.withColumn("_trend", trend)
    return out.select(*series.columns, *[F.col(f"_trend.{c}").alias(c) for c in names])


def with_smoothing(
    series: DataFrame, levels: str = "quantities", window: IntLike = 5, order: IntLike = 2
) -> DataFrame:
    """Add ``smoothed`` only; NULL for series shorter than the window or with a NULL level."""
    if isinstance(window, int) and isinstance(order, int):
        poly.check_smoothing(window, order)
    q = F.col(levels)
    ok = ~F.exists(q, lambda v: v.isNull()) & (F.size(q) >= _c(window))
    if isinstance(window, int) and isinstance(order, int):
        y = poly.smooth_evenly(q, window, order)
    else:
        y = poly.smooth(q, poly.smoothing_matrix(window, order), window)
    return series.withColumn("smoothed", F.when(ok, y))


def rates_of_slopes(slope: Column) -> Column:
    """Struct of the three rates for the slopes at all points of a series."""
    parts = {
        "positive_rate": lambda s: F.greatest(s, F.lit(0.0)),
        "negative_rate": lambda s: F.least(s, F.lit(0.0)),
        "mean_rate": lambda s: s,
    }
    return F.struct(
        *[
            (F.aggregate(slope, F.lit(0.0), lambda a, s: a + part(s)) / F.size(slope)).alias(name)
            for name, part in parts.items()
        ]
    )


def rates_at_points(
    xs: np.ndarray, levels: np.ndarray, window: int, savgol_order: int, fit_order: int
) -> np.ndarray:
    """The three rates of every series of a batch, one per row, all with the same number of points."""
    half = window // 2
    fitted, _ = poly.fit_at_points(
        sliding_window_view(xs, window, axis=1), sliding_window_view(levels, window, axis=1), savgol_order
    )
    smoothed = np.hstack([fitted[:, 0, :half], fitted[:, :, half], fitted[:, -1, half + 1 :]])
    _, slope = poly.fit_at_points(xs, smoothed, fit_order)
    return np.stack([np.maximum(slope, 0).mean(axis=1), np.minimum(slope, 0).mean(axis=1), slope.mean(axis=1)], axis=1)


def dated_rates(
    xs: Column, levels: Column, window: int = DEFAULT_WINDOW, savgol_order: int = DEFAULT_SAVGOL_ORDER,
    fit_order: int = DEFAULT_FIT_ORDER,
) -> Column:
    """Struct of the three rates for levels at ascending positions ``xs`` of any spacing.

    The same steps as :func:`trend_struct`, with every polynomial fitted to
    the positions given; NULL for a NULL level or fewer than ``window``
    points. Series of one length are computed together.
    """
    check_parameters(window, savgol_order, fit_order)

    def rates(places: pd.Series, values: pd.Series) -> pd.DataFrame:
        found = np.full((len(places), len(RATE_COLUMNS)), np.nan)
        sizes = np.array([0 if p is None else len(p) for p in places])
        for size in np.unique(sizes[sizes >= max(window, fit_order + 1)]):
            rows = np.flatnonzero(sizes == size)
            x, y = (np.stack(c.iloc[rows]).astype(float) for c in (places, values))
            found[rows] = rates_at_points(x, y, window, savgol_order, fit_order)
        return pd.DataFrame(found, columns=RATE_COLUMNS)

    batch = F.pandas_udf(rates, ", ".join(f"{name} double" for name in RATE_COLUMNS))
    return batch(xs.cast("array<double>"), levels.cast("array<double>"))
