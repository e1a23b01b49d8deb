"""Column functions: parsing, exact rounding and least-squares polynomials."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions import polynomials as poly
from shelfwise.functions.parsing import format_stamp, parse_price, parse_quantity, parse_stamp
from shelfwise.functions.rounding import percentage, round_half_away


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_parse_quantity(spark):
    cases = {
        "59": 59, " 7": 7, "7.0": 7, "7.00": 7, "-3": -3, "0": 0, "007": 7,
        "12.5": None, "1,204": None, "N/A": None, "NaN": None, "-": None, "": None, None: None, "7.": None,
    }
    rows = one_column(spark, list(cases), "string").select("v", parse_quantity("v").alias("q")).collect()
    assert {r.v: r.q for r in rows} == cases


def test_parse_price(spark):
    cases = {"105.23": 105.23, " 12 ": 12.0, ".5": 0.5, "abc": None, "": None, None: None, "NaN": None}
    rows = one_column(spark, list(cases), "string").select("v", parse_price("v").alias("p")).collect()
    assert {r.v: r.p for r in rows} == cases


def test_parse_and_format_stamp(spark):
    cases = {
        "8/2/2024 9:00:00 PM": dt.datetime(2024, 8, 2, 21, 0),
        "12/31/2024 12:05:09 AM": dt.datetime(2024, 12, 31, 0, 5, 9),
        "7/1/2024 12:00:00 PM": dt.datetime(2024, 7, 1, 12, 0),
        "2/30/2024 9:00:00 PM": None,
        "not a date": None,
        None: None,
    }
    df = one_column(spark, list(cases), "string").select("v", parse_stamp("v").alias("t"))
    assert dict(df.collect()) == cases
    back = df.where("t is not null").select("v", format_stamp("t").alias("s")).collect()
    assert all(r.v == r.s for r in back)


def test_stamp_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 2:30 AM on this day does not exist in New York; the wall clock must survive.
        row = one_column(spark, ["3/10/2024 2:30:00 AM"], "string").select(parse_stamp("v").alias("t")).first()
        assert row.t == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def exact_round(v: float, digits: int) -> float:
    q = Decimal(1).scaleb(-digits)
    return float(Decimal(v).quantize(q, rounding=ROUND_HALF_UP))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=40))
def test_round_half_away_matches_exact_decimal(spark, values):
    rows = one_column(spark, values, "double").select("v", round_half_away("v", 2).alias("r")).collect()
    for r in rows:
        assert r.r == exact_round(r.v, 2)


def test_round_half_away_ties(spark):
    values = [2.675, 1.005, 14.375, 0.125, 3.125, -2.675, 23 / 160 * 100, 0.0]
    rows = one_column(spark, values, "double").select("v", round_half_away("v", 2).alias("r")).collect()
    assert [r.r for r in rows] == [exact_round(v, 2) for v in values]


def test_percentage_zero_denominator(spark):
    df = spark.createDataFrame([(0, 0), (1, 3), (23, 160)], "a long, b long")
    got = [r.p for r in df.select(percentage(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [0.0, 33.33, 14.37]


@pytest.mark.parametrize("window,order", [(5, 2), (7, 3), (9, 4), (21, 3), (3, 0)])
def test_smoothing_matrix_projects_onto_polynomials(window, order):
    h = np.array(poly.exact_smoothing_matrix(window, order))
    x = np.arange(window)
    for k in range(order + 1):
        assert np.allclose(h @ (x**k), x**k, atol=1e-8)
    assert np.allclose(h, h.T, atol=1e-12)
    assert np.isclose(np.trace(h), order + 1)


def test_smoothing_matrix_rejects_bad_parameters():
    for window, order in [(6, 2), (0, 0), (5, 5), (5, -1)]:
        with pytest.raises(ValueError):
            poly.exact_smoothing_matrix(window, order)


def numpy_fit(y, order):
    x = np.arange(len(y))
    coef = np.polyfit(x, y, order)
    fitted = np.polyval(coef, x)
    slope = np.polyval(np.polyder(coef), x)
    return coef[::-1], fitted, slope


def numpy_smooth(y, window, order):
    y = np.asarray(y, dtype=float)
    n, half = len(y), window // 2
    out = np.empty(n)
    for x in range(n):
        start = min(max(x - half, 0), n - window)
        xs = np.arange(start, start + window)
        c = np.polyfit(xs - start, y[start : start + window], order)
        out[x] = np.polyval(c, x - start)
    return out


@pytest.mark.parametrize("n,order", [(7, 3), (12, 2), (30, 5), (44, 3), (10, 0), (9, 8)])
def test_gram_fit_matches_numpy(spark, n, order):
    rng = np.random.default_rng(n * 10 + order)
    y = rng.integers(0, 200, n).astype(float).tolist()
    df = spark.createDataFrame([(y,)], "y array<double>")
    basis = poly.series_basis(F.size("y"), order)
    out = (
        df.withColumn("b", basis)
        .withColumn("nn", poly.basis_norms(F.col("b"), order))
        .withColumn("g", poly.gram_coefficients(F.col("y"), F.col("b"), F.col("nn"), order))
        .select(
            poly.evaluate(F.col("b"), F.col("g")).alias("fitted"),
            poly.evaluate(F.col("b"), F.col("g"), "qs").alias("slope"),
            poly.power_coefficients(F.size("y"), order, F.col("g")).alias("coef"),
        )
        .first()
    )
    coef, fitted, slope = numpy_fit(y, order)
    assert np.allclose(out.fitted, fitted, rtol=1e-6, atol=1e-6)
    assert np.allclose(out.slope, slope, rtol=1e-6, atol=1e-6)
    assert np.allclose(np.polyval(out.coef[::-1], np.arange(n)), fitted, rtol=1e-6, atol=1e-5)


@pytest.mark.parametrize("window,order", [(5, 2), (7, 3), (21, 3), (9, 4)])
def test_smooth_matches_local_least_squares(spark, window, order):
    rng = np.random.default_rng(window + order)
    y = rng.integers(0, 100, 44).astype(float).tolist()
    df = spark.createDataFrame([(y,)], "y array<double>")
    literal = df.select(poly.smooth(F.col("y"), poly.smoothing_matrix(window, order), window).alias("s")).first().s
    per_row = (
        df.select(poly.smooth(F.col("y"), poly.smoothing_matrix(F.lit(window), F.lit(order)), F.lit(window)).alias("s"))
        .first()
        .s
    )
    expected = numpy_smooth(y, window, order)
    assert np.allclose(literal, expected, atol=1e-8)
    assert np.allclose(per_row, expected, atol=1e-8)
