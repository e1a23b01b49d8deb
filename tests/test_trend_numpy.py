"""Trend jobs on the small tables against a direct NumPy least-squares computation."""

import os

import numpy as np
import pytest

from shelfwise.plans import request_jobs, standin_jobs, trend_jobs
from shelfwise.plans.common import SnapshotInputs


def numpy_rates(levels, window=7, savgol_order=3, fit_order=3, smooth=True):
    n = len(levels)
    if any(v is None for v in levels) or n <= fit_order or (smooth and n < window):
        return None
    y = np.asarray(levels, dtype=float)
    if smooth:
        half = window // 2
        s = np.empty(n)
        for x in range(n):
            start = min(max(x - half, 0), n - window)
            c = np.polyfit(np.arange(window), y[start : start + window], savgol_order)
            s[x] = np.polyval(c, x - start)
        y = s
    x = np.arange(n)
    slope = np.polyval(np.polyder(np.polyfit(x, y, fit_order)), x)
    return slope[slope > 0].sum() / n, slope[slope < 0].sum() / n, slope.sum() / n


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def series(spark, base):
    rows = SnapshotInputs(spark, base).complete.select("location_code", "part_number", "quantities").collect()
    return {(r.location_code, r.part_number): r.quantities for r in rows}


def check(got, want):
    if want is None:
        assert got == (None, None, None)
    else:
        assert got == pytest.approx(want, rel=1e-6, abs=1e-9)


def test_default_rates(spark, base, series):
    rows = trend_jobs.rate_of_change_all_parts(spark, base).collect()
    assert len(rows) == len(series)
    for r in rows:
        check((r.positive_rate, r.negative_rate, r.mean_rate), numpy_rates(series[(r.location_code, r.part_number)]))


def test_wide_window_and_raw_fit(spark, base, series):
    for r in trend_jobs.rate_of_change_window21(spark, base).collect():
        check((r.positive_rate, r.negative_rate, r.mean_rate), numpy_rates(series[(r.location_code, r.part_number)], 21))
    for r in trend_jobs.unsmoothed_rate_of_change(spark, base).collect():
        want = numpy_rates(series[(r.location_code, r.part_number)], smooth=False)
        check((r.positive_rate, r.negative_rate, r.mean_rate), want)


def test_daily_event_rates(spark, base):
    from shelfwise.operators.series import pack_series
    from shelfwise.sources import tables

    view = standin_jobs.daily_totals(tables.read_table(spark, base, tables.EVENTS))
    packed = {r.key: r.quantities for r in pack_series(view, ["key"], ["snapshot"], {"quantities": "quantity"}).collect()}
    for r in standin_jobs.events_daily_rates(spark, base).collect():
        want = numpy_rates(packed[r.user_key])
        got = (r.positive_rate, r.negative_rate)
        if want is None:
            assert got == (None, None)
        else:
            assert got == pytest.approx(want[:2], rel=1e-6, abs=1e-9)


def test_requested_trends(spark, base, series):
    requests = {r.request_id: r for r in spark.read.parquet(f"{base}/analysis_requests.parquet").collect()}
    rows = request_jobs.requested_trends(spark, base).collect()
    assert {r.request_id for r in rows} == set(requests)
    for r in rows:
        q = requests[r.request_id]
        if r.status != "ok":
            assert r.n is None and r.positive_rate is None
            continue
        assert q.part_number == r.part_number
        levels = series[(r.location_code, r.part_number)]
        if q.start_pos is not None:
            levels = levels[q.start_pos : q.end_pos + 1]
        assert r.n == len(levels)
        want = numpy_rates(levels, r.window_size, r.savgol_order, r.fit_order)
        check((r.positive_rate, r.negative_rate, r.mean_rate), want)


def numpy_curve(levels, window=7, savgol_order=3, fit_order=3, smooth=True):
    n = len(levels)
    if any(v is None for v in levels) or n <= fit_order or (smooth and n < window):
        return None
    y = np.asarray(levels, dtype=float)
    if smooth:
        half = window // 2
        s = np.empty(n)
        for x in range(n):
            start = min(max(x - half, 0), n - window)
            c = np.polyfit(np.arange(window), y[start : start + window], savgol_order)
            s[x] = np.polyval(c, x - start)
        y = s
    x = np.arange(n)
    coef = np.polyfit(x, y, fit_order)
    return y, np.polyval(coef, x), np.polyval(np.polyder(coef), x), coef[::-1]


def test_curves_fits_and_derivatives(spark, base, series):
    points = trend_jobs.trend_curves_all_parts(spark, base).collect()
    by_key = {}
    for p in points:
        by_key.setdefault((p.location_code, p.part_number), []).append(p)
    assert set(by_key) == set(series)
    for key, rows in by_key.items():
        rows.sort(key=lambda r: r.x)
        want = numpy_curve(series[key])
        if want is None:
            assert all(r.smoothed is None and r.slope is None for r in rows)
            continue
        smoothed, fitted, slope, _ = want
        assert [r.smoothed for r in rows] == pytest.approx(list(smoothed), rel=1e-6, abs=1e-9)
        assert [r.fitted for r in rows] == pytest.approx(list(fitted), rel=1e-6, abs=1e-9)
        assert [r.slope for r in rows] == pytest.approx(list(slope), rel=1e-6, abs=1e-9)
    for r in trend_jobs.derivative_coefficients(spark, base).collect():
        want = numpy_curve(series[(r.location_code, r.part_number)])
        if want is None:
            assert r.derivative is None
        else:
            c = want[3]
            assert r.derivative == pytest.approx([c[1], 2 * c[2], 3 * c[3]], rel=1e-6, abs=1e-7)
    for r in trend_jobs.polynomial_fit(spark, base).collect():
        want = numpy_curve(series[(r.location_code, r.part_number)], smooth=False)
        if want is None:
            assert r.coefficients is None
        else:
            x = np.arange(r.n)
            assert np.allclose(np.polyval(r.coefficients[::-1], x), want[1], rtol=1e-6, atol=1e-6)


def test_fitted_levels_residuals_sum_to_zero(spark, base):
    sums = {}
    for r in trend_jobs.fitted_levels(spark, base).collect():
        if r.residual is not None:
            sums[(r.location_code, r.part_number)] = sums.get((r.location_code, r.part_number), 0.0) + r.residual
    assert sums and all(abs(v) < 1e-6 for v in sums.values())


def test_requested_curves_match_requested_trends(spark, base):
    trends = {
        (r.request_id, r.location_code): r for r in request_jobs.requested_trends(spark, base).collect() if r.status == "ok"
    }
    curves = {}
    for r in request_jobs.requested_curves(spark, base).collect():
        curves.setdefault((r.request_id, r.location_code), []).append(r)
    assert set(curves) <= set(trends)
    for key, rows in curves.items():
        t = trends[key]
        slopes = [r.slope for r in sorted(rows, key=lambda r: r.x)]
        if t.positive_rate is None:
            assert all(s is None for s in slopes)
        else:
            s = np.array(slopes)
            assert s[s > 0].sum() / len(s) == pytest.approx(t.positive_rate, rel=1e-6, abs=1e-9)
