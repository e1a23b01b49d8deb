"""Reports by date, value and cover against plain Python over the same complete series."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import mismatches
from shelfwise.operators.trend import dated_rates
from shelfwise.plans import archive_jobs, movement_jobs, trend_jobs
from shelfwise.plans.common import SnapshotInputs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


@pytest.fixture(scope="module")
def series(spark, base):
    return SnapshotInputs(spark, base).complete.collect()


def steps(levels):
    return [(b - a, i) for i, (a, b) in enumerate(zip(levels, levels[1:])) if a is not None and b is not None]


def sold(levels):
    return sum(max(-d, 0) for d, _ in steps(levels))


def dated(row):
    points = zip(row.observed_ats, row.snapshots, row.quantities)
    return sorted((p for p in points if p[0] is not None), key=lambda p: p[:2])


def test_stock_cover(spark, base, series):
    want = []
    for r in series:
        last, sale = r.quantities[-1], sold(r.quantities)
        pace = sale / (r.n - 1) if r.n > 1 else None
        cover = None if last is None else 0.0 if last <= 0 else last / pace if pace else None
        want.append((r.location_code, r.part_number, last, sale, pace, cover))
    assert not mismatches(movement_jobs.stock_cover_report(spark, base).collect(), want)


def test_sales_value(spark, base, series):
    want = []
    for r in series:
        drops = [(-d, r.prices[i]) for d, i in steps(r.quantities) if d < 0]
        if drops:
            value = sum((u * p for u, p in drops if p is not None), 0.0)
            want.append((r.location_code, r.part_number, sold(r.quantities), sum(u for u, p in drops if p is None), value))
    assert not mismatches(movement_jobs.sales_value_report(spark, base).collect(), want)


def test_movement_by_week(spark, base, series):
    weeks = defaultdict(lambda: [0, 0])
    for r in series:
        points = dated(r)
        for i, (at, _, level) in enumerate(points):
            total = weeks[r.location_code, at.date() - dt.timedelta(days=at.weekday())]
            before = points[i - 1][2] if i else None
            if level is not None and before is not None:
                total[0] += max(before - level, 0)
                total[1] += max(level - before, 0)
    want = [(*key, *total) for key, total in weeks.items()]
    assert not mismatches(movement_jobs.location_movement_by_week(spark, base).collect(), want)


def test_sales_pace(spark, base, series):
    current = {(r.location_code, r.part_number): r.quantities for r in series}
    want = []
    for a in archive_jobs.distinct_archive(spark, base).collect():
        now = current.get((a.location_code, a.part_number))
        if now is None:
            continue
        old = a.quantities or []
        paces = [sold(q) / (len(q) - 1) if len(q) > 1 else None for q in (old, now)]
        change = None if None in paces else paces[1] - paces[0]
        want.append((a.location_code, a.part_number, sold(old), sold(now), *paces, change))
    assert not mismatches(archive_jobs.sales_pace_change(spark, base).collect(), want)


def numpy_dated_rates(xs, levels):
    n = len(xs)
    if n < 7 or None in levels:
        return None, None, None
    x, y = np.array(xs, dtype=float), np.array(levels, dtype=float)
    smooth = []
    for i in range(n):
        start = min(max(i - 3, 0), n - 7)
        near = x[start : start + 7] - x[i]
        smooth.append(np.polyfit(near, y[start : start + 7], 3)[-1])
    centred = x - x.mean()
    slope = np.polyval(np.polyder(np.polyfit(centred, smooth, 3)), centred)
    return slope[slope > 0].sum() / n, slope[slope < 0].sum() / n, slope.sum() / n


def test_rates_by_date(spark, base, series):
    want = []
    for r in series:
        last = {at.date(): level for at, _, level in dated(r)}
        days = [(d - min(last)).days for d in last]
        want.append((r.location_code, r.part_number, len(last), *map(as_float, numpy_dated_rates(days, list(last.values())))))
    assert not mismatches(trend_jobs.trend_rates_by_date_axis(spark, base).collect(), want)


def as_float(value):
    return None if value is None else float(value)


def test_rates_at_uneven_days(spark):
    days, levels = [0, 1, 4, 5, 9, 10, 11, 30], [9, 7, 8, 3, 12, 4, 0, 2]
    cases = [(days, levels), (days[:6], levels[:6]), (days, [None, *levels[1:]]), ([], [])]
    rows = spark.createDataFrame(
        [(i, [float(x) for x in xs], [None if v is None else float(v) for v in ys]) for i, (xs, ys) in enumerate(cases)],
        "i int, xs array<double>, ys array<double>",
    )
    got = rows.select("i", dated_rates(F.col("xs"), F.col("ys")).alias("r")).select("i", "r.*").collect()
    assert not mismatches(got, [(i, *map(as_float, numpy_dated_rates(*case))) for i, case in enumerate(cases)])
