"""Archive jobs against a direct Python computation over the collected tables."""

import os

import pytest

from shelfwise.plans import archive_jobs
from shelfwise.plans.common import SnapshotInputs


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "odd")


def python_movement(q):
    sale = sum(max(a - b, 0) for a, b in zip(q, q[1:]) if a is not None and b is not None)
    rep = sum(max(b - a, 0) for a, b in zip(q, q[1:]) if a is not None and b is not None)
    return sale, rep


def stamp_text(t):
    if t is None:
        return None
    hour = t.hour % 12 or 12
    return f"{t.month}/{t.day}/{t.year} {hour}:{t.minute:02d}:{t.second:02d} {'PM' if t.hour >= 12 else 'AM'}"


def test_extended_series_and_movement(spark, base):
    rows = spark.read.parquet(f"{base}/series_archive.parquet").select(
        "location_code", "part_number", "prices", "quantities", "dates"
    ).collect()
    archive = {(a, b, tuple(c), tuple(d), tuple(e)) for a, b, c, d, e in rows}
    current = {(r.location_code, r.part_number): r for r in SnapshotInputs(spark, base).complete.collect()}
    expected = []
    for loc, part, prices, quantities, dates in archive:
        cur = current.get((loc, part))
        if cur is None:
            continue
        expected.append((loc, part, list(quantities) + list(cur.quantities), list(prices) + list(cur.prices),
                         list(dates) + [stamp_text(t) for t in cur.observed_ats]))
    got = [(r.location_code, r.part_number, r.quantities, r.prices, r.dates)
           for r in archive_jobs.series_incremental_append(spark, base).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    moves = {}
    for r in archive_jobs.archive_and_current_movement(spark, base).collect():
        moves.setdefault((r.location_code, r.part_number), []).append((r.n, r.sale, r.replenish))
    for loc, part, quantities, _, _ in expected:
        sale, rep = python_movement(quantities)
        assert (len(quantities), sale, rep) in moves[(loc, part)]
