"""Forecasts, transfers, groups of like series and stored lookups, against plain Python."""

import random
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from compare import mismatches
from shelfwise.plans.common import SnapshotInputs, fresh_folder
from shelfwise.plans.pattern_jobs import demand_pattern_groups, first_centres, level_shape, settled_centres
from shelfwise.plans.planning_jobs import sales_forecast, transfers, with_forecast
from shelfwise.plans.request_jobs import part_lookup, stored_part_lookup
from shelfwise.sources.series_store import read_parts, read_requested, write_series


def sold(levels: list) -> list[int]:
    return [max(a - b, 0) if None not in (a, b) else 0 for a, b in zip(levels, levels[1:])]


def weekly(steps: list[int]) -> float:
    return median(sum(steps[i : i + 6]) for i in range(len(steps) - 5))


def test_forecast_is_the_median_week(spark):
    chance = random.Random(2)
    rows = [[chance.choice([None, *range(30)]) for _ in range(chance.randint(1, 40))] for _ in range(80)]
    got = with_forecast(spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, quantities array<bigint>"))
    want = [
        (i, r, sum(sold(r)[-6:]), weekly(sold(r)[:-6]), weekly(sold(r))) for i, r in enumerate(rows) if len(r) >= 13
    ]
    assert want and not mismatches(got.collect(), want)


def test_forecast_beats_the_plain_pace(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    levels = {(r.location_code, r.part_number): r.quantities for r in SnapshotInputs(spark, base).complete.collect()}
    rows = sales_forecast(spark, base).collect()
    plain = {k: 6 * sum(sold(q)[:-6]) / (len(q) - 7) for k, q in levels.items()}
    assert len(rows) == len(levels)
    assert sum(abs(r.recent_forecast - r.recent_sale) for r in rows) < sum(abs(plain[r[0], r[1]] - r.recent_sale) for r in rows)


def test_transfers(spark):
    chance = random.Random(5)
    rows = [
        (f"p{p}", f"l{k:02}", chance.choice([0, 0, chance.randint(1, 30)]), chance.choice([None, -2, 0, 3, 3, chance.randint(0, 40)]))
        for p in range(60) for k in range(chance.randint(1, 12))
    ]
    want = []
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part and r[3] is not None]
        offers = sorted((-r[3], r[1]) for r in mine if r[2] == 0 and r[3] > 0)
        needs = sorted((max(r[3], 0) - r[2], r[1]) for r in mine if r[2] > max(r[3], 0))
        giving = [place for n, place in offers for _ in range(-n)]
        taking = [place for n, place in needs for _ in range(-n)]
        units = defaultdict(int)
        for pair in zip(giving, taking):
            units[pair] += 1
        want += [(part, *pair, n) for pair, n in units.items()]
    got = transfers(spark.createDataFrame(rows, "part_number string, location_code string, sale bigint, last_level bigint"))
    assert want and not mismatches(got.collect(), want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_groups_of_like_series_have_settled(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    levels = {(r.location_code, r.part_number): r.quantities for r in SnapshotInputs(spark, base).complete.collect()}
    rows = demand_pattern_groups(spark, base).collect()
    assert sorted((r.location_code, r.part_number) for r in rows) == sorted(levels)
    shapes = defaultdict(list)
    for row in rows:
        q = levels[row.location_code, row.part_number]
        if None in q or len(set(q)) < 2:
            assert row.pattern is None and row.distance is None
        else:
            off = np.array(q) - np.mean(q)
            shapes[row.location_code].append((off / np.sqrt(np.mean(off**2)), row.pattern, row.distance))
    assert shapes
    for members in shapes.values():
        points, groups, distances = (np.array(c) for c in zip(*members))
        different = len({tuple(p) for p in points.round(9)})
        assert set(groups) == set(range(1, min(8, different) + 1))
        centres = np.stack([points[groups == g].mean(axis=0) for g in sorted(set(groups))])
        apart = np.sqrt(((points[:, None] - centres) ** 2).sum(axis=2))
        own = apart[np.arange(len(points)), groups - 1]
        assert np.allclose(own, distances, atol=1e-6)
        assert np.mean(apart.min(axis=1) >= own - 1e-6) >= 0.99


def test_centres_settle_over_more_shapes_than_the_sample(spark, monkeypatch):
    monkeypatch.setattr("shelfwise.plans.pattern_jobs.SAMPLE", 12)
    chance = random.Random(4)
    rows = [("a", [chance.randint(0, 50) for _ in range(6)]) for _ in range(300)]
    shapes = spark.createDataFrame(rows, "place string, q array<bigint>").select("place", level_shape("q").alias("shape"))
    state = settled_centres(shapes.where("shape is not null"), "place", lambda df: df.checkpoint()).first()
    points, before = (np.array(v) for v in ([r.shape for r in shapes.collect()], state.before))
    groups = ((points[:, None] - before) ** 2).sum(axis=2).argmin(axis=1)
    means = np.stack([points[groups == g].mean(axis=0) for g in range(8)])
    assert np.allclose(means, np.array(state.centres))
    assert np.mean(((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) == groups) >= 0.99


def test_first_centres_of_few_shapes():
    shapes = np.array([[0.0, 1.0], [1.0, 0.0], [0.5, 0.5]])
    assert sorted(first_centres(shapes, np.ones(3), 8).tolist()) == sorted(shapes.tolist())


def rows_read(df) -> int:
    """Rows that the scan of a collected query gave out."""
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


def test_lookup_in_stored_series_skips_row_groups(spark):
    path = fresh_folder(spark, "stored_series_test")
    series = spark.range(40_000).selectExpr("'A' location_code", "format_string('%06d', id) part_number", "sequence(id, id + 20) quantities")
    write_series(series, path, row_group_bytes=64 << 10)
    few = read_parts(spark, path, ["000007", "000009", "absent"])
    assert sorted(r.part_number for r in few.collect()) == ["000007", "000009"]
    assert 2 <= rows_read(few) < 10_000
    absent = read_parts(spark, path, ["000007x"])
    assert absent.collect() == [] and rows_read(absent) == 0
    asked = spark.createDataFrame([("000007",), ("000007",), (None,), ("039999",)], "part_number string")
    for most in (1, 100):
        assert {r.part_number for r in read_requested(spark, path, asked, most).collect()} == {"000007", "039999"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_lookup_equals_the_direct_one(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    want = part_lookup(spark, base).collect()
    assert want and not mismatches(stored_part_lookup(spark, base).collect(), want)
