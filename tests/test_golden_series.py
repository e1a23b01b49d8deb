"""Small hand-checked series through the movement, volatility and trend operators.

The series and keys are made up for the tests; each one sits on a boundary
(a tie in rounding, an edge of a band, a NULL level, a zero denominator).
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.movement import (
    between_exclusive,
    rank_across_tasks,
    rank_in_group,
    with_movement,
    with_volatility,
)
from shelfwise.operators.series import pack_series, slice_positions, unpack_series
from shelfwise.operators.trend import with_trend

# key, levels, sale, replenish, percentage, stdev
GOLDEN = [
    ("readme", [59, 59, 18, 60, 58, 58, 16], 85, 42, 84.16, 20.42),
    ("saw", [40, 34, 29, 21, 50, 44, 37, 30, 22, 55, 47, 41], 61, 62, 59.80, 10.73),
    ("drain", [60, 50, 40, 30, 20, 10, 0], 60, 0, 100.00, 21.60),
    ("edge50", [80, 30, 30, 30, 30, 30, 30], 50, 0, 62.50, 18.90),
    ("edge49", [50, 50, 1, 1, 1, 1, 1], 49, 0, 98.00, 23.91),
    ("near", [160, 137, 137, 137, 137, 137, 137], 23, 0, 14.37, 8.69),
    ("edge11", [20, 20, 20, 9, 9, 9, 9], 11, 0, 55.00, 5.88),
    ("edge10", [10, 10, 10, 10, 10, 10, 0], 10, 0, 100.00, 3.78),
    ("bowl", [9, 4, 1, 0, 1, 4, 9], 9, 9, 50.00, 3.74),
    ("lead", [None, 9, 7, 7, 7, 7, 7], 2, 0, None, 0.82),
    ("gap", [10, None, 4, 3, 3, 8, 8], 1, 5, 6.67, 3.03),
    ("half", [32, 31, 31, 31, 31, 31, 31], 1, 0, 3.13, 0.38),
    ("fill", [0, 2, 4, 6, 8, 10, 12], 0, 12, 0.00, 4.32),
    ("flat", [5, 5, 5, 5, 5, 5, 5], 0, 0, 0.00, 0.00),
    ("zero", [0, 0, 0, 0, 0, 0, 0], 0, 0, 0.00, 0.00),
]


@pytest.fixture(scope="module")
def long_form(spark):
    rows = [(key, i, q) for key, levels, *_ in GOLDEN for i, q in enumerate(levels)]
    return spark.createDataFrame(rows, "key string, snapshot int, quantity bigint")


@pytest.fixture(scope="module")
def series(long_form):
    return pack_series(long_form, ["key"], ["snapshot"], {"snapshots": "snapshot", "quantities": "quantity"})


def test_movement_and_volatility(series):
    got = {r.key: r for r in with_volatility(with_movement(series)).collect()}
    for key, _, sale, replenish, pct, stdev in GOLDEN:
        r = got[key]
        assert (r.sale, r.replenish, r.percentage_sale, r.stdev) == (sale, replenish, pct, stdev), key


def test_filters_and_counts(series):
    movement = with_volatility(with_movement(series))
    band = {r.key for r in between_exclusive(movement, "sale", 10, 50).collect()}
    assert band == {"edge49", "near", "edge11"}
    assert movement.where("sale >= 1").count() == 12
    assert movement.where("stdev > 1.0").count() == 11
    assert movement.where("stdev > 0.5").count() == 12


def test_top_ten_and_full_ranking(series):
    movement = with_movement(series).withColumn("group", F.lit("g"))
    order = [F.col("sale").desc(), F.col("key").asc()]
    top = rank_in_group(movement, ["group"], order, out="rank", limit=10).orderBy("rank").collect()
    assert [r.key for r in top] == [k for k, *_ in GOLDEN[:10]]
    spread = rank_across_tasks(movement, ["group"], ["sale", "key"], [True, False], lambda df: df.checkpoint(), out="rank", partitions=4)
    ranks = {r.key: r.rank for r in spread.collect()}
    expected = sorted(GOLDEN, key=lambda g: (-g[2], g[0]))
    assert ranks == {g[0]: i + 1 for i, g in enumerate(expected)}


def test_laws_of_movement(spark, series):
    # Reversing the levels swaps sale and replenish; without NULLs, opening + replenish - sale = closing.
    rev = series.withColumn("quantities", F.reverse("quantities"))
    fwd = {r.key: r for r in with_movement(series).collect()}
    back = {r.key: r for r in with_movement(rev).collect()}
    for key, levels, *_ in GOLDEN:
        assert (fwd[key].sale, fwd[key].replenish) == (back[key].replenish, back[key].sale)
        if None not in levels:
            assert levels[0] + fwd[key].replenish - fwd[key].sale == levels[-1]


TREND = {
    "readme": (3.488095, -18.126984),
    "flat": (0.0, 0.0),
    "drain": (0.0, -10.0),
    "fill": (2.0, 0.0),
    "bowl": (1.714286, -1.714286),
    "saw": (0.931092, -0.572947),
    "gap": (None, None),
}


def test_default_trend_rates(series):
    got = {r.key: (r.positive_rate, r.negative_rate) for r in with_trend(series).collect()}
    for key, (pos, neg) in TREND.items():
        if pos is None:
            assert got[key] == (None, None)
        else:
            assert got[key] == pytest.approx((pos, neg), abs=1e-6), key


def test_trend_parameters(series):
    saw = series.where("key = 'saw'")
    raw = with_trend(saw, smooth=False, fit_order=3).first()
    assert (raw.positive_rate, raw.negative_rate) == pytest.approx((0.952284, -0.363058), abs=1e-6)
    narrow = with_trend(saw, window=5, savgol_order=2, fit_order=2).first()
    assert (narrow.positive_rate, narrow.negative_rate) == pytest.approx((1.057837, -0.201494), abs=1e-6)
    subset = with_trend(slice_positions(saw, 2, 10, ["quantities"])).first()
    assert (subset.positive_rate, subset.negative_rate) == pytest.approx((6.062370, -0.804313), abs=1e-6)
    wide = with_trend(series.where("key = 'readme'"), window=9).first()
    assert wide.positive_rate is None


def test_trend_intermediates(series):
    r = with_trend(series.where("key = 'saw'"), coefficients=True).first()
    assert r.smoothed == pytest.approx(
        [42.476190, 28.476190, 27.333333, 33.380952, 38.571429, 41.952381, 36.523810,
         31.761905, 35.523810, 44.119048, 48.333333, 41.833333], abs=1e-6)
    assert r.coefficients == pytest.approx([37.374847, -3.760733, 0.850224, -0.041372], abs=1e-6)
    assert r.slope[0] == pytest.approx(-3.760733, abs=1e-6)


def test_trend_laws(series):
    # Adding a constant changes no rate; reversing swaps and negates them.
    base = {r.key: r for r in with_trend(series).collect()}
    shifted = {r.key: r for r in with_trend(series.withColumn("quantities", F.transform("quantities", lambda v: v + 1000))).collect()}
    rev = {r.key: r for r in with_trend(series.withColumn("quantities", F.reverse("quantities"))).collect()}
    for key in ("readme", "saw", "bowl"):
        assert shifted[key].positive_rate == pytest.approx(base[key].positive_rate, abs=1e-9)
        assert rev[key].positive_rate == pytest.approx(-base[key].negative_rate, abs=1e-9)


def test_unpack_inverts_pack(long_form, series):
    back = unpack_series(series, ["key"], {"snapshot": "snapshots", "quantity": "quantities"}, position="x")
    got = sorted((r.key, r.snapshot, r.quantity) for r in back.collect())
    want = sorted((r.key, r.snapshot, r.quantity) for r in long_form.collect())
    assert got == want


def test_results_do_not_depend_on_partitioning(long_form):
    fields = {"snapshots": "snapshot", "quantities": "quantity"}
    a = with_trend(pack_series(long_form.repartition(1), ["key"], ["snapshot"], fields)).collect()
    b = with_trend(pack_series(long_form.repartition(7).orderBy(F.rand(3)), ["key"], ["snapshot"], fields)).collect()
    def key(r):
        return r.key

    for x, y in zip(sorted(a, key=key), sorted(b, key=key)):
        assert x.key == y.key
        assert (x.positive_rate is None) == (y.positive_rate is None)
        if x.positive_rate is not None:
            assert np.isclose(x.positive_rate, y.positive_rate)


def test_named_filters_and_sort(series):
    from shelfwise.operators.movement import count_volatile, sort_by_sales, volatile, with_sales
    from shelfwise.operators.series import lookup

    movement = with_volatility(with_movement(series))
    assert with_sales(movement).count() == 12
    assert with_sales(movement, 0).count() == len(GOLDEN)
    assert volatile(movement).count() == 11
    counts = count_volatile(movement).first()
    assert (counts.series, counts.volatile_series) == (len(GOLDEN), 12)
    ordered = [r.key for r in sort_by_sales(movement, key="key").collect()]
    assert ordered[:3] == ["readme", "saw", "drain"]
    assert {r.key for r in lookup(series, ["saw", "nope"], column="key").collect()} == {"saw"}


def test_as_observations_gives_roles_and_drops_nan(spark):
    from shelfwise.operators.series import as_observations

    # Made-up rows: a NaN level must become NULL.
    df = spark.createDataFrame([("k", 1, 5.0, 2.5), ("k", 2, float("nan"), 2.5)], "sku string, day int, level double, cost double")
    obs = as_observations(df, "sku", "day", "level", price="cost").orderBy("snapshot").collect()
    assert [(r.sku, r.snapshot, r.quantity, r.price) for r in obs] == [("k", 1, 5.0, 2.5), ("k", 2, None, 2.5)]
