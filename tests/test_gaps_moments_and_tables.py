"""Presence, empty shelves, price changes, extended fits, late files and observations of any table, against plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import mismatches
from shelfwise.operators.moments import joined_moments, moments, rates_from_moments
from shelfwise.operators.observations import dated_observations
from shelfwise.operators.trend import RATE_COLUMNS, with_trend
from shelfwise.plans.archive_jobs import archive_and_current_rates, extended_series
from shelfwise.plans.stock_gap_jobs import presence_spans, price_stretches, stockouts
from shelfwise.sources.deliveries import late_deliveries

SERIES = "location_code string, part_number string, snapshots array<int>, prices array<double>, quantities array<bigint>"


def test_late_deliveries(spark):
    chance = random.Random(1)
    files = []
    for location, n in (("A", 37), ("B", 1), ("C", 8)):
        ids = chance.sample(range(10_000), n)
        files += [(i, location, f"{k:03}.csv", "h", dt.datetime(2024, 7, 1)) for k, i in enumerate(ids)]
    got = late_deliveries(
        spark.createDataFrame(files, "file_id long, location_code string, file_name string, header string, delivered_at timestamp_ntz")
    )
    want = {i: sum(o < i and p == q and m > n for o, q, m, *_ in files) for i, p, n, *_ in files}
    assert {r.file_id: r.later_snapshots for r in got.collect()} == {i: n for i, n in want.items() if n}


@pytest.mark.parametrize("order", [0, 1, 3])
def test_extended_fits_equal_fresh_ones(spark, order):
    chance = random.Random(order)
    rows = [[[chance.randint(0, 99) for _ in range(chance.randint(0, n))] for n in (40, 9)] for _ in range(30)]
    rows += [[[5, None, 3], [2, 1]], [[1, 2], [3, None]]]
    df = spark.createDataFrame(rows, "old array<bigint>, new array<bigint>").withColumn("quantities", F.concat("old", "new"))
    both = joined_moments(moments(F.col("old"), order), moments(F.col("new"), order), order)
    fresh = with_trend(df, fit_order=order, smooth=False).withColumn("kept", rates_from_moments(both, order)).collect()
    assert sum(r.kept is None for r in fresh) >= 2
    for r in fresh:
        assert [r.kept[c] if r.kept else None for c in RATE_COLUMNS] == [
            v if v is None else pytest.approx(v, rel=1e-6, abs=1e-9) for v in (r[c] for c in RATE_COLUMNS)
        ]


def test_rates_over_archive_and_current_period(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    got = archive_and_current_rates(spark, base).collect()
    fresh = with_trend(extended_series(spark, base), smooth=False).select("location_code", "part_number", F.size("quantities").alias("n"), *RATE_COLUMNS)

    assert len(got) > 10
    assert not mismatches(got, fresh.collect())


def test_observations_of_any_table(spark):
    day, nan = dt.datetime(2024, 5, 1), float("nan")
    rows = [(1, day, 3.5, nan), (1, day, nan, 9.0), (1, day, 3.5, 2.0), (1, day.replace(day=2), nan, None), (None, day, 1.0, 1.0), (2, None, 1.0, 1.0)]
    table = spark.createDataFrame(rows, "Who long, at timestamp_ntz, amount double, cost double").withColumn("snapshot", F.lit(0))
    got = dated_observations(table, "who", "at", "amount", "cost").orderBy("snapshot").collect()
    assert [(r.key, r.snapshot.day, r.quantity, r.price, r.observed_at.day) for r in got] == [(1, 1, 3.5, 2.0, 1), (1, 2, None, None, 2)]
    assert dated_observations(table, "who", "at", "amount").where("price is not null").count() == 0
    with pytest.raises(ValueError, match="no column costs"):
        dated_observations(table, "who", "at", "amount", "costs")


def test_presence_spans(spark):
    listed = {("L", "A"): [1, 2, 3, 4, 5], ("L", "B"): [1, 3, 4], ("L", "C"): [2, 5], ("M", "A"): [1]}
    rows = [(place, part, s, f"{s}.csv") for (place, part), on in listed.items() for s in on]
    observations = spark.createDataFrame(rows, "location_code string, part_number string, snapshot int, file_name string")
    counts = spark.createDataFrame([("L", 5), ("M", 2)], "location_code string, n_snapshots int")
    got = sorted(tuple(r)[:4] + (r.last_file, r.outcome, r.missed) for r in presence_spans(observations, counts).collect())
    assert got == [
        ("L", "A", 1, 5, "5.csv", "current", None), ("L", "B", 1, 1, "1.csv", "returned", 1), ("L", "B", 3, 4, "4.csv", "gone", None),
        ("L", "C", 2, 2, "2.csv", "returned", 2), ("L", "C", 5, 5, "5.csv", "current", None), ("M", "A", 1, 1, "1.csv", "gone", None),
    ]


def test_stockouts(spark):
    rows = [([5, 0, -1, None, 0, 4, 2],), ([0, 0],), ([3, None, 0],), ([2, 1],), ([4, 6, 0],)]
    got = spark.createDataFrame(rows, "q array<bigint>").select(stockouts(F.col("q")).alias("s")).select("s.*").collect()
    assert [tuple(r) for r in got] == [(3, 2, 2, False, 3.5), (2, 1, 2, True, None), (1, 1, 1, True, None), (0, 0, 0, False, 1.0), (1, 1, 1, True, 3.0)]


def test_price_changes(spark):
    rows = [
        ("L", "A", [1, 2, 3, 4, 5, 6], [None, 2.0, None, 3.0, 3.0, 2.0], [9, 8, 5, 4, None, 1]),
        ("L", "B", [1, 2], [1.0, 1.0], [3, 1]), ("L", "C", [1, 2], [None, None], [3, 1]),
    ]
    got = [tuple(r) for r in price_stretches(spark.createDataFrame(rows, SERIES)).orderBy("snapshot").collect()]
    assert got == [("L", "A", 4, 2.0, 3.0, 2.0, 0.0), ("L", "A", 6, 3.0, 2.0, 0.0, None)]
