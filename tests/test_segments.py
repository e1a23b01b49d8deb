"""Long series in segments give what the packed series gives, whatever the segments' length."""

import random

import pytest
from pyspark.sql import functions as F

from compare import mismatches
from shelfwise.operators.movement import with_movement
from shelfwise.operators.segments import movement_of_segments, segmented_series, smoothed_segments
from shelfwise.operators.series import null_filled, pack_series, unpack_series
from shelfwise.operators.trend import with_smoothing


@pytest.fixture(scope="module")
def points(spark):
    chance = random.Random(2)
    rows = []
    for key, n in {"long": 211, "short": 3, "one": 1, "even": 20, "gap": 45}.items():
        rows += [(key, at, None if key == "gap" and at % 9 == 0 else chance.randint(0, 50)) for at in range(n)]
    chance.shuffle(rows)
    return spark.createDataFrame(rows, "key string, at int, quantity long").repartition(5)


@pytest.mark.parametrize("length", [1, 10, 1000])
def test_movement_over_segments(spark, points, length):
    segments = segmented_series(points, ["key"], ["at"], "quantity", lambda df: df.checkpoint(), length=length)
    columns = ["key", "n", "sale", "replenish", "first_level", "percentage_sale"]
    whole = with_movement(pack_series(points, ["key"], ["at"], {"quantities": "quantity"}))
    assert not mismatches(movement_of_segments(segments, ["key"]).select(*columns).collect(), whole.select(*columns).collect())


@pytest.mark.parametrize("length", [6, 10, 1000])
def test_smoothing_over_segments(spark, points, length):
    segments = segmented_series(points, ["key"], ["at"], "quantity", lambda df: df.checkpoint(), context=6, length=length)
    whole = with_smoothing(pack_series(points, ["key"], ["at"], {"quantities": "quantity"}), window=7, order=3)
    whole = whole.withColumn("smoothed", null_filled(F.col("smoothed"), F.col("n")))
    want = unpack_series(whole, ["key"], {"level": "quantities", "smoothed": "smoothed"}).collect()
    assert not mismatches(smoothed_segments(segments, ["key"], 7, 3, length).collect(), want)


def test_a_key_with_a_million_points_spans_tasks(spark):
    points = spark.range(1_000_000, numPartitions=8).select(
        F.lit("k").alias("key"), "id", F.when(F.col("id") % 1000 != 7, F.col("id") % 10).alias("quantity")
    )
    segments = segmented_series(points, ["key"], ["id"], "quantity", lambda df: df.checkpoint())
    assert segments.select(F.spark_partition_id()).distinct().count() > 3
    row = movement_of_segments(segments, ["key"]).first()
    steps = [(i % 10, (i + 1) % 10) for i in range(999_999) if i % 1000 != 7 and (i + 1) % 1000 != 7]
    assert (row.n, row.sale, row.replenish) == (1_000_000, sum(max(a - b, 0) for a, b in steps), sum(max(b - a, 0) for a, b in steps))
