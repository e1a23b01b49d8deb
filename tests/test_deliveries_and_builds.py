"""Rankings over many tasks, old deliveries in a stream, resumed builds, and odd folders and texts.

All rows and files are made up for the tests.
"""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.parsing import format_stamp, parse_price, parse_quantity
from shelfwise.operators.movement import rank_across_tasks
from shelfwise.plans.common import store_table
from shelfwise.plans.incremental_jobs import build_series_by_appends


def test_ranking_over_many_tasks_is_exact(spark, tmp_path):
    rows = spark.range(30_000, numPartitions=7).select(
        F.concat(F.lit("g"), F.col("id") % 3).alias("place"),
        (F.xxhash64("id") % 50).alias("sale"), F.col("id").alias("part"), F.sha2(F.col("id").cast("string"), 256).alias("more"),
    )
    ranked = rank_across_tasks(
        rows, ["place"], ["sale", "part"], [True, False], lambda df: store_table(df, str(tmp_path / "placed")), partitions=9
    ).collect()
    assert len(ranked) == 30_000
    for place in ("g0", "g1", "g2"):
        own = sorted((r for r in ranked if r.place == place), key=lambda r: (-r.sale, r.part))
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))


def test_a_stopped_build_resumes(spark, tmp_path):
    rows = [("L", p, s, 10 * s, 1.0, None) for p in "AB" for s in (1, 2, 3)]
    obs = spark.createDataFrame(
        rows, "location_code string, part_number string, snapshot int, quantity bigint, price double, observed_at timestamp_ntz"
    )
    counts = spark.createDataFrame([("L", 3)], "location_code string, n_snapshots int")
    work = tmp_path / "work"
    whole = sorted(build_series_by_appends(spark, obs, counts, str(work)).collect())
    assert [r.quantities for r in whole] == [[10, 20, 30]] * 2
    (work / "step=00003" / "_SUCCESS").unlink()
    assert sorted(build_series_by_appends(spark, obs, counts, str(work)).collect()) == whole


def test_a_line_break_ends_no_number(spark):
    row = spark.createDataFrame([("7\n",)], "t string").select(parse_quantity("t").alias("q"), parse_price("t").alias("p")).first()
    assert (row.q, row.p) == (None, None)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_stamps_are_written_without_a_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        stamps = ["2024-03-10 02:30:00", "2024-07-01 00:05:09", "2024-07-01 12:00:00"]
        rows = spark.createDataFrame([(s,) for s in stamps], "s string").select(format_stamp(F.col("s").cast("timestamp_ntz")).alias("t"))
        assert [r.t for r in rows.collect()] == ["3/10/2024 2:30:00 AM", "7/1/2024 12:05:09 AM", "7/1/2024 12:00:00 PM"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
