"""What buyers do next: how much will sell, and which stock could move to where it sells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.polynomials import let
from shelfwise.operators.movement import with_movement
from shelfwise.operators.series import SERIES_KEY, level_steps
from shelfwise.plans.common import SnapshotInputs

WEEK = 6


def drops(levels: Column) -> Column:
    """Units sold in each step of a series; a step next to a NULL level sold none."""
    return F.transform(level_steps(levels), lambda d: F.coalesce(F.greatest(-d, F.lit(0)), F.lit(0)))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: acc + v)


def middle_week(sold: Column, week: int = WEEK) -> Column:
    """Median of the units sold over every ``week`` steps in a row.

    The median is the guess with the least absolute error, and one large
    order or a miscounted delivery does not move it.
    """
    starts = F.sequence(F.lit(1), F.size(sold) - week + 1)
    weeks = F.sort_array(F.transform(starts, lambda i: total(F.slice(sold, i, week))))
    return let(weeks, lambda w: (w[F.floor((F.size(w) - 1) / 2).cast("int")] + w[F.floor(F.size(w) / 2).cast("int")]) / 2)


def with_forecast(series: DataFrame, week: int = WEEK) -> DataFrame:
    """Series with more than two weeks of levels: last week's sale, its forecast from before, and next week's."""
    long_enough = series.where(F.size("quantities") > 2 * week)
    sold = drops(F.col("quantities"))

    def forecasts(d: Column) -> Column:
        before = F.slice(d, 1, F.size(d) - week)
        return F.struct(
            total(F.slice(d, F.size(d) - week + 1, week)).alias("recent_sale"),
            middle_week(before, week).alias("recent_forecast"),
            middle_week(d, week).alias("next_forecast"),
        )

    return long_enough.withColumn("_forecast", let(sold, forecasts)).select(*series.columns, "_forecast.*")


def sales_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Units each complete part will sell over the next week, and how well the same forecast did last week."""
    forecast = with_forecast(SnapshotInputs(spark, base).complete.select(*SERIES_KEY, "quantities"))
    return forecast.drop("quantities")


def transfers(movement: DataFrame) -> DataFrame:
    """Which units of a part move where: stock that does not sell, to locations that sell more than they have left.

    ``movement`` has ``sale`` and ``last_level`` per location and part. A
    part's offers, largest first, lie end to end on a line, and so do its
    needs. Wherever an offer or a need begins, a new transfer begins, so one
    ordered pass over those places finds them all, without pairing locations.
    """
    left = F.greatest("last_level", F.lit(0))
    offers = F.col("sale") == 0
    units = F.when(offers, left).otherwise(F.col("sale") - left)
    sides = movement.where("last_level is not null").select(
        "part_number", "location_code", offers.alias("offers"), units.alias("units")
    )
    of_side = Window.partitionBy("part_number", "offers")
    before = of_side.orderBy(F.col("units").desc(), "location_code").rowsBetween(Window.unboundedPreceding, -1)
    of_part = Window.partitionBy("part_number")
    in_order = of_part.orderBy("start")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def all_units(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("units"))).over(of_part), F.lit(0))

    placed = sides.where("units > 0").repartition("part_number").withColumn("start", F.coalesce(F.sum("units").over(before), F.lit(0)))
    moved = placed.select(
        "part_number",
        F.last(F.when(F.col("offers"), F.col("location_code")), ignorenulls=True).over(so_far).alias("from_location"),
        F.last(F.when(~F.col("offers"), F.col("location_code")), ignorenulls=True).over(so_far).alias("to_location"),
        "start", F.lead("start").over(in_order).alias("following"),
        F.least(all_units(F.col("offers")), all_units(~F.col("offers"))).alias("stop"),
    )
    return moved.select(
        "part_number", "from_location", "to_location", (F.least("following", "stop") - F.col("start")).alias("units")
    ).where("units > 0")


def stock_transfer_plan(spark: SparkSession, base: str) -> DataFrame:
    """Stock of complete parts to move between locations, from where it does not sell to where it runs short."""
    return transfers(with_movement(SnapshotInputs(spark, base).complete))
