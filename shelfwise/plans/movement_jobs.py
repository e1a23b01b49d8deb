"""Jobs answering "how much moved?" over complete series of stock levels.

A complete series is a location's part present in every one of the
location's snapshots. Movement, volatility, rankings and rollups are all
derived from the packed complete series in one stage after its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.rounding import percentage
from shelfwise.operators.movement import (
    between_exclusive,
    count_volatile,
    rank_across_tasks,
    rank_in_group,
    sell_through_rollup,
    volatile,
    with_movement,
    with_sales,
    with_volatility,
)
from shelfwise.operators.series import (
    SERIES_KEY,
    available_series,
    dated_points,
    level_steps,
    pack_series,
    unpack_series,
    with_deltas,
)
from shelfwise.plans.common import SnapshotInputs, fresh_folder, store_table
from shelfwise.sources import tables
from shelfwise.sources.files import read_location_reports, write_location_reports

MOVEMENT_COLUMNS = ["location_code", "part_number", "sale", "replenish", "percentage_sale"]
TOP_K = 10
SALES_BAND = (10, 50)
VOLATILE_STDEV = 1.0
VOLATILE_COUNT_STDEV = 0.5


def complete_movement(inputs: SnapshotInputs) -> DataFrame:
    return with_movement(inputs.complete)


def by_sales() -> list:
    """Best sellers first; equal sales by part number in binary order."""
    return [F.col("sale").desc(), F.col("part_number").asc()]


def movement_summary(spark: SparkSession, base: str) -> DataFrame:
    """Units sold, units replenished and sell-through of every complete series."""
    return complete_movement(SnapshotInputs(spark, base)).select(*MOVEMENT_COLUMNS)


def sales_report(movement: DataFrame, group: Sequence[str] = ("location_code",)) -> DataFrame:
    """Complete parts that sold, under the report's column names."""
    return with_sales(movement, 1).select(
        *group,
        F.col("part_number").alias("PartNumber"),
        F.col("sale").alias("Sale"),
        F.col("replenish").alias("Replenish"),
        F.col("percentage_sale").alias("PercentageSale"),
    )


def sales_report_rows(spark: SparkSession, base: str) -> DataFrame:
    """The sales report's rows without writing them: selling complete parts per location."""
    return sales_report(complete_movement(SnapshotInputs(spark, base)))


def sales_report_export(spark: SparkSession, base: str) -> DataFrame:
    """The sales report, written as one CSV file per location and read back.

    Each location's file holds its selling complete parts, best sellers
    first, under the header PartNumber,Sale,Replenish,PercentageSale.
    """
    report = sales_report(complete_movement(SnapshotInputs(spark, base)))
    path = fresh_folder(spark, "sales_report")
    write_location_reports(report, path)
    return read_location_reports(spark, path)


def sales_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Every complete part with its gap-free place by units sold within its location."""
    movement = complete_movement(SnapshotInputs(spark, base)).select(*MOVEMENT_COLUMNS)
    ranked = rank_across_tasks(
        movement, ["location_code"], ["sale", "part_number"], [True, False],
        store=lambda placed: store_table(placed, fresh_folder(spark, "sales_ranking")), out="sale_rank",
    )
    return ranked.select(
        "location_code", "part_number", F.col("sale_rank").cast("int").alias("sale_rank"), "sale", "replenish",
        "percentage_sale",
    )


def top_sellers_of(movement: DataFrame, k: int = TOP_K) -> DataFrame:
    narrow = movement.select("location_code", "part_number", "sale")
    return rank_in_group(narrow, ["location_code"], by_sales(), out="sale_rank", limit=k)


def top_sellers(spark: SparkSession, base: str) -> DataFrame:
    """The ten complete parts of each location that sold the most units."""
    top = top_sellers_of(complete_movement(SnapshotInputs(spark, base)))
    return top.select("location_code", "sale_rank", "part_number", "sale")


def top_seller_levels(spark: SparkSession, base: str) -> DataFrame:
    """Level history of each location's ten best-selling complete parts."""
    sold = with_movement(SnapshotInputs(spark, base).complete)
    levels = sold.select(*SERIES_KEY, "sale", "snapshots", "quantities")
    chosen = rank_in_group(levels, ["location_code"], by_sales(), out="sale_rank", limit=TOP_K)
    points = unpack_series(
        chosen,
        [*SERIES_KEY, "sale_rank"],
        {"snapshot": "snapshots", "quantity": "quantities"},
    )
    return points.select("location_code", "part_number", "sale_rank", "x", "snapshot", "quantity")


def unsold_parts(spark: SparkSession, base: str) -> DataFrame:
    """Complete parts whose stock never dropped, with their closing level."""
    movement = complete_movement(SnapshotInputs(spark, base))
    return movement.where(F.col("sale") == 0).select(
        "location_code", "part_number", "replenish", F.col("last_level").alias("closing_quantity")
    )


def sales_band(spark: SparkSession, base: str) -> DataFrame:
    """Complete series that sold more than 10 and fewer than 50 units."""
    movement = complete_movement(SnapshotInputs(spark, base))
    return between_exclusive(movement, "sale", *SALES_BAND).select(*MOVEMENT_COLUMNS)


def level_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Sample standard deviation of each complete series' levels, to two decimals."""
    vol = with_volatility(SnapshotInputs(spark, base).complete)
    return vol.select("location_code", "part_number", "n_levels", "stdev")


def volatile_parts(spark: SparkSession, base: str) -> DataFrame:
    """Complete series whose rounded level deviation exceeds one unit."""
    vol = with_volatility(SnapshotInputs(spark, base).complete)
    return volatile(vol, VOLATILE_STDEV).select("location_code", "part_number", "stdev")


def volatile_part_count(spark: SparkSession, base: str) -> DataFrame:
    """Per location: complete series and how many have a deviation above one half."""
    vol = with_volatility(SnapshotInputs(spark, base).complete)
    return count_volatile(vol, ["location_code"], VOLATILE_COUNT_STDEV)


def level_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Step change of level at every point of every complete series."""
    series = with_deltas(SnapshotInputs(spark, base).complete)
    points = unpack_series(
        series,
        SERIES_KEY,
        {"snapshot": "snapshots", "quantity": "quantities", "delta": "deltas"},
    )
    return points.select("location_code", "part_number", "x", "snapshot", "quantity", "delta")


def available_parts_movement(spark: SparkSession, base: str) -> DataFrame:
    """Movement of every location and part over the snapshots it appears in."""
    obs = SnapshotInputs(spark, base).observations
    movement = with_movement(available_series(obs, {"quantities": "quantity"}))
    return movement.select(
        "location_code",
        "part_number",
        F.col("n").alias("n_snapshots"),
        "sale",
        "replenish",
        "percentage_sale",
    )


def date_ordered_movement(spark: SparkSession, base: str) -> DataFrame:
    """Movement with each part's observations ordered by recorded time, then file name."""
    obs = SnapshotInputs(spark, base).observations.where(F.col("observed_at").isNotNull())
    series = pack_series(obs, SERIES_KEY, ["observed_at", "file_name"], {"quantities": "quantity"})
    return with_movement(series).select(
        "location_code",
        "part_number",
        F.col("n").alias("n_points"),
        "sale",
        "replenish",
        "percentage_sale",
    )


def location_movement_by_week(spark: SparkSession, base: str) -> DataFrame:
    """Units sold and replenished per location and calendar week of the later observation.

    Each series' points are ordered by recorded time; a step that spans
    several weeks belongs to the week it ends in.
    """
    series = SnapshotInputs(spark, base).complete.select(*SERIES_KEY, dated_points().alias("points"))
    steps = with_deltas(series.select(*SERIES_KEY, "points.at", "points.q"), levels="q")
    points = unpack_series(steps, ["location_code"], {"at": "at", "delta": "deltas"})
    return points.groupBy("location_code", F.trunc("at", "week").alias("week_start")).agg(
        F.coalesce(F.sum(F.greatest(-F.col("delta"), F.lit(0))), F.lit(0)).alias("sale"),
        F.coalesce(F.sum(F.greatest(F.col("delta"), F.lit(0))), F.lit(0)).alias("replenish"),
    )


def sales_value_report(spark: SparkSession, base: str) -> DataFrame:
    """Units sold by every complete part, valued at the price listed before each drop."""
    sold = with_sales(complete_movement(SnapshotInputs(spark, base)))
    drops = F.transform(
        level_steps(F.col("quantities")),
        lambda step, i: F.struct(F.greatest(-step, F.lit(0)).alias("units"), F.col("prices")[i].alias("price")),
    )
    value = F.aggregate("drops", F.lit(0.0), lambda a, d: a + F.coalesce(d["units"] * d["price"], F.lit(0.0)))
    unpriced = F.aggregate(
        F.filter("drops", lambda d: d["price"].isNull() & d["units"].isNotNull()),
        F.lit(0).cast("bigint"),
        lambda a, d: a + d["units"],
    )
    return sold.withColumn("drops", drops).select(
        *SERIES_KEY, "sale", unpriced.alias("unpriced_units"), value.alias("sales_value")
    )


def stock_cover_report(spark: SparkSession, base: str) -> DataFrame:
    """How many more snapshots each complete part's stock lasts at the pace it sold."""
    left, pace = F.col("closing_quantity"), F.col("units_per_snapshot")
    cover = F.when(left <= 0, F.lit(0.0)).when(pace > 0, left / pace)
    return (
        complete_movement(SnapshotInputs(spark, base))
        .select(
            *SERIES_KEY,
            F.col("last_level").alias("closing_quantity"),
            "sale",
            F.when(F.col("n") > 1, F.col("sale") / (F.col("n") - 1)).alias("units_per_snapshot"),
        )
        .withColumn("snapshots_left", cover)
    )


def location_summary(inputs: SnapshotInputs) -> DataFrame:
    return sell_through_rollup(complete_movement(inputs), ["location_code"])


def location_sell_through_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per location totals of sold, replenished and available stock and its sell-through."""
    return location_summary(SnapshotInputs(spark, base)).select(
        "location_code",
        "series",
        "selling_series",
        "total_sale",
        "total_replenish",
        "total_available",
        "sell_through",
    )


def region_sell_through_summary(spark: SparkSession, base: str) -> DataFrame:
    """Sell-through of complete parts rolled up by sales region."""
    inputs = SnapshotInputs(spark, base)
    regions = inputs.table(tables.LOCATIONS).select("location_code", "region_code")
    per_location = location_summary(inputs).join(regions, "location_code", "left")
    agg = per_location.groupBy("region_code").agg(
        F.count("*").alias("locations_count"),
        F.sum("series").alias("series"),
        F.sum("total_sale").alias("total_sale"),
        F.sum("total_replenish").alias("total_replenish"),
        F.sum("total_available").alias("total_available"),
    )
    return agg.withColumn("sell_through", percentage(F.col("total_sale"), F.col("total_available")))


def network_movement(inputs: SnapshotInputs) -> DataFrame:
    return (
        sell_through_rollup(complete_movement(inputs), ["part_number"])
        .withColumnRenamed("series", "locations")
        .select("part_number", "locations", "total_sale", "total_replenish", "total_available", "sell_through")
    )


def part_network_movement(spark: SparkSession, base: str) -> DataFrame:
    """Movement of each part number summed over the locations where it is complete."""
    return network_movement(SnapshotInputs(spark, base))


def network_top_sellers(spark: SparkSession, base: str) -> DataFrame:
    """The ten part numbers that sold the most units across all locations."""
    network = network_movement(SnapshotInputs(spark, base))
    top = network.orderBy(F.col("total_sale").desc(), F.col("part_number").asc()).limit(TOP_K)
    return rank_in_group(
        top.withColumn("_all", F.lit(0)),
        ["_all"],
        [F.col("total_sale").desc(), F.col("part_number").asc()],
        out="sale_rank",
    ).select("sale_rank", "part_number", "locations", "total_sale")


def approx_sell_through_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sell-through per location."""
    movement = complete_movement(SnapshotInputs(spark, base)).where(F.col("percentage_sale").isNotNull())
    q = F.percentile_approx("percentage_sale", [0.5, 0.9, 0.99], 10000)
    agg = movement.groupBy("location_code").agg(F.count("*").alias("n_series"), q.alias("_q"))
    return agg.select(
        "location_code",
        "n_series",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def snapshot_series_load(spark: SparkSession, base: str) -> DataFrame:
    """Complete series in the stored form: ordered parallel lists, written as the series table."""
    series = SnapshotInputs(spark, base).complete.select(
        "location_code", "part_number", "n", "snapshots", "prices", "quantities", "observed_ats"
    )
    return store_table(series, fresh_folder(spark, "series"))
