"""The inventory analyses run on stand-in levels derived from other tables.

Order lines give yearly levels per part (summed quantity, or number of
lines); events give daily totals per user. The same series operators run on
them unchanged: only the key and the snapshot differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.movement import between_exclusive, rank_in_group, with_movement, with_volatility
from shelfwise.operators.observations import dated_observations
from shelfwise.operators.segments import movement_of_segments, segmented_series, smoothed_segments
from shelfwise.operators.series import as_observations, pack_series
from shelfwise.operators.trend import with_trend
from shelfwise.plans.common import fresh_folder, store_table
from shelfwise.plans.trend_jobs import curve_points
from shelfwise.sources import tables
from shelfwise.sources.files import read_report, write_single_report

TOP_K = 10
YEARLY_REPORT_SCHEMA = "PartNumber bigint, Sale bigint, Replenish bigint, PercentageSale double"


def table_observations(spark: SparkSession, base: str) -> DataFrame:
    """Events per user and order lines per part in one table of observations, told apart by ``source``."""
    events = dated_observations(tables.read_table(spark, base, tables.EVENTS), "user_id", "ts", "value")
    lines = dated_observations(_lineitem(spark, base), "l_partkey", "l_shipdate", "l_quantity", "l_extendedprice")
    named = [df.withColumn("source", F.lit(name)) for name, df in ((tables.EVENTS, events), (tables.LINEITEM, lines))]
    columns = ["source", F.col("key").cast("bigint").alias("key"), "snapshot", "quantity", "price", "observed_at"]
    return named[0].select(*columns).unionAll(named[1].select(*columns))


def yearly_units(lineitem: DataFrame) -> DataFrame:
    """Levels per part and ship year: summed quantity truncated to whole units."""
    lines = lineitem.where(F.col("l_partkey").isNotNull() & F.col("l_shipdate").isNotNull())
    levels = lines.groupBy(F.col("l_partkey").alias("key"), F.year("l_shipdate").cast("int").alias("year")).agg(
        F.sum("l_quantity").cast("bigint").alias("units"),
        F.max("l_extendedprice").alias("highest_price"),
        F.max("l_shipdate").alias("last_shipped"),
    )
    return as_observations(levels, "key", "year", "units", "highest_price", "last_shipped")


def yearly_lines(lineitem: DataFrame) -> DataFrame:
    """Levels per part and ship year: the number of order lines."""
    lines = lineitem.where(F.col("l_partkey").isNotNull() & F.col("l_shipdate").isNotNull())
    levels = lines.groupBy(F.col("l_partkey").alias("key"), F.year("l_shipdate").cast("int").alias("year")).count()
    return as_observations(levels, "key", "year", "count")


def complete_keys(view: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Packed series of keys with a level in every snapshot present in the view.

    The number of snapshots is a scalar subquery, planned as its own small
    job, so no join against the whole view is needed.
    """
    years = view.select(F.count_distinct("snapshot")).scalar()
    packed = pack_series(view, ["key"], ["snapshot"], fields)
    return packed.where(F.col("n") == years)


def _lineitem(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, tables.LINEITEM)


def _yearly_movement(spark: SparkSession, base: str) -> DataFrame:
    view = yearly_units(_lineitem(spark, base))
    return with_movement(complete_keys(view, {"quantities": "quantity"}))


def _yearly_line_movement(spark: SparkSession, base: str) -> DataFrame:
    view = yearly_lines(_lineitem(spark, base))
    return with_volatility(with_movement(complete_keys(view, {"quantities": "quantity"})))


def lineitem_yearly_sales_report(spark: SparkSession, base: str) -> DataFrame:
    """The sales report on yearly part quantities, written as one CSV file and read back."""
    report = _yearly_movement(spark, base).where(F.col("sale") >= 1).select(
        F.col("key").alias("PartNumber"),
        F.col("sale").alias("Sale"),
        F.col("replenish").alias("Replenish"),
        F.col("percentage_sale").alias("PercentageSale"),
    )
    path = fresh_folder(spark, "yearly_sales_report")
    write_single_report(report, path)
    return read_report(spark, path, YEARLY_REPORT_SCHEMA)


def lineitem_top_sellers(spark: SparkSession, base: str) -> DataFrame:
    """The ten parts whose yearly levels dropped the most."""
    top = _yearly_movement(spark, base).orderBy(F.col("sale").desc(), F.col("key").asc()).limit(TOP_K)
    ranked = rank_in_group(
        top.withColumn("_all", F.lit(0)), ["_all"], [F.col("sale").desc(), F.col("key").asc()], out="sale_rank"
    )
    return ranked.select("sale_rank", F.col("key").alias("part_key"), "sale")


def lineitem_yearly_series(spark: SparkSession, base: str) -> DataFrame:
    """Packed yearly series of every complete part."""
    view = yearly_units(_lineitem(spark, base))
    series = complete_keys(
        view,
        {"years": "snapshot", "quantities": "quantity", "prices": "price", "observed_ats": "observed_at"},
    )
    return series.select(F.col("key").alias("part_key"), "n", "years", "quantities", "prices", "observed_ats")


def lineitem_yearly_band(spark: SparkSession, base: str) -> DataFrame:
    """Parts whose yearly line counts dropped by more than 10 and fewer than 50."""
    movement = between_exclusive(_yearly_line_movement(spark, base), "sale", 10, 50)
    return movement.select(F.col("key").alias("part_key"), "sale", "replenish", "percentage_sale")


def lineitem_yearly_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Sample deviation of each part's yearly line counts, to two decimals."""
    return _yearly_line_movement(spark, base).select(F.col("key").alias("part_key"), "stdev")


def lineitem_yearly_volatile(spark: SparkSession, base: str) -> DataFrame:
    """Parts whose yearly line counts deviate by more than one."""
    vol = _yearly_line_movement(spark, base).where(F.col("stdev") > 1.0)
    return vol.select(F.col("key").alias("part_key"), "stdev")


def lineitem_volatile_count(spark: SparkSession, base: str) -> DataFrame:
    """How many parts' yearly line counts deviate by more than one half."""
    return _yearly_line_movement(spark, base).agg(
        F.count("*").alias("series"), F.count_if(F.col("stdev") > 0.5).alias("volatile_series")
    )


def daily_totals(events: DataFrame) -> DataFrame:
    """Levels per user and calendar day: the sum of floored event values."""
    kept = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    totals = kept.groupBy(F.col("user_id").alias("key"), F.to_date("ts").alias("day")).agg(
        F.sum(F.floor("value")).cast("bigint").alias("total")
    )
    return as_observations(totals, "key", "day", "total")


def _daily_series(spark: SparkSession, base: str) -> DataFrame:
    view = daily_totals(tables.read_table(spark, base, tables.EVENTS))
    return pack_series(view, ["key"], ["snapshot"], {"snapshots": "snapshot", "quantities": "quantity"})


def events_daily_rates(spark: SparkSession, base: str) -> DataFrame:
    """Rising and falling trend rates of each user's daily totals."""
    trend = with_trend(_daily_series(spark, base))
    return trend.select(F.col("key").alias("user_key"), "n", "positive_rate", "negative_rate")


def events_daily_curves(spark: SparkSession, base: str) -> DataFrame:
    """Per day: each user's total, smoothed, fitted and slope."""
    points = curve_points(with_trend(_daily_series(spark, base)), ["key"])
    return points.select(
        F.col("key").alias("user_key"),
        "x",
        F.col("snapshot").alias("event_day"),
        "quantity",
        "smoothed",
        "fitted",
        "slope",
    )


def events_daily_movement(spark: SparkSession, base: str) -> DataFrame:
    """Units down and up over each user's daily totals."""
    movement = with_movement(_daily_series(spark, base))
    return movement.select(F.col("key").alias("user_key"), "n", "sale", "replenish", "percentage_sale")


def _segmented_events(spark: SparkSession, base: str, context: int) -> DataFrame:
    """Each event type's values in order of time: too many for one row, so in segments. Events without a value are left out."""
    events = tables.read_table(spark, base, tables.EVENTS).where("event_type is not null and ts is not null")
    values = events.select("event_type", "ts", "event_id", "value").where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    folder = fresh_folder(spark, "segmented_events")
    return segmented_series(
        values, ["event_type"], ["ts", "event_id"], "value", lambda df: store_table(df, folder), context=context
    )


def event_type_movement(spark: SparkSession, base: str) -> DataFrame:
    """How far each event type's value fell and rose in total, from event to event."""
    moved = movement_of_segments(_segmented_events(spark, base, context=1), ["event_type"])
    return moved.select(
        "event_type", "n", F.col("first_level").alias("first_value"), F.col("sale").alias("fell"), F.col("replenish").alias("rose")
    )


def event_type_smoothing(spark: SparkSession, base: str) -> DataFrame:
    """Every event's value and its smoothed level among the events of its type, for charts of long series."""
    window, order = 7, 3
    return smoothed_segments(_segmented_events(spark, base, context=window - 1), ["event_type"], window, order)
