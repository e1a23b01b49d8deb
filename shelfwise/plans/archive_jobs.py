"""Jobs over the packed level history of the weeks before the period.

Archive rows hold three parallel lists per location and part. Exactly
repeated rows count once; rows of one key that differ are each kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import format_stamp
from shelfwise.operators.movement import units_sold, with_movement
from shelfwise.operators.moments import joined_moments, moments, rates_from_moments
from shelfwise.operators.series import SERIES_KEY, append_series, unpack_series
from shelfwise.operators.trend import RATE_COLUMNS
from shelfwise.plans.common import SnapshotInputs, fresh_folder, store_table
from shelfwise.sources import tables

ARCHIVE_COLUMNS = ["location_code", "part_number", "prices", "quantities", "dates"]

RATES_ORDER = 3


def distinct_archive(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, tables.SERIES_ARCHIVE).select(*ARCHIVE_COLUMNS).distinct()


def _nulls(c: str):
    return F.size(F.filter(c, lambda v: v.isNull()))


def archive_checks(archive: DataFrame) -> DataFrame:
    """One row per distinct archive row: copies, list lengths, NULL counts and a status."""
    grouped = archive.groupBy(*ARCHIVE_COLUMNS).agg(F.count("*").cast("int").alias("copies"))
    shared = F.count("*").over(Window.partitionBy(*SERIES_KEY)) > 1
    lengths_differ = (F.size("quantities") != F.size("prices")) | (F.size("prices") != F.size("dates"))
    any_null = (_nulls("quantities") + _nulls("prices") + _nulls("dates")) > 0
    status = (
        F.when(lengths_differ, F.lit("length_mismatch"))
        .when(any_null, F.lit("null_values"))
        .otherwise(F.lit("ok"))
    )
    return grouped.select(
        "location_code",
        "part_number",
        "copies",
        F.size("quantities").cast("int").alias("n_quantities"),
        F.size("prices").cast("int").alias("n_prices"),
        F.size("dates").cast("int").alias("n_dates"),
        _nulls("quantities").cast("int").alias("null_quantities"),
        _nulls("prices").cast("int").alias("null_prices"),
        shared.alias("shared_key"),
        status.alias("status"),
    )


def archive_validation(spark: SparkSession, base: str) -> DataFrame:
    """Repeats, list lengths and NULL elements of every archive row, stored as a table."""
    archive = tables.read_table(spark, base, tables.SERIES_ARCHIVE)
    return store_table(archive_checks(archive), fresh_folder(spark, "archive_validation"))


def series_unpack(spark: SparkSession, base: str) -> DataFrame:
    """One row per element of every distinct archive series."""
    points = unpack_series(
        distinct_archive(spark, base),
        SERIES_KEY,
        {"price": "prices", "quantity": "quantities", "date_text": "dates"},
        position="pos",
    )
    return points.select("location_code", "part_number", "pos", "price", "quantity", "date_text")


def extended_series(spark: SparkSession, base: str) -> DataFrame:
    """Archive series followed by the current period's complete series, keys on both sides."""
    current = SnapshotInputs(spark, base).complete.select(
        *SERIES_KEY,
        "quantities",
        "prices",
        F.transform("observed_ats", lambda t: format_stamp(t)).alias("dates"),
    )
    return append_series(distinct_archive(spark, base), current, SERIES_KEY, ["quantities", "prices", "dates"])


def series_incremental_append(spark: SparkSession, base: str) -> DataFrame:
    """The archive extended with the current period, stored as the extended series table."""
    return store_table(extended_series(spark, base), fresh_folder(spark, "extended_series"))


def archive_and_current_movement(spark: SparkSession, base: str) -> DataFrame:
    """Movement over the archived weeks and the current period together."""
    movement = with_movement(extended_series(spark, base))
    return movement.select(
        "location_code",
        "part_number",
        F.size("quantities").cast("int").alias("n"),
        "sale",
        "replenish",
        "percentage_sale",
    )


def archive_and_current_rates(spark: SparkSession, base: str) -> DataFrame:
    """Unsmoothed cubic trend rates over the archived weeks and the current period together.

    The archive is reduced to the moments of its series, stored as a table;
    the current period's series bring their own, so no series is put together.
    """
    kept = distinct_archive(spark, base).select(*SERIES_KEY, moments(F.col("quantities"), RATES_ORDER).alias("archived"))
    kept = store_table(kept, fresh_folder(spark, "archive_moments"))
    current = SnapshotInputs(spark, base).complete.select(*SERIES_KEY, moments(F.col("quantities"), RATES_ORDER).alias("current"))
    both = kept.join(current, SERIES_KEY).select(
        *SERIES_KEY, joined_moments(F.col("archived"), F.col("current"), RATES_ORDER).alias("both")
    )
    rated = both.withColumn("rates", rates_from_moments(F.col("both"), RATES_ORDER))
    return rated.select(*SERIES_KEY, "both.n", *[F.col(f"rates.{name}").alias(name) for name in RATE_COLUMNS])


def sales_pace_change(spark: SparkSession, base: str) -> DataFrame:
    """Units sold per step in the current period against the archived weeks, per archived complete part."""

    def pace(sale: str, levels: str) -> Column:
        steps = F.size(levels) - 1
        return F.when(steps >= 1, F.col(sale) / steps)

    current = SnapshotInputs(spark, base).complete.select(*SERIES_KEY, F.col("quantities").alias("current"))
    archived = distinct_archive(spark, base).select(*SERIES_KEY, F.col("quantities").alias("archived"))
    both = archived.join(current, SERIES_KEY).select(
        *SERIES_KEY,
        "archived",
        "current",
        F.coalesce(units_sold(F.col("archived")), F.lit(0)).alias("archive_sale"),
        units_sold(F.col("current")).alias("current_sale"),
    )
    return both.select(
        *SERIES_KEY,
        "archive_sale",
        "current_sale",
        pace("archive_sale", "archived").alias("archive_pace"),
        pace("current_sale", "current").alias("current_pace"),
    ).withColumn("pace_change", F.col("current_pace") - F.col("archive_pace"))
