"""Jobs serving analysts' trend requests.

A request names a part (exact text) and optionally a location, and may set
its own smoothing window, smoothing order, fit order and a position range.
All requests are answered in one distributed job: parameters travel with
each row and the trend expressions read them per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.observations import observations_from
from shelfwise.operators.series import SERIES_KEY, complete_series, lookup_series, unpack_series
from shelfwise.operators.trend import (
    DEFAULT_FIT_ORDER,
    DEFAULT_SAVGOL_ORDER,
    DEFAULT_WINDOW,
    RATE_COLUMNS,
    with_trend,
)
from shelfwise.plans.common import SnapshotInputs, fresh_folder
from shelfwise.plans.trend_jobs import curve_points
from shelfwise.sources import tables
from shelfwise.sources.series_store import read_requested, write_series

TREND_OUTPUT = [
    "request_id",
    "location_code",
    "part_number",
    "status",
    "window_size",
    "savgol_order",
    "fit_order",
    "n",
    *RATE_COLUMNS,
]


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Fill default parameters and flag requests no trend can be computed for."""
    w = F.coalesce("window_size", F.lit(DEFAULT_WINDOW))
    p = F.coalesce("savgol_order", F.lit(DEFAULT_SAVGOL_ORDER))
    m = F.coalesce("fit_order", F.lit(DEFAULT_FIT_ORDER))
    resolved = requests.withColumns({"window_size": w, "savgol_order": p, "fit_order": m})
    start, end = F.col("start_pos"), F.col("end_pos")
    window = F.col("window_size")
    invalid = (
        (window <= 0)
        | (window % 2 == 0)
        | (F.col("savgol_order") < 0)
        | (F.col("savgol_order") >= window)
        | (F.col("fit_order") < 0)
        | (start.isNull() != end.isNull())
        | (start < 0)
        | (start > end)
    )
    return resolved.withColumn("valid", ~F.coalesce(invalid, F.lit(False)))


def _kept_positions(series: DataFrame, arrays: list[str]) -> DataFrame:
    start, end = F.col("start_pos"), F.col("end_pos")
    whole = start.isNull()
    return series.withColumns(
        {
            a: F.when(whole, F.col(a)).otherwise(F.slice(a, start + 1, end - start + 1))
            for a in arrays
        }
    ).withColumn("n", F.size(arrays[0]).cast("int"))


def requested_series(spark: SparkSession, base: str, requests: DataFrame) -> DataFrame:
    """Complete series of the requested part numbers; lines of other parts are dropped before anything is packed."""
    inputs = SnapshotInputs(spark, base)
    lines = inputs.rows.join(requests.select("part_number").distinct(), "part_number", "left_semi")
    return complete_series(observations_from(inputs.counted, lines), inputs.counts)


def requested_trend_rows(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Resolved requests and, for valid ones, their matching series with trend arrays."""
    requests = resolve_requests(tables.read_table(spark, base, tables.ANALYSIS_REQUESTS))
    valid = requests.where("valid")
    matched = lookup_series(requested_series(spark, base, valid), valid.select("request_id", "location_code", "part_number"))
    params = valid.select("request_id", "window_size", "savgol_order", "fit_order", "start_pos", "end_pos")
    matched = _kept_positions(matched.join(params, "request_id"), ["snapshots", "quantities"])
    trend = with_trend(
        matched,
        window=F.col("window_size"),
        savgol_order=F.col("savgol_order"),
        fit_order=F.col("fit_order"),
    )
    return requests, trend


def requested_trends(spark: SparkSession, base: str) -> DataFrame:
    """Trend rates per request and matching series, or one row saying why there are none."""
    requests, trend = requested_trend_rows(spark, base)
    found = trend.select(
        "request_id", F.col("location_code").alias("_location"), F.col("part_number").alias("_part"), "n", *RATE_COLUMNS
    )
    status = F.when(~F.col("valid"), "invalid").when(F.col("n").isNull(), "no_series").otherwise("ok")
    answered = requests.join(found, "request_id", "left").withColumns(
        {
            "status": status,
            "location_code": F.coalesce("_location", "location_code"),
            "part_number": F.coalesce("_part", "part_number"),
        }
    )
    return answered.select(*TREND_OUTPUT)


def requested_curves(spark: SparkSession, base: str) -> DataFrame:
    """Per kept point of each answered request: levels, smoothed, fitted and slope."""
    _, trend = requested_trend_rows(spark, base)
    points = curve_points(trend, ["request_id", *SERIES_KEY])
    return points.select(
        "request_id", "location_code", "part_number", "x", "snapshot", "quantity", "smoothed", "fitted", "slope"
    )


def requested_levels(series: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request, matching series and point."""
    points = unpack_series(
        lookup_series(series, requests),
        ["request_id", *SERIES_KEY],
        {"snapshot": "snapshots", "quantity": "quantities", "price": "prices"},
    )
    return points.select("request_id", "location_code", "part_number", "x", "snapshot", "quantity", "price")


def lookup_requests(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, tables.ANALYSIS_REQUESTS).select("request_id", "location_code", "part_number")


def part_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Level history of the parts analysts asked for, by exact part number."""
    requests = lookup_requests(spark, base)
    return requested_levels(requested_series(spark, base, requests), requests)


def stored_part_lookup(spark: SparkSession, base: str) -> DataFrame:
    """The same histories from a stored series table, as it serves many lookups after one load."""
    path = fresh_folder(spark, "stored_series")
    write_series(SnapshotInputs(spark, base).complete, path)
    requests = lookup_requests(spark, base)
    return requested_levels(read_requested(spark, path, requests), requests)
