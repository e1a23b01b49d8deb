"""Jobs answering "how fast is it moving?" for every complete series at once.

The defaults follow the project's trend analysis: a Savitzky-Golay window of
7 with a cubic, then a cubic fitted to the smoothed levels. Every job packs
the complete series once (one shuffle on location and part) and computes
its trend values in the following projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.polynomials import derivative_coefficients as differentiate
from shelfwise.operators.movement import rank_in_group, with_movement, with_volatility
from shelfwise.operators.series import SERIES_KEY, dated_points, null_filled, slice_positions, unpack_series
from shelfwise.operators.trend import (
    DEFAULT_FIT_ORDER,
    DEFAULT_WINDOW,
    RATE_COLUMNS,
    dated_rates,
    with_smoothing,
    with_trend,
)
from shelfwise.plans.common import SnapshotInputs

RATES_OUTPUT = ["location_code", "part_number", "n", *RATE_COLUMNS]
TOP_K = 10
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17


def rates_of(series: DataFrame, **params) -> DataFrame:
    return with_trend(series, **params).select(*RATES_OUTPUT)


def rate_of_change_all_parts(spark: SparkSession, base: str) -> DataFrame:
    """Rising, falling and mean rate of every complete series, default parameters."""
    return rates_of(SnapshotInputs(spark, base).complete)


def rate_of_change_window21(spark: SparkSession, base: str) -> DataFrame:
    """Trend rates with a wide 21-point cubic smoothing window."""
    return rates_of(SnapshotInputs(spark, base).complete, window=21, savgol_order=3, fit_order=3)


def rate_of_change_window5_order2(spark: SparkSession, base: str) -> DataFrame:
    """Trend rates with a 5-point quadratic smoothing and a quadratic fit."""
    return rates_of(SnapshotInputs(spark, base).complete, window=5, savgol_order=2, fit_order=2)


def unsmoothed_rate_of_change(spark: SparkSession, base: str) -> DataFrame:
    """Trend rates from a cubic fitted straight to the raw levels."""
    return rates_of(SnapshotInputs(spark, base).complete, smooth=False, fit_order=3)


def subset_rate_of_change(spark: SparkSession, base: str) -> DataFrame:
    """Trend rates of positions 2 to 10 of each complete series, renumbered from 0."""
    series = slice_positions(SnapshotInputs(spark, base).complete, 2, 10, ["quantities"])
    return rates_of(series)


def last_of_each_day(points: Column) -> Column:
    """Points ordered by ``at`` without those that a later one of the same calendar date follows."""
    return F.filter(
        points,
        lambda p, i: F.coalesce(F.get(points, i + 1)["at"].cast("date") != p["at"].cast("date"), F.lit(True)),
    )


def trend_rates_by_date_axis(spark: SparkSession, base: str) -> DataFrame:
    """Trend rates per day of every complete series, so that days without a file count.

    Of several observations of one calendar date the latest is kept; a
    point's position is its days since the first.
    """
    series = SnapshotInputs(spark, base).complete.select(*SERIES_KEY, dated_points().alias("points"))
    daily = series.withColumn("points", last_of_each_day(F.col("points")))
    days = F.transform("points.at", lambda at: F.date_diff(at, F.col("points")[0]["at"]).cast("double"))
    placed = daily.select(
        *SERIES_KEY,
        F.size("points").cast("int").alias("n"),
        days.alias("days"),
        F.transform("points.q", lambda q: q.cast("double")).alias("levels"),
    )
    rates = placed.withColumn("rates", dated_rates(F.col("days"), F.col("levels")))
    return rates.select(*SERIES_KEY, "n", "rates.*")


def curve_points(trend: DataFrame, keys: list[str], extra: dict[str, str] | None = None) -> DataFrame:
    """One row per point of trend arrays: x, snapshot, quantity, smoothed, fitted, slope."""
    n = F.size("quantities")
    filled = trend.withColumns(
        {c: null_filled(F.col(c), n) for c in ["smoothed", "fitted", "slope"]}
    )
    arrays = {
        "snapshot": "snapshots",
        "quantity": "quantities",
        "smoothed": "smoothed",
        "fitted": "fitted",
        "slope": "slope",
        **(extra or {}),
    }
    return unpack_series(filled, keys, arrays)


def trend_curves(series: DataFrame, **params) -> DataFrame:
    trend = with_trend(series, **params)
    return curve_points(trend, [*SERIES_KEY, "positive_rate", "negative_rate"])


def trend_curves_all_parts(spark: SparkSession, base: str) -> DataFrame:
    """Per point of every complete series: levels, smoothed, fitted, slope, rates, parameters."""
    points = trend_curves(SnapshotInputs(spark, base).complete)
    return points.select(
        "location_code",
        "part_number",
        "x",
        "snapshot",
        "quantity",
        "smoothed",
        "fitted",
        "slope",
        "positive_rate",
        "negative_rate",
        F.lit(DEFAULT_WINDOW).alias("window_size"),
        F.lit(DEFAULT_FIT_ORDER).alias("poly_order"),
    )


def sampled_series(series: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each series kept with probability ``fraction``, decided by a seeded hash of its key.

    The choice depends only on the key and the seed, never on row order or
    partitioning, and it is made before any trend work is done.
    """
    bits = 53
    u = F.xxhash64(F.lit(seed), *[F.col(k) for k in SERIES_KEY]).bitwiseAND(F.lit((1 << bits) - 1))
    return series.where(u.cast("double") / F.lit(float(1 << bits)) < F.lit(fraction))


def sampled_trend_curves(spark: SparkSession, base: str) -> DataFrame:
    """Trend curves of about one percent of complete series, for quick review."""
    chosen = sampled_series(SnapshotInputs(spark, base).complete, SAMPLE_FRACTION, SAMPLE_SEED)
    return trend_curves(chosen).select(
        "location_code", "part_number", "x", "quantity", "smoothed", "fitted", "slope"
    )


def smoothed_levels(spark: SparkSession, base: str) -> DataFrame:
    """Savitzky-Golay smoothed level, window 5 and quadratic, at every point."""
    series = with_smoothing(SnapshotInputs(spark, base).complete, window=5, order=2)
    n = F.size("quantities")
    points = unpack_series(
        series.withColumn("smoothed", null_filled(F.col("smoothed"), n)),
        SERIES_KEY,
        {"snapshot": "snapshots", "quantity": "quantities", "smoothed": "smoothed"},
    )
    return points.select("location_code", "part_number", "x", "snapshot", "quantity", "smoothed")


def polynomial_fit(spark: SparkSession, base: str) -> DataFrame:
    """Power-basis coefficients of the cubic least-squares fit to raw levels."""
    fit = with_trend(SnapshotInputs(spark, base).complete, smooth=False, fit_order=3, coefficients=True)
    return fit.select("location_code", "part_number", "n", "coefficients")


def derivative_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Derivative of each complete series' trend cubic, lowest power first."""
    fit = with_trend(SnapshotInputs(spark, base).complete, coefficients=True)
    return fit.select("location_code", "part_number", "n", differentiate(F.col("coefficients")).alias("derivative"))


def fitted_levels(spark: SparkSession, base: str) -> DataFrame:
    """The cubic fitted to raw levels at every point, with the residual."""
    fit = with_trend(SnapshotInputs(spark, base).complete, smooth=False, fit_order=3)
    points = curve_points(fit, SERIES_KEY)
    return points.select(
        "location_code",
        "part_number",
        "x",
        "quantity",
        "fitted",
        (F.col("quantity") - F.col("fitted")).alias("residual"),
    )


def part_health_report(spark: SparkSession, base: str) -> DataFrame:
    """Movement, volatility and trend rates of every complete series in one row."""
    series = SnapshotInputs(spark, base).complete
    full = with_trend(with_volatility(with_movement(series)))
    return full.select(
        "location_code",
        "part_number",
        "sale",
        "replenish",
        "percentage_sale",
        "stdev",
        *RATE_COLUMNS,
    )


def top_sellers_trend(spark: SparkSession, base: str) -> DataFrame:
    """Trend rates of each location's ten best-selling complete parts."""
    top = rank_in_group(
        with_movement(SnapshotInputs(spark, base).complete),
        ["location_code"],
        [F.col("sale").desc(), F.col("part_number").asc()],
        out="sale_rank",
        limit=TOP_K,
    )
    return with_trend(top).select("location_code", "sale_rank", "part_number", "sale", *RATE_COLUMNS)


def fast_decliners(spark: SparkSession, base: str) -> DataFrame:
    """The ten complete parts of each location whose trend falls fastest."""
    rates = rates_of(SnapshotInputs(spark, base).complete)
    # Series without a rate sort last, so the first ten places belong to series
    # with one; dropping the others after the cut leaves the ranking unchanged
    # and keeps the filter from being evaluated below the trend projection.
    top = rank_in_group(
        rates,
        ["location_code"],
        [F.col("negative_rate").asc_nulls_last(), F.col("part_number").asc()],
        out="decline_rank",
        limit=TOP_K,
    ).where(F.col("negative_rate").isNotNull())
    return top.select("location_code", "decline_rank", "part_number", "negative_rate", "positive_rate")

