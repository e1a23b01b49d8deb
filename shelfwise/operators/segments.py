"""Series too long for one row, cut into segments of bounded length.

A packed series (``operators.series``) holds all points of a key in one row,
which suits snapshots of a period but not a sensor or an event type with
millions of points. Here the points of a key are numbered across tasks and
packed into one row per segment, together with as many neighbouring points
on both sides as the analysis looks at. Every segment is then worked out by
itself, wherever it lies, and gives what the whole series would give: steps
need the last point of the segment before, smoothing the points of a window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import polynomials as poly
from shelfwise.operators.movement import rank_across_tasks, sell_through

SEGMENT_POINTS = 4096


def segmented_series(
    points: DataFrame, keys: Sequence[str], order_by: Sequence[str], level: str,
    store: Callable[[DataFrame], DataFrame], context: int = 1, length: int = SEGMENT_POINTS,
) -> DataFrame:
    """One row per key and segment: ``segment``, ``levels`` with context, ``before`` (context points in front) and ``own``.

    ``context`` points on each side are repeated in the neighbouring
    segments; it may not exceed ``length``. ``order_by`` must order the
    points of a key uniquely. ``store`` writes the numbered points as a table.
    """
    if not 0 <= context <= length:
        raise ValueError(f"context must lie in 0..{length}, got {context}")
    named = points.select(*keys, *order_by, F.col(level).alias("_level"))
    numbered = rank_across_tasks(named, keys, order_by, [False] * len(order_by), store, out="_place")
    place = F.col("_place") - 1
    segment = F.floor(place / length)
    within = place % length
    copies = F.array(
        segment, F.when(within < context, segment - 1), F.when(within >= length - context, segment + 1)
    )
    dealt = numbered.select(*keys, "_place", "_level", F.explode(F.filter(copies, lambda s: s >= 0)).alias("segment"))
    packed = dealt.groupBy(*keys, "segment").agg(F.array_sort(F.collect_list(F.struct("_place", "_level"))).alias("_points"))
    start = F.col("segment") * length
    counted = packed.withColumns(
        {
            "before": F.size(F.filter("_points", lambda p: p["_place"] <= start)),
            "own": F.size(F.filter("_points", lambda p: (p["_place"] > start) & (p["_place"] <= start + length))),
        }
    )
    # The last points of a series are also context for a segment after it, which has none of its own.
    return counted.where("own > 0").select(*keys, "segment", F.col("_points._level").alias("levels"), "before", "own")


def movement_of_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Units sold and replenished and sell-through of every key, as for a packed series; needs one point of context."""
    own = F.sequence(F.col("before"), F.col("before") + F.col("own") - 1)
    moves = F.transform(
        F.filter(own, lambda i: i > 0),  # the first point of a series has no step
        lambda i: F.get("levels", i) - F.get("levels", i - 1),
    )

    def total(sign: int):
        return F.aggregate(moves, F.lit(0).cast("double"), lambda acc, d: acc + F.coalesce(F.greatest(sign * d, F.lit(0.0)), F.lit(0.0)))

    told = segments.select(
        *keys, "own", total(-1).alias("sale"), total(1).alias("replenish"),
        F.when(F.col("segment") == 0, F.struct(F.get("levels", F.lit(0)).alias("level"))).alias("opening"),
    )
    whole = told.groupBy(*keys).agg(
        F.sum("own").alias("n"), F.sum("sale").alias("sale"), F.sum("replenish").alias("replenish"),
        F.first("opening", ignorenulls=True)["level"].alias("first_level"),
    )
    return whole.withColumn("percentage_sale", sell_through(F.col("sale"), F.col("first_level"), F.col("replenish")))


def smoothed_segments(segments: DataFrame, keys: Sequence[str], window: int, order: int, length: int = SEGMENT_POINTS) -> DataFrame:
    """Per point its position ``x``, ``level`` and ``smoothed``, ends included, as smoothing the whole series gives them.

    The segments need ``window - 1`` points of context and the ``length``
    they were cut with. Series with a NULL level or fewer points than the
    window have NULL ``smoothed`` throughout.
    """
    poly.check_smoothing(window, order)
    usable = segments.groupBy(*keys).agg(
        (F.sum("own") >= window).alias("_long"), F.max(F.exists("levels", lambda v: v.isNull())).alias("_gap")
    )
    smooth = F.when(
        F.col("_long") & ~F.col("_gap"), poly.smooth(F.col("levels"), poly.smoothing_matrix(window, order), window)
    )
    own = F.transform(
        F.sequence(F.lit(0), F.col("own") - 1),
        lambda i: F.struct(
            (F.col("segment") * length + i).alias("x"), F.get("levels", F.col("before") + i).alias("level"),
            F.get("_smooth", F.col("before") + i).alias("smoothed"),
        ),
    )
    worked = segments.join(usable, list(keys)).withColumn("_smooth", smooth)
    return worked.select(*keys, F.explode(own).alias("_p")).select(*keys, "_p.*")
