"""Why parts drop out and what it costs: presence, empty shelves and changed prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.polynomials import let
from shelfwise.operators.series import SERIES_KEY, unpack_series
from shelfwise.plans.common import SnapshotInputs


def presence_spans(observations: DataFrame, counts: DataFrame) -> DataFrame:
    """Every unbroken run of snapshots that list a part, and what follows it.

    Snapshots of one run keep the same distance to their place among the
    part's snapshots. ``counts`` has each location's ``n_snapshots``.
    """
    in_order = Window.partitionBy(*SERIES_KEY).orderBy("snapshot")
    runs = (
        observations.withColumn("run", F.col("snapshot") - F.row_number().over(in_order))
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("snapshot").alias("first_snapshot"), F.max("snapshot").alias("last_snapshot"),
            F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"),
        )
    )
    following = F.lead("first_snapshot").over(Window.partitionBy(*SERIES_KEY).orderBy("first_snapshot"))
    outcome = (
        F.when(F.col("last_snapshot") == F.col("n_snapshots"), "current")
        .when(F.col("following").isNotNull(), "returned")
        .otherwise("gone")
    )
    return runs.withColumn("following", following).join(counts, "location_code").select(
        *SERIES_KEY, "first_snapshot", "last_snapshot", "first_file", "last_file", outcome.alias("outcome"),
        (F.col("following") - F.col("last_snapshot") - 1).alias("missed"),
    )


def part_presence_spans(spark: SparkSession, base: str) -> DataFrame:
    """When parts came, went and returned at each location, to show why they drop out of aligned reports."""
    inputs = SnapshotInputs(spark, base)
    return presence_spans(inputs.observations, inputs.counts)


def stockouts(levels: Column) -> Column:
    """Struct of empty snapshots, their runs, and the units sold per step while there was stock."""
    start = {"empty": 0, "spells": 0, "longest": 0, "length": 0}

    def count(acc: Column, level: Column) -> Column:
        empty = F.coalesce(level <= 0, F.lit(False))
        length = F.when(empty, acc["length"] + 1).otherwise(0)
        return F.struct(
            (acc["empty"] + empty.cast("int")).alias("empty"),
            (acc["spells"] + (length == 1).cast("int")).alias("spells"),
            F.greatest(acc["longest"], length).alias("longest"),
            length.alias("length"),
        )

    runs = F.aggregate(levels, F.struct(*[F.lit(v).alias(k) for k, v in start.items()]), count)
    steps = F.transform(levels, lambda level, i: F.struct(level.alias("a"), F.get(levels, i + 1).alias("b")))
    stocked = F.filter(steps, lambda s: (s["a"] > 0) & s["b"].isNotNull())
    dropped = F.aggregate(stocked, F.lit(0).cast("bigint"), lambda acc, s: acc + F.greatest(s["a"] - s["b"], F.lit(0)))
    pace = F.when(F.size(stocked) > 0, dropped / F.size(stocked))
    return let(
        runs,
        lambda r: F.struct(
            r["empty"].alias("empty_snapshots"), r["spells"].alias("spells"), r["longest"].alias("longest_spell"),
            (r["length"] > 0).alias("out_now"), pace.alias("stocked_pace"),
        ),
    )


def stockout_losses(spark: SparkSession, base: str) -> DataFrame:
    """How often complete parts were out of stock, and about how many sales that cost."""
    series = SnapshotInputs(spark, base).complete.select(*SERIES_KEY, stockouts(F.col("quantities")).alias("out"))
    found = series.select(*SERIES_KEY, "out.*").where("empty_snapshots > 0")
    return found.withColumn("missed_units", F.col("stocked_pace") * F.col("empty_snapshots"))


def price_stretches(series: DataFrame) -> DataFrame:
    """Per change of a series' listed price: the sales pace at the old and at the new price.

    A missing price is the last one known; a step between snapshots counts
    for the price of the earlier one.
    """
    in_order = Window.partitionBy(*SERIES_KEY).orderBy("snapshot")
    points = unpack_series(series, SERIES_KEY, {"snapshot": "snapshots", "price": "prices", "quantity": "quantities"})
    following = F.lead(F.struct("quantity")).over(in_order)
    priced = points.select(
        *SERIES_KEY, "snapshot", F.last("price", ignorenulls=True).over(in_order).alias("price"),
        following.isNotNull().alias("step"),
        F.greatest(F.col("quantity") - following["quantity"], F.lit(0)).alias("drop"),
    ).where("price is not null")
    before = F.lag("price").over(in_order)
    opened = priced.withColumn("opens", (before.isNull() | (before != F.col("price"))).cast("int"))
    stretches = opened.withColumn("stretch", F.sum("opens").over(in_order)).groupBy(*SERIES_KEY, "stretch").agg(
        F.min("snapshot").alias("snapshot"), F.first("price").alias("new_price"),
        F.try_divide(F.sum(F.when(F.col("step"), F.col("drop"))), F.count_if("step")).alias("new_pace"),
    )
    changes = stretches.withColumns(
        {f"old_{name}": F.lag(f"new_{name}").over(in_order) for name in ("price", "pace")}
    )
    return changes.where("stretch > 1").select(
        *SERIES_KEY, "snapshot", "old_price", "new_price", "old_pace", "new_pace"
    )


def price_change_sales(spark: SparkSession, base: str) -> DataFrame:
    """Whether parts sold faster or slower after each change of their listed price."""
    return price_stretches(SnapshotInputs(spark, base).complete)
