"""How much moved: units sold, units replenished, sell-through, volatility.

Sales are inferred from stock levels: every drop between adjacent snapshots
counts as units sold and every rise as units replenished, so a sale and a
restock between two snapshots cancel out. For levels ``q[0..n-1]``::

    sale       = sum_i max(q[i] - q[i+1], 0)      a step next to a NULL adds 0
    replenish  = sum_i max(q[i+1] - q[i], 0)
    available  = q[0] + replenish
    percentage = NULL if q[0] is NULL, 0.0 if available = 0,
                 else round(sale / available * 100, 2) half away from zero

All measures are projections of a packed series (``operators.series``), so
they add no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.polynomials import let
from shelfwise.functions.rounding import percentage, round_half_away
from shelfwise.operators.series import level_steps


def units_sold(levels: Column) -> Column:
    return F.aggregate(
        level_steps(levels), F.lit(0).cast("bigint"), lambda acc, d: acc + F.coalesce(F.greatest(-d, F.lit(0)), F.lit(0))
    )


def units_replenished(levels: Column) -> Column:
    return F.aggregate(
        level_steps(levels), F.lit(0).cast("bigint"), lambda acc, d: acc + F.coalesce(F.greatest(d, F.lit(0)), F.lit(0))
    )


def sell_through(sale: Column, first_level: Column, replenish: Column) -> Column:
    """Share of available stock that sold, in percent; NULL for a NULL opening level."""
    return F.when(first_level.isNotNull(), percentage(sale, first_level + replenish))


def movement_struct(levels: Column) -> Column:
    """Struct of sale, replenish, first_level, last_level and percentage_sale for a levels array."""
    def build(steps: Column) -> Column:
        sale = F.aggregate(steps, F.lit(0).cast("bigint"), lambda acc, d: acc + F.coalesce(F.greatest(-d, F.lit(0)), F.lit(0)))
        replenish = F.aggregate(steps, F.lit(0).cast("bigint"), lambda acc, d: acc + F.coalesce(F.greatest(d, F.lit(0)), F.lit(0)))
        return let(
            F.struct(sale.alias("sale"), replenish.alias("replenish")),
            lambda m: F.struct(
                m["sale"].alias("sale"),
                m["replenish"].alias("replenish"),
                F.element_at(levels, 1).alias("first_level"),
                F.element_at(levels, -1).alias("last_level"),
                sell_through(m["sale"], F.element_at(levels, 1), m["replenish"]).alias("percentage_sale"),
            ),
        )

    return let(level_steps(levels), build)


MOVEMENT_FIELDS = ["sale", "replenish", "first_level", "last_level", "percentage_sale"]


def with_movement(series: DataFrame, levels: str = "quantities") -> DataFrame:
    """Add ``sale``, ``replenish``, ``first_level``, ``last_level`` and ``percentage_sale``."""
    out = series.withColumn("_movement", movement_struct(F.col(levels)))
    return out.select(*series.columns, *[F.col(f"_movement.{c}").alias(c) for c in MOVEMENT_FIELDS])


def volatility_struct(levels: Column) -> Column:
    """Struct of ``n_levels`` and ``stdev`` (two decimals, NULL below two levels)."""
    def build(present: Column) -> Column:
        k = F.size(present)
        count = k.cast("double")
        mean = F.aggregate(present, F.lit(0.0), lambda a, v: a + v.cast("double")) / count

        def spread(mu: Column) -> Column:
            squares = F.aggregate(
                present, F.lit(0.0), lambda a, v: a + (v.cast("double") - mu) * (v.cast("double") - mu)
            )
            return F.when(k >= 2, round_half_away(F.sqrt(squares / (count - 1)), 2))

        return F.struct(k.cast("int").alias("n_levels"), F.when(k >= 2, let(mean, spread)).alias("stdev"))

    return let(F.filter(levels, lambda v: v.isNotNull()), build)


def with_volatility(series: DataFrame, levels: str = "quantities") -> DataFrame:
    """Add ``n_levels`` (non-NULL levels) and ``stdev``, their sample deviation to 2 decimals.

    Two passes over the array (mean, then squared deviations) keep the
    result accurate for large levels.
    """
    out = series.withColumn("_volatility", volatility_struct(F.col(levels)))
    return out.select(*series.columns, "_volatility.n_levels", "_volatility.stdev")


def between_exclusive(df: DataFrame, column: str = "sale", low: int = 10, high: int = 50) -> DataFrame:
    """Rows with ``low < column < high``."""
    return df.where((F.col(column) > low) & (F.col(column) < high))


def rank_in_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    out: str = "rank",
    limit: int | None = None,
) -> DataFrame:
    """Add a 1-based, gap-free place within each group, optionally keeping the first ``limit``.

    With a limit Spark plans a partial group limit before the shuffle, so
    each group's candidates are cut to ``limit`` per task first and a group
    holding a third of all rows is never sorted whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(out, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(out) <= limit) if limit is not None else ranked


def rank_across_tasks(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    descending: Sequence[bool],
    store: Callable[[DataFrame], DataFrame],
    out: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Full gap-free ranking within groups without sorting a group in one task.

    The rows are range-partitioned on ``group + order`` and sorted inside each
    partition, so a huge group spans many tasks. Each row's place is its
    index within its partition, shifted by the group's rows in earlier
    partitions; those offsets come from a per-(partition, group) count, one
    row per partition and group. ``order`` must make rows unique per group.

    ``store`` writes the placed rows as a table and reads them back: both the
    count and the ranking need the same partitions, and range bounds are
    sampled anew each time a plan runs.
    """
    keys = [F.col(c).desc() if d else F.col(c).asc() for c, d in zip(order, descending)]
    sort_keys = [F.col(g).asc() for g in group] + keys
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mask = (1 << 33) - 1
    placed = (
        df.repartitionByRange(n_parts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(mask)))
    )
    placed = store(placed)
    stats = placed.groupBy("_pid", *group).agg(F.min("_idx").alias("_first"), F.count("*").alias("_cnt"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    ranked = placed.join(offsets, ["_pid", *group])
    place = F.col("_offset") + F.col("_idx") - F.col("_first") + 1
    return ranked.withColumn(out, place).drop("_mid", "_pid", "_idx", "_first", "_offset")


def sell_through_rollup(movement: DataFrame, group: Sequence[str]) -> DataFrame:
    """Totals of sold, replenished and available stock per group, with sell-through.

    Available stock only counts series with a known opening level. A plain
    aggregate, partially combined before its shuffle.
    """
    available = F.when(F.col("first_level").isNotNull(), F.col("first_level") + F.col("replenish"))
    agg = movement.groupBy(*group).agg(
        F.count("*").alias("series"),
        F.count_if(F.col("sale") >= 1).alias("selling_series"),
        F.sum("sale").alias("total_sale"),
        F.sum("replenish").alias("total_replenish"),
        F.coalesce(F.sum(available), F.lit(0)).cast("bigint").alias("total_available"),
    )
    return agg.withColumn("sell_through", percentage(F.col("total_sale"), F.col("total_available")))


def with_sales(movement: DataFrame, minimum: int = 1) -> DataFrame:
    """Series that sold at least ``minimum`` units; 0 keeps every series."""
    return movement.where(F.col("sale") >= minimum)


def volatile(volatility: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Series whose rounded level deviation is above ``threshold``; NULL deviations are left out."""
    return volatility.where(F.col("stdev") > threshold)


def count_volatile(volatility: DataFrame, group: Sequence[str] = (), threshold: float = 0.5) -> DataFrame:
    """Per group: series, and series whose rounded deviation is above ``threshold``."""
    return volatility.groupBy(*group).agg(
        F.count("*").alias("series"), F.count_if(F.col("stdev") > threshold).alias("volatile_series")
    )


def sort_by_sales(movement: DataFrame, key: str = "part_number") -> DataFrame:
    """Best sellers first; equal sales by key in binary order."""
    return movement.orderBy(F.col("sale").desc(), F.col(key).asc())
