"""Parts whose stock rises and falls alike, grouped so that one reorder policy can serve each group."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from shelfwise.functions.polynomials import let
from shelfwise.operators.series import SERIES_KEY
from shelfwise.plans.common import SnapshotInputs, fresh_folder, store_table

PATTERNS = 8
SAMPLE = 2000
UNSETTLED = 0.005
BLOCK = 512
MOVED = (
    StructType().add("shapes", LongType()).add("moving", LongType()).add("d", DoubleType())
    .add("farthest", ArrayType(DoubleType()))
)
SEED = 11


def level_shape(levels: Column) -> Column:
    """Levels minus their mean, over their root mean squared deviation; NULL if a level is NULL or all are equal."""
    count = F.size(levels)

    def scaled(off: Column) -> Column:
        spread = F.sqrt(F.aggregate(off, F.lit(0.0), lambda acc, v: acc + v * v) / count)
        return let(spread, lambda s: F.transform(off, lambda v: v / s))

    mean = F.aggregate(levels, F.lit(0.0), lambda acc, q: acc + q) / count
    varied = ~F.exists(levels, lambda q: q.isNull()) & (F.array_min(levels) < F.array_max(levels))
    return F.when(varied, let(let(mean, lambda m: F.transform(levels, lambda q: q - m)), scaled))


def first_centres(shapes: np.ndarray, copies: np.ndarray, k: int) -> np.ndarray:
    """Settled centres of at most ``k`` groups of different shapes, each counted ``copies`` times."""
    chance = np.random.default_rng(SEED)
    centres = shapes[:1]
    while len(centres) < min(k, len(shapes)):
        apart = copies * ((shapes[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        centres = np.vstack([centres, shapes[chance.choice(len(shapes), p=apart / apart.sum())]])
    groups = None
    while True:
        distances = ((shapes[:, None] - centres) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for empty in set(range(len(centres))) - set(nearest.tolist()):
            shared = np.bincount(nearest, minlength=len(centres))[nearest] > 1
            nearest[np.where(shared, distances.min(axis=1), -1).argmax()] = empty
        if groups is not None and (nearest == groups).all():
            return centres
        groups = nearest
        centres = np.stack([np.average(shapes[groups == g], axis=0, weights=copies[groups == g]) for g in range(len(centres))])


def nearest_centre(shape: Column, centres: Column) -> Column:
    """Struct of the squared distance ``d`` and place ``g`` (from 0) of the nearest centre."""
    def apart(centre: Column, g: Column) -> Column:
        squares = F.zip_with(shape, centre, lambda a, b: (a - b) * (a - b))
        return F.struct(F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v).alias("d"), g.alias("g"))

    return F.array_min(F.transform(centres, apart))


def blocks_of(shapes: DataFrame, group: str, size: int = BLOCK) -> DataFrame:
    """``shapes`` in blocks of about ``size`` of one group, laid end to end in one array."""
    blocks = shapes.groupBy(group).agg(F.ceil(F.count("*") / size).alias("_blocks"))
    numbered = shapes.withColumn("_row", F.monotonically_increasing_id()).join(blocks, group)
    block = F.pmod("_row", "_blocks").alias("block")
    return numbered.groupBy(group, block).agg(F.flatten(F.collect_list("shape")).alias("shapes"))


def distances(block: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shapes of a block, one per row, and their squared distances from every centre."""
    centres = np.stack(centres)
    shapes = block.reshape(-1, centres.shape[1])
    return shapes, np.stack([((shapes - centre) ** 2).sum(axis=1) for centre in centres], axis=1)


@F.pandas_udf(ArrayType(DoubleType()))
def summed(blocks: pd.Series, centres: pd.Series) -> pd.Series:
    """Per centre the point-by-point sum of the shapes nearest to it, followed by their number."""
    def sums(block: np.ndarray, own: np.ndarray) -> np.ndarray:
        shapes, apart = distances(block, own)
        mine = np.eye(len(own))[apart.argmin(axis=1)]
        return np.hstack([mine.T @ shapes, mine.sum(axis=0)[:, None]]).ravel()

    return pd.Series([sums(*pair) for pair in zip(blocks, centres)])


@F.pandas_udf(MOVED)
def moved(blocks: pd.Series, before: pd.Series, centres: pd.Series) -> pd.DataFrame:
    """How many shapes of a block change their nearest centre, and the shape farthest from its own before."""
    rows = []
    for block, old, new in zip(blocks, before, centres):
        shapes, apart = distances(block, old)
        moving = apart.argmin(axis=1) != distances(block, new)[1].argmin(axis=1)
        nearest = apart.min(axis=1)
        rows.append((len(shapes), int(moving.sum()), nearest.max(), shapes[nearest.argmax()]))
    return pd.DataFrame(rows, columns=["shapes", "moving", "d", "farthest"])


def settled_centres(shapes: DataFrame, group: str, store: Callable[[DataFrame], DataFrame], k: int = PATTERNS) -> DataFrame:
    """Per ``group``: ``before``, whose nearest centre is a shape's group, and ``centres``, the means of those groups.

    ``shapes`` has ``group`` and ``shape``, arrays of one length per group.
    The first centres come from up to ``SAMPLE`` different shapes of each
    group. Then all shapes are assigned and averaged until no more than
    ``UNSETTLED`` of a group's shapes are nearer to another centre; groups
    that have settled are not gone through again.
    """
    alike = F.transform("shape", lambda v: F.round(v, 9))
    different = shapes.groupBy(group, alike.alias("alike")).agg(F.min("shape").alias("shape"), F.count("*").alias("copies"))
    any_order = Window.partitionBy(group).orderBy(F.xxhash64("alike"), "alike")
    sample = different.withColumn("_place", F.row_number().over(any_order)).where(F.col("_place") <= SAMPLE)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        centres = first_centres(np.stack(rows["shape"]), rows["copies"].to_numpy(float), k)
        return pd.DataFrame({group: [key[0]], "centres": [centres.tolist()]})

    kind = shapes.schema[group].dataType.simpleString()
    fitted = sample.select(group, "shape", "copies").groupBy(group).applyInPandas(fit, f"`{group}` {kind}, centres array<array<double>>")
    state = store(fitted.withColumn("wanted", F.size("centres")))
    blocks = store(blocks_of(shapes, group))
    settled = []
    width = F.size(F.col("centres")[0]) + 1
    # A centre that lost all its shapes keeps its place, so that the others keep their numbers.
    kept = F.transform(
        "centres",
        lambda c, g: F.when(
            F.col("sums")[(g + 1) * width - 1] > 0,
            F.transform(c, lambda _, x: F.col("sums")[g * width + x] / F.col("sums")[(g + 1) * width - 1]),
        ).otherwise(c),
    )
    filled = F.filter(F.sequence(F.lit(0), F.col("wanted") - 1), lambda g: F.col("sums")[(g + 1) * width - 1] > 0)
    while True:
        sums = (
            blocks.join(state, group).select(group, F.posexplode(summed("shapes", "centres")).alias("x", "v"))
            .groupBy(group, "x").agg(F.sum("v").alias("v"))
            .groupBy(group).agg(F.sort_array(F.collect_list(F.struct("x", "v")))["v"].alias("sums"))
        )
        after = state.join(sums, group).select(
            group, F.col("centres").alias("before"), kept.alias("centres"), "wanted", filled.alias("filled")
        )
        after = store(after)
        checked = (
            blocks.join(after, group).select(group, moved("shapes", "before", "centres").alias("m")).select(group, "m.*")
            .groupBy(group).agg((F.sum("moving") / F.sum("shapes")).alias("moving"), F.max_by("farthest", "d").alias("farthest"))
        )
        due = (F.col("moving") > UNSETTLED) | (F.size("filled") < F.col("wanted"))
        checks = store(after.join(checked, group).withColumn("due", due))
        settled.append(checks.where(~F.col("due")).select(group, "before", "centres"))
        # The shape farthest from its centre starts a group anew where one was left empty.
        emptied = F.array_min(F.array_except(F.sequence(F.lit(0), F.col("wanted") - 1), "filled"))
        restarted = F.transform("centres", lambda c, g: F.when(F.coalesce(g == emptied, F.lit(False)), F.col("farthest")).otherwise(c))
        state = checks.where("due").select(group, restarted.alias("centres"), "wanted")
        if state.isEmpty():
            return reduce(DataFrame.unionAll, settled)


def demand_pattern_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every complete part's group of parts with a like course of stock, and its distance from the group's centre."""
    folder = fresh_folder(spark, "demand_patterns")
    series = SnapshotInputs(spark, base).complete.select(*SERIES_KEY, level_shape(F.col("quantities")).alias("shape"))
    series = store_table(series, f"{folder}/shapes")
    tables = iter(range(1 << 30))
    centres = settled_centres(
        series.where("shape is not null").select("location_code", "shape"), "location_code",
        lambda df: store_table(df, f"{folder}/{next(tables)}"),
    )
    own = nearest_centre(F.col("shape"), F.col("before"))["g"]
    placed = series.join(centres, "location_code", "left").withColumn("own", F.when(F.col("shape").isNotNull(), own))
    squares = F.zip_with("shape", F.get("centres", F.col("own")), lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v))
    return placed.select(*SERIES_KEY, (F.col("own") + 1).alias("pattern"), distance.alias("distance"))
