"""Series: the levels of one key in order, packed as parallel arrays.

A packed series row holds ``n`` and one array per field (snapshots, prices,
quantities, ...), all in the series' order. Packing is one aggregate on the
series key; its arrays are bounded by the number of snapshots of the period,
because observations are unique per key and snapshot. Everything downstream
(movement, volatility, trends, curves) is a projection of these arrays, so a
chain of analyses costs a single shuffle on the key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES_KEY = ["location_code", "part_number"]

# Output array name -> observation column, for the stored series form.
SNAPSHOT_FIELDS = {
    "snapshots": "snapshot",
    "prices": "price",
    "quantities": "quantity",
    "observed_ats": "observed_at",
}


def pack_series(
    obs: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fields: Mapping[str, str],
) -> DataFrame:
    """One row per key: ``n`` and an array per field, ordered by ``order_by``.

    NULL values stay in place. ``order_by`` must be unique within a key.
    """
    point = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
        *[F.col(src).alias(dst) for dst, src in fields.items()],
    )
    packed = obs.groupBy(*keys).agg(F.sort_array(F.collect_list(point)).alias("_points"))
    return packed.select(
        *keys,
        F.size("_points").cast("int").alias("n"),
        *[F.col(f"_points.{dst}").alias(dst) for dst in fields],
    )


def complete_series(
    obs: DataFrame,
    counts: DataFrame,
    fields: Mapping[str, str] = SNAPSHOT_FIELDS,
    group: Sequence[str] = ("location_code",),
) -> DataFrame:
    """Packed series of the parts present in every snapshot of their location (or other ``group``).

    ``counts`` gives the group's columns and ``n_snapshots`` and must count
    empty files, so a location with an empty snapshot has no complete series.
    """
    packed = pack_series(obs, [*group, "part_number"], ["snapshot"], fields)
    return (
        packed.join(counts, list(group))
        .where(F.col("n") == F.col("n_snapshots"))
        .drop("n_snapshots")
    )


def available_series(obs: DataFrame, fields: Mapping[str, str] = SNAPSHOT_FIELDS) -> DataFrame:
    """Packed series of every key over the snapshots it appears in."""
    return pack_series(obs, SERIES_KEY, ["snapshot"], fields)


def unpack_series(
    series: DataFrame,
    keys: Sequence[str],
    arrays: Mapping[str, str],
    position: str = "x",
) -> DataFrame:
    """One row per key and position; inverse of :func:`pack_series`.

    Arrays of unequal length are padded with NULLs to the longest; a row
    whose arrays are all empty gives no rows. ``arrays`` maps output column
    to array column.
    """
    zipped = F.arrays_zip(*[F.col(src).alias(dst) for dst, src in arrays.items()])
    exploded = series.select(*keys, F.posexplode(zipped).alias(position, "_p"))
    return exploded.select(
        *keys,
        F.col(position).cast("int").alias(position),
        *[F.col(f"_p.{dst}").alias(dst) for dst in arrays],
    )


def dated_points() -> Column:
    """A packed series' points ``{at, s, q}`` ordered by recorded time, then snapshot; undated ones are left out."""
    points = F.arrays_zip(
        F.col("observed_ats").alias("at"), F.col("snapshots").alias("s"), F.col("quantities").alias("q")
    )
    return F.sort_array(F.filter(points, lambda p: p["at"].isNotNull()))


def null_filled(values: Column, n: Column, element_type: str = "double") -> Column:
    """``values``, or ``n`` NULLs when the array itself is NULL (keeps rows in a zip)."""
    return F.coalesce(values, F.array_repeat(F.lit(None).cast(element_type), n))


def level_steps(levels: Column) -> Column:
    """Differences ``q[i+1] - q[i]`` of adjacent levels; NULL where either is NULL."""
    m = F.greatest(F.size(levels) - 1, F.lit(0))
    return F.zip_with(F.slice(levels, 1, m), F.slice(levels, 2, m), lambda a, b: b - a)


def with_deltas(series: DataFrame, levels: str = "quantities", out: str = "deltas") -> DataFrame:
    """Add the per-point step change: NULL at the first point and next to a NULL level."""
    q = F.col(levels)
    deltas = F.transform(q, lambda v, i: F.when(i > 0, v - q[F.greatest(i - 1, F.lit(0))]))
    return series.withColumn(out, deltas)


def slice_positions(series: DataFrame, start: int, end: int, arrays: Sequence[str]) -> DataFrame:
    """Keep positions ``start .. end`` (0-based, inclusive) that exist; renumber from 0."""
    if start < 0 or end < start:
        raise ValueError("need 0 <= start <= end")
    return series.withColumns(
        {a: F.slice(a, start + 1, end - start + 1) for a in arrays}
    ).withColumn("n", F.size(arrays[0]).cast("int"))


def append_series(
    stored: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    arrays: Sequence[str],
) -> DataFrame:
    """Extend stored series with current ones; keys missing on either side drop out.

    Each output array is the stored array followed by the current one; an
    inner join per step, as a per-file load loop would do.
    """
    s = stored.select(*keys, *[F.col(a).alias(f"_s_{a}") for a in arrays])
    c = current.select(*keys, *[F.col(a).alias(f"_c_{a}") for a in arrays])
    return s.join(c, list(keys)).select(
        *keys, *[F.concat(f"_s_{a}", f"_c_{a}").alias(a) for a in arrays]
    )


def lookup_series(series: DataFrame, requests: DataFrame) -> DataFrame:
    """Pair each request with the series of its part number, exact text match.

    ``requests`` has ``request_id, location_code, part_number``; a NULL
    location matches every location. The join is an equi-join on part number
    with the location as a residual condition, so the small request side can
    be broadcast.
    """
    r = requests.select(
        "request_id",
        F.col("location_code").alias("_req_location"),
        F.col("part_number").alias("_req_part"),
    )
    cond = (F.col("part_number") == F.col("_req_part")) & (
        F.col("_req_location").isNull() | (F.col("location_code") == F.col("_req_location"))
    )
    return series.join(r, cond).drop("_req_location", "_req_part")


def as_observations(
    df: DataFrame,
    key: str | Sequence[str],
    snapshot: str,
    quantity: str,
    price: str | None = None,
    observed_at: str | None = None,
) -> DataFrame:
    """Give columns of any table the roles of an observation.

    ``key`` (one or more columns) names the series, ``snapshot`` orders it and
    ``quantity`` is the level; NaN levels become NULL. Optional ``price`` and
    ``observed_at`` are carried along.
    """
    keys = [key] if isinstance(key, str) else list(key)
    q = F.col(quantity)
    level = F.when(~F.isnan(q.cast("double")), q) if dict(df.dtypes)[quantity] in ("double", "float") else q
    cols = [*[F.col(k) for k in keys], F.col(snapshot).alias("snapshot"), level.alias("quantity")]
    if price:
        cols.append(F.col(price).cast("double").alias("price"))
    if observed_at:
        cols.append(F.col(observed_at).alias("observed_at"))
    return df.select(*cols)


def lookup(series: DataFrame, parts: Sequence[str], column: str = "part_number") -> DataFrame:
    """Series of the given part numbers, by exact text; unknown parts give no rows."""
    return series.where(F.col(column).isin(list(parts)))
