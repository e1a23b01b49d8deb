"""Typed observations: one level per location, part and snapshot.

The observation table is the working form every analysis starts from::

    location_code, file_name, snapshot, part_number, quantity, price, observed_at

It is unique on ``(location_code, part_number, snapshot)``. Lines of
superseded deliveries are dropped, text fields are parsed, and a part listed
several times in one file collapses to the line with the greatest
``(observed_at, quantity, price)``, NULLs lowest.

The collapse is an aggregate on ``(file_id, part_number)`` with a partial
aggregation before its shuffle, so a part number repeated thousands of times
in every file (the unmapped-stock placeholder) is reduced on the map side,
and what reaches a reduce task is at most one group per file, never a whole
location's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_price, parse_quantity, parse_stamp
from shelfwise.sources.deliveries import counted_deliveries

OBSERVATION_COLUMNS = [
    "location_code",
    "file_name",
    "snapshot",
    "part_number",
    "quantity",
    "price",
    "observed_at",
]


def parse_lines(rows: DataFrame) -> DataFrame:
    """Add typed ``quantity``, ``price`` and ``observed_at`` to stock-file lines."""
    return rows.withColumns(
        {
            "quantity": parse_quantity("quantity_available"),
            "price": parse_price("customer_price"),
            "observed_at": parse_stamp("date_created"),
        }
    )


def collapse_repeats(lines: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the line with the greatest (observed_at, quantity, price)."""
    best = F.max(F.struct("observed_at", "quantity", "price")).alias("best")
    return lines.groupBy(*keys).agg(best).select(
        *keys, "best.quantity", "best.price", "best.observed_at"
    )


def observations_from(counted: DataFrame, rows: DataFrame) -> DataFrame:
    """Observations of the lines of ``counted`` deliveries (which carry ``snapshot``).

    Lines of other deliveries are dropped by a semi join on the small
    delivery table before anything is parsed; repeated lines collapse per
    ``(file_id, part_number)``.
    """
    keys = counted.select("file_id", "location_code", "file_name", "snapshot")
    lines = rows.where(F.col("part_number").isNotNull()).join(keys.select("file_id"), "file_id", "left_semi")
    collapsed = collapse_repeats(parse_lines(lines), ["file_id", "part_number"])
    return collapsed.join(keys, "file_id").select(*OBSERVATION_COLUMNS)


def snapshot_observations(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Observations of every counted delivery, snapshots numbered by file name."""
    return observations_from(counted_deliveries(files), rows)


def dated_observations(table: DataFrame, key: str, time: str, level: str, price: str | None = None) -> DataFrame:
    """Observations of any table: ``key``, ``snapshot`` (calendar date), ``quantity``, ``price``, ``observed_at``.

    The caller names the columns. Rows without a key or time are left out;
    of several on one date the one with the greatest (time, level, price)
    stays, NULLs lowest. NaN counts as NULL.
    """
    known = {c.lower() for c in table.columns}
    missing = [c for c in (key, time, level, price) if c and c.lower() not in known]
    if missing:
        raise ValueError(f"the table has no column {', '.join(missing)}; it has {', '.join(table.columns)}")

    def number(column: str | None) -> Column:
        value = F.col(column).cast("double") if column else F.lit(None).cast("double")
        return F.when(~F.isnan(value), value)

    rows = table.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("key"), F.to_date(time).alias("snapshot"), F.col(time).cast("timestamp_ntz").alias("observed_at"),
        number(level).alias("quantity"), number(price).alias("price"),
    )
    return collapse_repeats(rows, ["key", "snapshot"])
