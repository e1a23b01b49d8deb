"""Deliveries of stock files: which count, in what order, and how they look.

A location delivers one stock file per business day. A file may be
delivered again with corrections under the same name; the latest delivery
(greatest ``delivered_at``, then greatest ``file_id``) counts and the others
are superseded. A location's snapshots are its counted file names in binary
string order, numbered from 1; empty files count too.

All of this works on ``snapshot_files``, one row per delivered file, which
stays small (files, not lines); the per-location windows here are therefore
bounded by the number of files a location delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_quantity

USUAL_HEADER = "PartNumber|Warehouse|CustomerPrice|QuantityAvailable|DateCreated"


def _latest_first() -> Window:
    return Window.partitionBy("location_code", "file_name").orderBy(
        F.col("delivered_at").desc(), F.col("file_id").desc()
    )


def mark_superseded(files: DataFrame) -> DataFrame:
    """Add ``superseded`` (boolean) and ``counted_file_id``, the delivery that counts."""
    latest_first = _latest_first()
    return files.withColumn("superseded", F.row_number().over(latest_first) > 1).withColumn(
        "counted_file_id", F.first("file_id").over(latest_first)
    )


def number_snapshots(counted: DataFrame, group: Sequence[str] = ("location_code",)) -> DataFrame:
    """Add ``snapshot``: position of ``file_name`` among the names of its group, from 1."""
    by_name = Window.partitionBy(*group).orderBy("file_name")
    return counted.withColumn("snapshot", F.row_number().over(by_name).cast("int"))


def counted_deliveries(files: DataFrame) -> DataFrame:
    """Counted deliveries with their snapshot numbers.

    Columns: file_id, location_code, file_name, header, delivered_at, snapshot.
    One window pass per location, ordered by file name and then latest
    delivery first: the first row of each name is its counted delivery, and
    the dense rank of the name is its snapshot number.
    """
    by_name_latest_first = Window.partitionBy("location_code").orderBy(
        F.col("file_name"), F.col("delivered_at").desc(), F.col("file_id").desc()
    )
    by_name = Window.partitionBy("location_code").orderBy("file_name")
    previous = F.lag("file_name").over(by_name_latest_first)
    marked = files.select("file_id", "location_code", "file_name", "header", "delivered_at").withColumns(
        {
            "_first": previous.isNull() | (previous != F.col("file_name")),
            "snapshot": F.dense_rank().over(by_name).cast("int"),
        }
    )
    return marked.where("_first").drop("_first")


def snapshot_counts(counted: DataFrame, group: Sequence[str] = ("location_code",)) -> DataFrame:
    """Number of snapshots per location (or other ``group``): its columns and ``n_snapshots``."""
    return counted.groupBy(*group).agg(F.count("*").cast("int").alias("n_snapshots"))


def line_counts(rows: DataFrame) -> DataFrame:
    """Lines per delivery, repeated lines included: ``file_id, row_count``."""
    return rows.groupBy("file_id").agg(F.count("*").alias("row_count"))


def snapshot_manifest(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Counted files in snapshot order with delivery and line count."""
    counted = counted_deliveries(files)
    return (
        counted.join(line_counts(rows), "file_id", "left")
        .select(
            "location_code",
            "snapshot",
            "file_name",
            "file_id",
            "delivered_at",
            "header",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        )
    )


def file_validation(files: DataFrame, rows: DataFrame) -> DataFrame:
    """One status per delivered file: superseded, empty, header_mismatch or ok.

    Also counts its lines, lines whose quantity does not parse, and lines
    whose part number occurs on more than one of the file's lines.
    """
    per_part = rows.groupBy("file_id", "part_number").agg(
        F.count("*").alias("lines"),
        F.count_if(parse_quantity("quantity_available").isNull()).alias("bad_quantity"),
    )
    per_file = per_part.groupBy("file_id").agg(
        F.sum("lines").alias("row_count"),
        F.sum("bad_quantity").alias("bad_quantity_rows"),
        F.sum(
            F.when(F.col("part_number").isNotNull() & (F.col("lines") > 1), F.col("lines")).otherwise(0)
        ).alias("repeated_part_rows"),
    )
    marked = mark_superseded(files).join(per_file, "file_id", "left")
    row_count = F.coalesce("row_count", F.lit(0))
    status = (
        F.when(F.col("superseded"), F.lit("superseded"))
        .when(row_count == 0, F.lit("empty"))
        .when(F.col("header") != F.lit(USUAL_HEADER), F.lit("header_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return marked.select(
        "file_id",
        "location_code",
        "file_name",
        status.alias("status"),
        row_count.cast("bigint").alias("row_count"),
        F.coalesce("bad_quantity_rows", F.lit(0)).cast("bigint").alias("bad_quantity_rows"),
        F.coalesce("repeated_part_rows", F.lit(0)).cast("bigint").alias("repeated_part_rows"),
    )


def late_deliveries(files: DataFrame) -> DataFrame:
    """Counted deliveries that arrived after files ordered later than them.

    ``later_snapshots`` counts the location's counted deliveries with a
    smaller ``file_id`` and a greater snapshot number. Such inversions are
    counted as a merge sort does: arrivals are halved again and again, and
    each pair meets once, where one of them lies in the earlier and the other
    in the later half. There a running count in snapshot order gives the
    later half's rows their number, so n files take n log n steps.
    """
    counted = counted_deliveries(files)
    arrival = Window.partitionBy("location_code").orderBy("file_id")
    placed = counted.select(
        "location_code", "file_id", "snapshot", (F.row_number().over(arrival) - 1).alias("place"),
        F.length(F.bin(F.count("*").over(Window.partitionBy("location_code")))).alias("levels"),
    )
    halved = placed.withColumn("level", F.explode(F.sequence(F.lit(0), F.col("levels") - 1))).select(
        "location_code", "file_id", "snapshot", "level",
        F.call_function("shiftright", F.col("place"), F.col("level") + 1).alias("whole"),
        (F.call_function("shiftright", F.col("place"), F.col("level")) % 2 == 1).alias("late_half"),
    )
    latest_first = Window.partitionBy("location_code", "level", "whole").orderBy(F.col("snapshot").desc())
    passed = F.count_if(~F.col("late_half")).over(latest_first)
    later = (
        halved.withColumn("passed", passed).where("late_half")
        .groupBy("location_code", "file_id").agg(F.sum("passed").cast("int").alias("later_snapshots"))
        .where("later_snapshots > 0")
    )
    return counted.join(later, ["location_code", "file_id"]).select(
        "file_id", "location_code", "file_name", "snapshot", "delivered_at", "later_snapshots"
    )
