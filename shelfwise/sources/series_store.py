"""Stored series laid out so that looking up a few parts reads a few row groups.

The table is sorted by part number across all files, so each row group covers
a narrow range of parts and its Parquet statistics rule it out for all others.
A Bloom filter on the part number does the same for parts that fall into a
row group's range without being there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_GROUP_BYTES = 16 << 20
FILTERED_PARTS = 10_000


def write_series(series: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Store packed series at ``path``, which must not exist, sorted by part number and location."""
    ordered = series.repartitionByRange("part_number", "location_code").sortWithinPartitions("part_number", "location_code")
    (
        ordered.write.mode("errorifexists")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.bloom.filter.enabled#part_number", "true")
        .parquet(path)
    )


def read_parts(spark: SparkSession, path: str, parts: Sequence[str]) -> DataFrame:
    """Stored series of the given part numbers, by exact text; only row groups that may hold one are read."""
    return spark.read.parquet(path).where(F.col("part_number").isin(list(parts)))


def read_requested(spark: SparkSession, path: str, requests: DataFrame, most: int = FILTERED_PARTS) -> DataFrame:
    """Stored series of the parts in ``requests``.

    Up to ``most`` different part numbers go to the scan as a filter. Beyond
    that nearly every row group holds one, and a semi join finds the series.
    """
    wanted = requests.where("part_number is not null").select("part_number").distinct()
    parts = [row.part_number for row in wanted.limit(most + 1).collect()]
    if len(parts) <= most:
        return read_parts(spark, path, parts)
    return spark.read.parquet(path).join(wanted, "part_number", "left_semi")
