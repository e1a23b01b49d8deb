"""Loading the Parquet tables a job reads.

Every table lives at ``<base>/<name>.parquet``. Reads are lazy, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_FILES = "snapshot_files"
SNAPSHOT_ROWS = "snapshot_rows"
LOCATIONS = "locations"
SERIES_ARCHIVE = "series_archive"
ANALYSIS_REQUESTS = "analysis_requests"
LINEITEM = "lineitem"
EVENTS = "events"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``base``."""
    return spark.read.parquet(table_path(base, name))
