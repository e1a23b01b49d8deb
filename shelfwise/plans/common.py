"""Shared pieces of the jobs: their inputs and where they store results.

Jobs that write a table store it below the shared folder the session names
in ``spark.checkpoint.dir``; on a cluster that is a folder every executor
can reach. A written table also cuts the lineage, so a lost executor never
forces a recomputation from the raw files. Only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.observations import observations_from
from shelfwise.operators.series import complete_series
from shelfwise.sources import tables
from shelfwise.sources.deliveries import counted_deliveries, snapshot_counts


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh one."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/shelfwise/{job}/{uuid.uuid4().hex}"


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must not exist) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class SnapshotInputs:
    """The stock-snapshot tables under ``base`` and the shared first steps on them."""

    spark: SparkSession
    base: str

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.base, name)

    @cached_property
    def files(self) -> DataFrame:
        return self.table(tables.SNAPSHOT_FILES)

    @cached_property
    def rows(self) -> DataFrame:
        return self.table(tables.SNAPSHOT_ROWS)

    @cached_property
    def counted(self) -> DataFrame:
        return counted_deliveries(self.files)

    @cached_property
    def counts(self) -> DataFrame:
        return snapshot_counts(self.counted)

    @cached_property
    def observations(self) -> DataFrame:
        return observations_from(self.counted, self.rows)

    @cached_property
    def complete(self) -> DataFrame:
        return complete_series(self.observations, self.counts)
