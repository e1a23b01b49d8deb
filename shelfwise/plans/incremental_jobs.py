"""Jobs that build or update results step by step, keeping every step.

``build_series_by_appends`` grows each location's series one snapshot at a
time: step 1 starts one-element series from snapshot 1, and step ``k``
appends snapshot ``k`` to the series of parts present in both (an inner
join), dropping the rest for good. Each step is written as a table below
the work folder before the next begins, so a stopped build resumes from the
last finished step and the lineage never grows past one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.series import SERIES_KEY
from shelfwise.plans.common import SnapshotInputs, fresh_folder

SERIES_ARRAYS = {
    "snapshots": "snapshot",
    "prices": "price",
    "quantities": "quantity",
    "observed_ats": "observed_at",
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def build_series_by_appends(
    spark: SparkSession, obs: DataFrame, counts: DataFrame, work: str
) -> DataFrame:
    """Series built by one inner-join append per snapshot, steps kept below ``work``.

    ``obs`` are observations and ``counts`` gives each location's number of
    snapshots. A location takes part in steps ``1 .. n_snapshots``; after
    its last step its series stay as they are. The observations are stored
    below ``work`` first, one folder per snapshot, so each step reads its own
    snapshot only. What a stopped build has finished there is not run again,
    and what it left half-written is replaced.
    """
    last = counts.agg(F.max("n_snapshots")).first()[0] or 0
    stored = f"{work.rstrip('/')}/observations"
    if last and not _exists(spark, f"{stored}/_SUCCESS"):
        obs.write.mode("overwrite").partitionBy("snapshot").parquet(stored)

    def step_path(k: int) -> str:
        return f"{work.rstrip('/')}/step={k:05d}"

    schema, done = obs.schema, 0
    while done < last and _exists(spark, f"{step_path(done + 1)}/_SUCCESS"):
        done += 1
    for k in range(done + 1, last + 1):
        point = spark.read.schema(schema).parquet(stored).where(F.col("snapshot") == k).select(
            *SERIES_KEY, *[F.array(F.col(src)).alias(f"_new_{dst}") for dst, src in SERIES_ARRAYS.items()]
        )
        if k == 1:
            step = point.select(*SERIES_KEY, *[F.col(f"_new_{a}").alias(a) for a in SERIES_ARRAYS])
        else:
            previous = spark.read.parquet(step_path(k - 1))
            active = counts.where(F.col("n_snapshots") >= k).select("location_code")
            growing = previous.join(active, "location_code", "left_semi").join(point, SERIES_KEY)
            grown = growing.select(
                *SERIES_KEY, *[F.concat(a, f"_new_{a}").alias(a) for a in SERIES_ARRAYS]
            )
            finished = previous.join(active, "location_code", "left_anti")
            step = grown.unionByName(finished)
        step.write.mode("overwrite").parquet(step_path(k))
    result = spark.read.parquet(step_path(last)) if last else None
    if result is None:
        return obs.limit(0).select(*SERIES_KEY)
    return result.select(
        *SERIES_KEY, F.size("snapshots").cast("int").alias("n"), *SERIES_ARRAYS.keys()
    )


def series_build_by_appends(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Each location's complete series built one snapshot at a time, every step stored.

    Give the ``work`` folder of a stopped build to resume it.
    """
    inputs = SnapshotInputs(spark, base)
    return build_series_by_appends(
        spark, inputs.observations, inputs.counts, work or fresh_folder(spark, "series_by_appends")
    )
