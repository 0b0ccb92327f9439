"""Reports over recorded stage metrics of batch runs: spill, partition sizing and tuning gains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.sizing import TARGET_TASK_MB, wave_count

UNTUNED = {"skew_split": False, "broadcast_mb": -1, "shuffle_partitions": 200}


def spill_report(stages: DataFrame) -> DataFrame:
    """Per job: stages, spilling stages, total spill and the largest shuffle write."""
    distinct = stages.dropDuplicates()
    return distinct.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("n_stages"),
        F.count(F.when(F.col("spill_mb") > 0, True)).alias("n_spilling"),
        F.coalesce(F.sum(F.when(F.col("spill_mb") > 0, F.col("spill_mb"))), F.lit(0.0)).alias("spill_mb_total"),
        F.max("shuffle_write_mb").alias("max_shuffle_write_mb"),
    )


def partition_plan(stages: DataFrame, target_mb: float = TARGET_TASK_MB) -> DataFrame:
    """Per shuffle stage, the partition count filling whole waves of cores at ``target_mb`` per task."""
    waves = wave_count(F.col("shuffle_write_mb"), F.col("worker_cores"), target_mb)
    return (
        stages.dropDuplicates()
        .where(F.col("shuffle_write_mb").isNotNull() & (F.col("worker_cores") > 0))
        .select(
            "run_id",
            "stage_id",
            "job_name",
            "shuffle_write_mb",
            "worker_cores",
            waves.alias("waves"),
            (waves * F.col("worker_cores")).cast("bigint").alias("n_partitions"),
        )
    )


def tuning_speedups(stages: DataFrame) -> DataFrame:
    """Per job and setting: runs, mean run time and speed-up over the job's untuned runs.

    A run's time is the sum of its stage times.  NULL shuffle partitions is a
    setting of its own, so settings are compared null-safely.
    """
    setting = ["skew_split", "broadcast_mb", "shuffle_partitions"]
    runs = (
        stages.dropDuplicates()
        .groupBy("job_name", "run_id", *setting)
        .agg(F.sum("duration_s").alias("run_s"))
    )
    per_setting = runs.groupBy("job_name", *setting).agg(
        F.countDistinct("run_id").alias("n_runs"), F.avg("run_s").alias("mean_run_s")
    )
    untuned = F.lit(True)
    for c, v in UNTUNED.items():
        untuned = untuned & F.col(c).eqNullSafe(F.lit(v))
    base = per_setting.where(untuned).select("job_name", F.col("mean_run_s").alias("__base_s"))
    return per_setting.join(base, "job_name", "left").select(
        "job_name",
        *setting,
        "n_runs",
        "mean_run_s",
        F.try_divide("__base_s", "mean_run_s").alias("speedup"),
    )
