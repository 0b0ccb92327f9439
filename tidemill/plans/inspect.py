"""Inspecting how a DataFrame runs: plan text and per-task row distribution."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The physical plan Spark prints for ``df`` (the final adaptive plan once it has run)."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def _count_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    n = 0
    for pdf in batches:
        n += len(pdf)
    yield pd.DataFrame({"n_rows": [n]})


def task_row_counts(df: DataFrame) -> DataFrame:
    """Rows each task of the final stage of ``df`` produced, one row per task.

    The count runs inside the same stage as the last operator of ``df`` (no
    exchange is added), with every column passed along so that column pruning
    cannot shrink the shuffle being measured.  A skew split shows as the hot
    key's rows spread over several tasks.
    """
    return df.mapInPandas(_count_rows, "n_rows long")


def task_distribution(df: DataFrame) -> dict[str, int]:
    """Task count, total rows and the largest task's rows of ``df``'s final stage."""
    counts = [r.n_rows for r in task_row_counts(df).collect()]
    return {"n_tasks": len(counts), "n_rows": int(sum(counts)), "max_rows": int(max(counts, default=0))}


@dataclass(frozen=True)
class MeasuredRun:
    """Figures of one full computation: its rows, the partitions of its last stage, bytes written to shuffle and spilled by sorts."""

    n_rows: int
    n_partitions: int
    shuffle_bytes: int
    spill_bytes: int


def measured_run(df: DataFrame) -> MeasuredRun:
    """Compute every row and column of ``df``, keep nothing, and read the figures that Spark's operators counted.

    They are the metrics of the plan as it ran, adaptive changes included.  A
    DataFrame keeps the plan it ran with, so pass a new one for every run.
    """
    execution = df._jdf.queryExecution()
    rows = execution.toRdd()
    n_rows, n_partitions = rows.count(), rows.getNumPartitions()
    totals = {"shuffleBytesWritten": 0, "spillSize": 0}
    seen, todo = set(), [execution.executedPlan()]
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        elif not kind.startswith("Reused") and node.id() not in seen:
            seen.add(node.id())
            for name in totals:
                metric = node.metrics().get(name)
                if metric.isDefined():
                    totals[name] += max(0, metric.get().value())
            children = node.children()
            todo += [children.apply(i) for i in range(children.size())]
    return MeasuredRun(int(n_rows), int(n_partitions), *totals.values())


def rows_per_key_max(df: DataFrame, key: str) -> int:
    """Rows of the most frequent key value: the floor on a task's rows without a skew split."""
    row = df.groupBy(key).count().agg(F.max("count")).first()
    return int(row[0] or 0)


def partition_row_counts(df: DataFrame) -> dict[str, int]:
    """Task count and largest task's rows of ``df``'s final stage, measured JVM-side.

    Rows are grouped by the id of the partition that produced them, with a
    checksum over every column so the measured stage moves full rows.  The
    extra aggregate can keep adaptive execution from splitting skewed join
    partitions, so use ``task_distribution`` when measuring a skew split.
    """
    checksum = F.sum(F.xxhash64(*df.columns) % 1024).alias("checksum")
    per_task = df.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("n_rows"), checksum)
    row = per_task.agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.max("n_rows"), F.lit(0)).alias("max_rows"),
    ).first()
    return {"n_tasks": int(row.n_tasks), "n_rows": int(row.n_rows), "max_rows": int(row.max_rows)}
