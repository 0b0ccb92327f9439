"""Sizing shuffles from data volume and cluster cores."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TARGET_TASK_MB = 128

# Bytes a value of each fixed-width type occupies in a shuffled row.
_FIXED_WIDTH = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.FloatType: 4,
    T.DateType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
}


def wave_partitions(shuffle_mb: float, cores: int, target_mb: float = TARGET_TASK_MB) -> int:
    """Partition count that fills whole waves of cores at about ``target_mb`` per task.

    N = ceil(B / target / T) * T, at least one wave: 167000 MB on 128 cores
    gives 11 waves, 1408 partitions.
    """
    if cores <= 0:
        raise ValueError("cores must be positive")
    waves = max(1, math.ceil(shuffle_mb / target_mb / cores))
    return waves * cores


def wave_count(shuffle_mb: Column, cores: Column, target_mb: float = TARGET_TASK_MB) -> Column:
    """Column form of the wave count: ceil(mb / (target * cores)), at least 1."""
    return F.greatest(F.ceil(shuffle_mb / (F.lit(target_mb) * cores)), F.lit(1)).cast("bigint")


def row_width(schema: T.StructType, string_bytes: int = 24) -> int:
    """Estimated bytes per row of a schema in Spark's unsafe row format."""
    width = 8  # null bitmap word
    for field in schema.fields:
        width += 8 if type(field.dataType) in _FIXED_WIDTH else 8 + string_bytes
    return width


def estimate_bytes(df: DataFrame) -> int:
    """Estimated in-memory size of a DataFrame: row count times row width.

    The count is one distributed job; for Parquet scans it reads only footers
    and row-group metadata.
    """
    return df.count() * row_width(df.schema)
