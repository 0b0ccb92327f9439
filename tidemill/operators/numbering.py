"""Gapless numbers for the rows of a table in a given order, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.session import materialize

#: ``monotonically_increasing_id`` holds the partition above these bits and the row's place in it below.
PLACE_BITS = 33


def numbered(df: DataFrame, order: Sequence[Column], name: str, first: int = 1) -> DataFrame:
    """``df`` with a column ``name`` that counts its rows from ``first`` in the given order.

    The rows are sorted over range partitions and stored; only the number of
    rows per partition is collected.  Rows that ``order`` doesn't tell apart
    are numbered in any order.
    """
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)).withColumn(name, F.monotonically_increasing_id())
    partition = F.shiftright(name, PLACE_BITS)
    sizes = {r.p: r.n for r in placed.groupBy(partition.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    before, starts = first, []
    for p in range(max(sizes, default=-1) + 1):
        starts.append(before)
        before += sizes.get(p, 0)
    start = F.get(F.lit(starts or [first]).cast("array<bigint>"), partition.cast("int"))
    return placed.withColumn(name, start + F.col(name).bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))
