"""Cleaning landed records: exact re-deliveries, corrections and one row per key.

Every reduction here is a grouped ``max`` over a struct instead of a window
``row_number``: the aggregate combines map-side, so a key holding a third of
all rows is reduced inside each task before the shuffle rather than sorted in
one task after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared; NULL equals NULL and NaN equals NaN."""
    return df.dropDuplicates()


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str], ties_identical: bool = False) -> DataFrame:
    """Per key, the whole row that is greatest in ``order``; NULL keys form one group.

    With one ordering column whose ties are known to be identical rows, each
    column is reduced with ``max_by`` against it: fixed-width buffers keep the
    aggregate hash-based with map-side combining, and unused columns are
    pruned.  Otherwise the row is packed into a struct ordered by ``order``
    then the remaining columns (a sort-based aggregate), so ties between
    different rows still resolve to one repeatable, unmixed row.
    """
    keys, order = list(keys), list(order)
    if ties_identical and len(order) == 1:
        (by,) = order
        aggs = [F.max(by).alias(by) if c == by else F.max_by(c, by).alias(c) for c in df.columns if c not in keys]
        return df.groupBy(*keys).agg(*aggs).select(*df.columns)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("__row")
    reduced = df.groupBy(*keys).agg(F.max(packed).alias("__row"))
    return reduced.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in df.columns])


def latest_version(df: DataFrame, key: str = "transaction_id", version: str = "loaded_at", ties_identical: bool = True) -> DataFrame:
    """Each key's latest delivered row, so corrections replace the original.

    Rows equal in key and version are copies of one record, so the per-column
    hash reduction applies by default.
    """
    return keep_greatest(df, [key], [version], ties_identical)


def dedupe_by_key(
    df: DataFrame, key: str = "customer_id", order: Sequence[str] = ("transaction_id",), ties_identical: bool = True
) -> DataFrame:
    """One whole row per key value (NULL keys one group), never mixed from several rows.

    The surviving row is the one greatest in ``order``, so re-running gives the
    same batch.  ``ties_identical`` states that rows equal in ``order`` are
    copies (true of change rows, whose transaction_id identifies them).
    """
    return keep_greatest(df, [key], list(order), ties_identical)
