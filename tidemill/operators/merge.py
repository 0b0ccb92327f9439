"""Upserts: apply a change batch to a target with standard MERGE semantics.

* Every target row whose key equals a batch key takes all columns of that
  batch row; keys need not be unique in the target, so one batch row may
  update many target rows, and none is removed.
* Batch rows whose key matches no target row are inserted; a NULL key never
  matches, so such rows are inserted and NULL-key target rows stay.
* Two batch rows for one matched key are a conflict and the merge fails.
* A key is one column or several; a composite key matches if all its columns
  are equal, so a NULL in any of them matches nothing.

The batch is small next to the target.  When its size is within a checked
limit it is broadcast, so the target streams through a hash join without
being shuffled and a hot key costs nothing extra; above the limit the join is
shuffled and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.cleaning import keep_greatest
from tidemill.operators.joins import fits_broadcast
from tidemill.operators.keysets import KeySet

MIB = 1024 * 1024
DEFAULT_BROADCAST_LIMIT = 200 * MIB
_MATCHED = "__matched"


Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    """The columns of a key given by one name or several."""
    return [key] if isinstance(key, str) else list(key)


def has_key(key: Key) -> Column:
    """True for rows that can match: no column of the key is NULL."""
    return reduce(and_, (F.col(c).isNotNull() for c in key_columns(key)))


class MergeConflictError(ValueError):
    """Several batch rows would update the same target rows."""


def _aligned(source: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The batch's columns in the target's order, matched by name; a missing column is an error."""
    return source.select(*columns)


class Broadcast:
    """The decision to broadcast a merge's batch, taken once from its checked size."""

    def __init__(self, source: DataFrame, limit_bytes: int | None) -> None:
        self.enabled = bool(limit_bytes) and limit_bytes > 0 and fits_broadcast(source, limit_bytes)

    def __call__(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.enabled else df


def _decide(source: DataFrame, limit_bytes: int | None | Broadcast) -> Broadcast:
    return limit_bytes if isinstance(limit_bytes, Broadcast) else Broadcast(source, limit_bytes)


def merge_conflicts(target: DataFrame, raw_source: DataFrame, key: Key = "customer_id") -> DataFrame:
    """Keys for which two or more distinct batch rows would update existing target rows.

    One row per such non-null key: ``n_source_rows`` distinct batch rows and
    ``n_target_rows`` target rows.  Exact repeats count once, and keys that
    match no target row are not conflicts (each such row is simply inserted).
    """
    keys = key_columns(key)
    multi = (
        raw_source.dropDuplicates()
        .where(has_key(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_source_rows"))
        .where(F.col("n_source_rows") >= 2)
    )
    wanted = multi.select(*keys)
    target_counts = (
        target.select(*keys)
        .join(_decide(wanted, DEFAULT_BROADCAST_LIMIT)(wanted), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_target_rows"))
    )
    return multi.join(target_counts, keys, "inner").select(*keys, "n_source_rows", "n_target_rows")


def check_no_conflicts(target: DataFrame, raw_source: DataFrame, key: Key = "customer_id") -> None:
    """Raise ``MergeConflictError`` when ``merge_conflicts`` is not empty."""
    found = merge_conflicts(target, raw_source, key).limit(5).collect()
    if found:
        keys = ", ".join("/".join(str(r[c]) for c in key_columns(key)) for r in found)
        raise MergeConflictError(f"several batch rows match the same target rows for {key} in ({keys}, ...)")


def matched_keys(target: DataFrame, source: DataFrame, key: Key = "customer_id", limit_bytes: int | None | Broadcast = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Distinct batch keys present in the target: a semi join on the batch keys, then a distinct."""
    keys = key_columns(key)
    wanted = source.select(*keys).where(has_key(keys)).distinct()
    return target.select(*keys).join(_decide(source, limit_bytes)(wanted), keys, "left_semi").distinct()


def update_matched(target: DataFrame, source: DataFrame, key: Key = "customer_id", limit_bytes: int | None | Broadcast = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """The update half: for every target row whose key matches, the batch row's values.

    Only the target's key column is read; each match yields the whole batch
    row, NULLs included.
    """
    keys, src = key_columns(key), _aligned(source, target.columns)
    return target.select(*keys).join(_decide(source, limit_bytes)(src), keys, "inner").select(*target.columns)


def insert_unmatched(target: DataFrame, source: DataFrame, key: Key = "customer_id", limit_bytes: int | None | Broadcast = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """The insert half: batch rows whose key is NULL or matches no target row."""
    src = _aligned(source, target.columns)
    return src.join(matched_keys(target, src, key, limit_bytes), key_columns(key), "left_anti").select(*target.columns)


def apply_updates(target: DataFrame, source: DataFrame, key: Key = "customer_id", limit_bytes: int | None | Broadcast = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Every target row, with matched rows replaced by their batch row; row order per task is kept."""
    keys, src = key_columns(key), _aligned(source, target.columns)
    others = [c for c in target.columns if c not in keys]
    right = src.select(*keys, *[F.col(c).alias(f"__src_{c}") for c in others], F.lit(True).alias(_MATCHED))
    joined = target.join(_decide(source, limit_bytes)(right), keys, "left")
    return joined.select(
        *[
            F.col(c) if c in keys else F.when(F.col(_MATCHED), F.col(f"__src_{c}")).otherwise(F.col(c)).alias(c)
            for c in target.columns
        ]
    )


def upsert(target: DataFrame, source: DataFrame, key: Key = "customer_id", limit_bytes: int | None | Broadcast = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """The target after merging a batch with one row per key: updated rows plus inserted rows.

    The batch should be materialized (checkpointed or written) by the caller,
    so that its update and insert halves see the same rows.
    """
    decision = _decide(source, limit_bytes)
    return apply_updates(target, source, key, decision).unionByName(insert_unmatched(target, source, key, decision))


def net_changes(batches: DataFrame, key: Key, order: str) -> DataFrame:
    """What batches do together when they are merged in the order of a column, as one batch with that column.

    A key's last row counts, since it replaces what the others did; rows that
    can't match are all inserted.  Each batch has one row per key at most.
    """
    last = keep_greatest(batches.where(has_key(key_columns(key))), key_columns(key), [order], ties_identical=True)
    return last.unionByName(batches.where(~has_key(key_columns(key))))


def pruned_upsert(target: DataFrame, source: DataFrame, keys: KeySet, limit_bytes: int | None | Broadcast = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``upsert`` that looks for unmatched batch rows only where the target's key is among the batch keys.

    The target is read in full once, through the join that updates it.  The
    second read takes the key columns only, restricted by a typed ``IN`` list
    pushed into the scan (or a semi join for large key sets).
    """
    decision = _decide(source, limit_bytes)
    candidates = keys.keep(target.select(*keys.columns))
    inserted = _aligned(source, target.columns).join(candidates.distinct(), keys.columns, "left_anti").select(*target.columns)
    return apply_updates(target, source, keys.columns, decision).unionByName(inserted)
