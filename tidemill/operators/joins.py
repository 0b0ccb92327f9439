"""Fact-to-dimension left joins and the broadcast decision.

The join shapes are plain DataFrame joins; how they run (sort-merge,
skew-split, broadcast, sized shuffle) comes from the session settings of
``tidemill.plans.tuning`` or, for the hint, from the plan itself.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.sizing import estimate_bytes
from tidemill.operators.sketches import heavy_hitters

MIB = 1024 * 1024
# Largest side this library ever broadcasts on request, whatever the session's threshold.
BROADCAST_HARD_LIMIT = 1024 * MIB
# Parts that a partition's worth of a hot key is cut into; many small ones are hashed evenly.
SALTS_PER_PARTITION = 64


def left_join_on(fact: DataFrame, dim: DataFrame, key: str = "customer_id", dim_key: str | None = None) -> DataFrame:
    """Left outer equi-join keeping both key columns; the dimension's is renamed ``dim_<key>``.

    Output: the fact's columns, then the dimension key, then its attributes.
    A NULL fact key never matches.
    """
    dim_key = dim_key or f"dim_{key}"
    attrs = [c for c in dim.columns if c != key]
    right = dim.select(F.col(key).alias(dim_key), *attrs)
    return fact.join(right, fact[key] == right[dim_key], "left").select(*fact.columns, dim_key, *attrs)


def left_join_using(fact: DataFrame, dim: DataFrame, key: str = "customer_id", attributes: Sequence[str] | None = None) -> DataFrame:
    """Left outer join by key name: one key column, placed first, then fact columns, then attributes."""
    attrs = list(attributes) if attributes is not None else [c for c in dim.columns if c != key]
    joined = fact.join(dim.select(key, *attrs), key, "left")
    return joined.select(key, *[c for c in fact.columns if c != key], *attrs)


def join_on_condition(
    left: DataFrame,
    right: DataFrame,
    condition: str,
    how: str = "inner",
    left_alias: str = "target",
    right_alias: str = "source",
) -> DataFrame:
    """Join two relations on a SQL condition over their aliases, e.g. ``"target.k = source.k AND target.k IN (1, 2)"``.

    Equalities in the condition become the join keys Spark hashes or sorts on;
    the rest is evaluated per matched pair.  Columns stay qualified by alias.
    """
    return left.alias(left_alias).join(right.alias(right_alias), F.expr(condition), how)


def fits_broadcast(df: DataFrame, limit_bytes: int) -> bool:
    """Whether ``df``'s estimated size (rows times row width) is within ``limit_bytes``."""
    return estimate_bytes(df) <= limit_bytes


def salted_left_join_using(
    fact: DataFrame, dim: DataFrame, key: str, salts: Mapping[object, int], attributes: Sequence[str] | None = None
) -> DataFrame:
    """``left_join_using`` with the fact rows of each key in ``salts`` spread over that many shuffle keys.

    Fact rows get a salt from their position in the scan (stable when a task is
    retried, and different for exact copies); the dimension row of such a key
    is repeated once per salt, and the join is on (key, salt).  Other keys have
    the salt 0 alone.  It needs no adaptive execution, so it also serves
    streams and very large dimensions.
    """
    attrs = list(attributes) if attributes is not None else [c for c in dim.columns if c != key]
    salt = "__salt"
    many = F.lit(1)
    if salts:
        many = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in salts.items() for x in pair]), F.col(key)), many)
    salted = fact.withColumn(salt, F.pmod(F.monotonically_increasing_id(), many).cast("int"))
    right = dim.select(key, *attrs, F.explode(F.sequence(F.lit(0), many - 1)).alias(salt))
    joined = salted.join(right, [key, salt], "left")
    return joined.select(key, *[c for c in fact.columns if c != key], *attrs)


def salts_by_size(fact: DataFrame, key: str, min_share: float = 0.01, partitions: int | None = None) -> dict[object, int]:
    """Salts for the keys holding at least ``min_share`` of the rows: so many for each shuffle partition that they fill.

    At most 1 / min_share keys, from a sketch.  ``partitions`` defaults to the session's.
    """
    partitions = partitions or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = fact.count()
    return {r[key]: math.ceil(SALTS_PER_PARTITION * partitions * r.est_rows / n) for r in heavy_hitters(fact, key, min_share).collect()}


def broadcast_left_join_using(
    fact: DataFrame,
    dim: DataFrame,
    key: str = "customer_id",
    attributes: Sequence[str] | None = None,
    limit_bytes: int = BROADCAST_HARD_LIMIT,
    salts: Mapping[object, int] | None = None,
) -> DataFrame:
    """``left_join_using`` with the dimension sent whole to every task, whatever the session threshold.

    The dimension's size is checked first; above ``limit_bytes`` the join is a
    shuffled join with ``salts`` for hot keys (by their size for a batch fact,
    none for a stream unless given) instead of exhausting memory.
    """
    attrs = list(attributes) if attributes is not None else [c for c in dim.columns if c != key]
    right = dim.select(key, *attrs)
    if fits_broadcast(right, limit_bytes):
        joined = fact.join(F.broadcast(right), key, "left")
        return joined.select(key, *[c for c in fact.columns if c != key], *attrs)
    if salts is None:
        salts = {} if fact.isStreaming else salts_by_size(fact, key)
    return salted_left_join_using(fact, dim, key, salts, attrs)
