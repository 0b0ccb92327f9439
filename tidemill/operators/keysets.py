"""Key sets of change batches and filters on them.

A batch's keys are used as a typed ``IN`` list when there are at most ``cap``
of them, which Spark pushes into the Parquet scan; above the cap the keys stay
a DataFrame and the filter becomes a semi join, so no key list of unbounded
size ever passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.keys import parse_bigint_key

# Larger literal lists slow query planning more than a semi join costs.
DEFAULT_KEY_CAP = 1_000


@dataclass(frozen=True)
class KeySet:
    """Distinct keys of a batch without a NULL, held as a value list when small.

    ``key`` is the first key column.  The values of a key of several columns
    are tuples; ``rest`` names its other columns.
    """

    key: str
    frame: DataFrame
    values: list | None
    rest: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.rest]

    @property
    def is_listed(self) -> bool:
        return self.values is not None

    def keep(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose key is in the set; NULL never matches."""
        if self.values is not None and not self.rest:
            return df.where(F.col(self.key).isin(self.values))
        if self.values is not None:
            # The list on the first column reaches the scan; the join decides on whole keys.
            df = df.where(F.col(self.key).isin(sorted({v[0] for v in self.values})))
        wanted = self.frame if self.values is None else F.broadcast(self.frame)
        return df.join(wanted, self.columns, "left_semi").select(*df.columns)

    def drop(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose key holds a NULL or is outside the set."""
        if self.values is not None and not self.rest:
            return df.where(F.col(self.key).isNull() | ~F.col(self.key).isin(self.values))
        return df.join(self.frame, self.columns, "left_anti").select(*df.columns)


def batch_keys(batch: DataFrame, key: str | Sequence[str] = "customer_id") -> DataFrame:
    """Distinct keys of a batch in their own types, without those that hold a NULL."""
    columns = [key] if isinstance(key, str) else list(key)
    keys = batch.select(*columns)
    for c in columns:
        keys = keys.where(F.col(c).isNotNull())
    return keys.distinct()


def key_set(batch: DataFrame, key: str | Sequence[str] = "customer_id", cap: int = DEFAULT_KEY_CAP) -> KeySet:
    """The batch's key set; collects the values only when there are at most ``cap``."""
    frame = batch_keys(batch, key)
    first, *rest = frame.columns
    sample = frame.limit(cap + 1).collect()
    values = [tuple(r) if rest else r[0] for r in sample] if len(sample) <= cap else None
    return KeySet(first, frame, values, tuple(rest))


def filter_in_keys(df: DataFrame, batch: DataFrame, key: str = "customer_id", cap: int = DEFAULT_KEY_CAP) -> DataFrame:
    """Rows of ``df`` whose key equals a non-null key of ``batch``, repeats kept."""
    return key_set(batch, key, cap).keep(df)


def filter_by_text_keys(df: DataFrame, texts: DataFrame, key: str = "customer_id", text_col: str = "key_text") -> DataFrame:
    """Rows of ``df`` whose key is spelled by one of the strings in ``texts``.

    Strings that spell no 64-bit integer name nothing and raise no error; an
    empty list gives no rows.  The parsed keys are deduplicated, then used as
    the right side of a semi join.
    """
    parsed = texts.select(parse_bigint_key(F.col(text_col)).alias(key)).where(F.col(key).isNotNull()).distinct()
    return df.join(parsed, key, "left_semi").select(*df.columns)


def most_frequent_keys_text(df: DataFrame, n: int = 10, key: str = "customer_id", text_col: str = "key_text") -> DataFrame:
    """Decimal text of the ``n`` most frequent non-null keys, ties by smaller key."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    return counts.orderBy(F.desc("count"), F.asc(key)).limit(n).select(F.col(key).cast("string").alias(text_col))
