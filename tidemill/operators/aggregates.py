"""Aggregates that diagnose skew and summarise spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.money import amount_cents, is_valid_amount


def key_counts(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Rows per key value, NULL one group: partial counts per task, then a final merge."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))


def skew_diagnosis(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Rows and share of all rows per key value, ordered by key with NULL first.

    The total is a scalar subquery over the per-key counts, evaluated once and
    inlined as a value, not a window over the whole table, so no step gathers
    all rows into one task.
    """
    counts = key_counts(df, key)
    total = counts.select(F.sum("n_rows")).scalar()
    return counts.select(key, "n_rows", (F.col("n_rows") / total).alias("share")).orderBy(
        F.col(key).asc_nulls_first()
    )


def unmatched_key_counts(fact: DataFrame, dim: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per fact key value with no dimension row (NULL one group), its fact row count.

    Counting first shrinks the fact to one row per key before the anti join,
    so the hot key costs one row, not a tenth of the table.
    """
    return key_counts(fact, key).join(dim.select(key), key, "left_anti")


def sum_cents(amount_col: str = "amount") -> F.Column:
    """Sum of whole cents over valid amounts; NULL when there is none."""
    return F.sum(amount_cents(F.col(amount_col)))


def spend_summary(cleaned: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per non-null customer: distinct transactions, cents spent and first and last sale."""
    return (
        cleaned.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.countDistinct("transaction_id").alias("n_txn"),
            sum_cents().alias("amount_cents"),
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
        )
    )


def top_by_spend(cleaned: DataFrame, n: int = 10, key: str = "customer_id") -> DataFrame:
    """The ``n`` customers with the largest spend, ranked from 1, ties by smaller key.

    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject):
    each task keeps its own best ``n`` and only those reach the final step.
    """
    spend = (
        cleaned.where(F.col(key).isNotNull() & is_valid_amount(F.col("amount")))
        .groupBy(key)
        .agg(sum_cents().alias("amount_cents"))
    )
    top = spend.orderBy(F.desc("amount_cents"), F.asc(key)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("amount_cents"), F.asc(key)))
    return top.select(rank.cast("int").alias("spend_rank"), key, "amount_cents")
