"""Per-customer histories: running spend over time, and which change held from batch to batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.functions.money import amount_cents, is_valid_amount
from tidemill.operators import cleaning
from tidemill.sources import tables

CUSTOMER_RUNNING_SPEND_SQL = """
WITH latest AS (
  SELECT DISTINCT s.* FROM sales_txn s
  JOIN (SELECT transaction_id, max(loaded_at) AS loaded_at FROM sales_txn GROUP BY transaction_id) m
    USING (transaction_id, loaded_at)
), valid AS (
  SELECT transaction_id, customer_id, sold_at, CAST(round(CAST(amount AS DOUBLE) * 100) AS BIGINT) AS cents
  FROM latest
  WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
)
SELECT transaction_id, customer_id, sold_at, cents, row_number() OVER w, sum(cents) OVER w
FROM valid
WINDOW w AS (PARTITION BY customer_id ORDER BY sold_at, transaction_id)
"""


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with its number and the customer's spend up to it.

    Sales are numbered and summed within each customer's hours, which spreads
    a customer with a tenth of all sales over many tasks; what came before an
    hour is added from the customer's hourly totals.
    """
    latest = cleaning.latest_version(tables.sales_txn(spark, data_dir))
    sales = latest.where(F.col("customer_id").isNotNull() & F.col("sold_at").isNotNull() & is_valid_amount(F.col("amount"))).select(
        "transaction_id", "customer_id", "sold_at", amount_cents(F.col("amount")).alias("amount_cents"), F.date_trunc("hour", "sold_at").alias("hour")
    )
    before = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        sales.groupBy("customer_id", "hour")
        .agg(F.count("*").alias("n"), F.sum("amount_cents").alias("cents"))
        .select("customer_id", "hour", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "cents")))
    )
    within = Window.partitionBy("customer_id", "hour").orderBy("sold_at", "transaction_id")
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    return sales.join(hours, ["customer_id", "hour"]).select(
        "transaction_id",
        "customer_id",
        "sold_at",
        "amount_cents",
        (F.col("n_before") + F.row_number().over(within)).alias("sale_number"),
        (F.col("cents_before") + F.sum("amount_cents").over(running)).alias("running_cents"),
    )


CUSTOMER_CHANGE_HISTORY_SQL = """
WITH changes AS (
  SELECT * FROM sales_updates WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, batch_id ORDER BY transaction_id DESC) = 1
), chained AS (
  SELECT *, lead(batch_id) OVER (PARTITION BY customer_id ORDER BY batch_id) AS valid_to_batch FROM changes
)
SELECT customer_id, batch_id, transaction_id, order_id, amount, sold_at, valid_to_batch, valid_to_batch IS NULL
FROM chained
"""


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer's row was after each change batch that names it, and until which batch it held."""
    changes = cleaning.keep_greatest(
        tables.sales_updates(spark, data_dir).where("customer_id IS NOT NULL").select("customer_id", "batch_id", "transaction_id", "order_id", "amount", "sold_at"),
        ["customer_id", "batch_id"],
        ["transaction_id"],
        ties_identical=True,
    )
    # One row per batch is left of any customer, however many changes it had.
    following = F.lead("batch_id").over(Window.partitionBy("customer_id").orderBy("batch_id"))
    return changes.withColumn("valid_to_batch", following).withColumn("is_current", F.col("valid_to_batch").isNull())
