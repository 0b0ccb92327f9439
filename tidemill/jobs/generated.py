"""Stand-in tables generated at the size of the landed ones.

Row counts follow the landed tables (counted by Spark), so the generated
workloads grow with the data; every value is a function of the row number,
so the rows do not depend on the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.session import work_dir
from tidemill.sources import generate, tables
from tidemill.sources.versioned import VersionedTable

HOT_MULTIPLIER = 10

GEN_UNIFORM_SALES_SQL = """
SELECT CAST(1 + i % 2000000 AS INTEGER) AS transaction_id, CAST(1 + i % 2000 AS INTEGER) AS customer_id,
       CAST(1 + i % 2000000 AS INTEGER) AS order_id, CAST(1 + i % 500000 AS FLOAT) AS amount
FROM range((SELECT count(*) FROM sales_txn)) t(i)
"""


def gen_uniform_sales(spark: SparkSession, data_dir: str, rows: int | None = None) -> DataFrame:
    """Uniform stand-in sales with as many rows as sales_txn (or ``rows``)."""
    n = tables.sales_txn(spark, data_dir).count() if rows is None else rows
    return generate.uniform_sales(spark, n)


GEN_HOT_KEY_SALES_SQL = """
SELECT CAST(1 + i % 2000000 AS INTEGER) AS transaction_id, CAST(1 AS INTEGER) AS customer_id,
       CAST(1 + i % 2000000 AS INTEGER) AS order_id, CAST(1 + i % 500000 AS FLOAT) AS amount
FROM range((SELECT 10 * count(*) FROM sales_txn)) t(i)
"""


def gen_hot_key_sales(spark: SparkSession, data_dir: str, rows: int | None = None) -> DataFrame:
    """Stand-in sales all belonging to customer 1, ten times as many rows as sales_txn by default."""
    n = HOT_MULTIPLIER * tables.sales_txn(spark, data_dir).count() if rows is None else rows
    return generate.hot_key_sales(spark, n)


GEN_SKEWED_SALES_SQL = GEN_UNIFORM_SALES_SQL + " UNION ALL " + GEN_HOT_KEY_SALES_SQL


def gen_skewed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform stand-in sales followed by hot-key sales, stored as a table and read back."""
    n = tables.sales_txn(spark, data_dir).count()
    table = VersionedTable(spark, work_dir(spark, "skewed_sales"))
    table.write(generate.skewed_sales(spark, n, HOT_MULTIPLIER * n), parameters={"generated": "skewed_sales"})
    return table.read()


def gen_customer_attributes(spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = 42) -> DataFrame:
    """Stand-in customer dimension of cust_dim's size with five random multiples of 90,000."""
    n = tables.cust_dim(spark, data_dir).count() if rows is None else rows
    return generate.customer_attributes(spark, n, seed=seed)


GEN_SPILL_SALES_SQL = """
SELECT CAST(1 + i % 10000 AS INTEGER) AS customer_id, CAST(10000001 + i % 10000000 AS INTEGER) AS transaction_id,
       CAST(20000001 + i % 10000000 AS INTEGER) AS order_id, CAST(30000001 + i % 10000000 AS INTEGER) AS amount
FROM range((SELECT count(*) FROM sales_txn)) t(i)
"""


def gen_spill_sales(spark: SparkSession, data_dir: str, rows: int | None = None) -> DataFrame:
    """Stand-in large sales with ids and amounts cycling over disjoint integer ranges."""
    n = tables.sales_txn(spark, data_dir).count() if rows is None else rows
    return generate.spill_sales(spark, n)


GEN_SPILL_DIMENSION_SQL = """
SELECT CAST(1 + i AS INTEGER) AS customer_id, CAST(40000000 + i % 10000001 AS INTEGER) AS c_0,
       CAST(40000000 + i % 10000001 AS INTEGER) AS c_1
FROM range(10000) t(i)
"""


def gen_spill_dimension(spark: SparkSession, data_dir: str, rows: int = 10_000) -> DataFrame:
    """Stand-in dimension of the large join: one row per customer, two integer attributes."""
    return generate.spill_dimension(spark, rows)


GEN_MERGE_TARGET_SQL = """
SELECT CAST(1 + i % 100000 AS INTEGER) AS customer_id, CAST(1 + i % 2000000 AS INTEGER) AS transaction_id,
       CAST(1 + i % 2000000 AS INTEGER) AS order_id, CAST(1 + i % 500000 AS FLOAT) AS amount
FROM range((SELECT count(*) FROM sales_txn)) t(i)
"""


def gen_merge_target(spark: SparkSession, data_dir: str, rows: int | None = None, table_path: str | None = None) -> DataFrame:
    """Stand-in merge target with as many rows as sales_txn, written as a new version of a table."""
    n = tables.sales_txn(spark, data_dir).count() if rows is None else rows
    table = VersionedTable(spark, table_path or work_dir(spark, "merge_target"))
    table.write(generate.merge_target(spark, n), parameters={"generated": "merge_target"})
    return table.read()
