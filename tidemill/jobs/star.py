"""Sales as a star schema: facts that refer to a customer dimension by dense, lasting keys.

Source systems reuse, omit and misspell customer ids; a key that the star gives
once is never changed, so facts need no rewriting when the dimension learns
more about a customer.  Customers who appear in sales first get a placeholder
row, which is filled in when the customer table names them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.jobs.tables import KEY
from tidemill.operators import cleaning, joins, layout
from tidemill.operators.keysets import key_set
from tidemill.operators.numbering import numbered
from tidemill.session import materialize, work_dir
from tidemill.sources import tables
from tidemill.sources.versioned import VersionedTable

CUSTOMER_KEY = "customer_key"
#: The key of sales that name no customer, and the customer_id that stands for none.
NOBODY, UNKNOWN_ID = 0, -1

SALES_STAR_LOAD_SQL = """
WITH dim AS (SELECT DISTINCT customer_id FROM cust_dim WHERE customer_id <> -1),
others AS (
  SELECT customer_id, min(loaded_at) AS first_at FROM sales_txn
  WHERE customer_id <> -1 AND customer_id NOT IN (SELECT customer_id FROM dim) GROUP BY customer_id
),
keys AS (
  SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key FROM dim
  UNION ALL
  SELECT customer_id, (SELECT count(*) FROM dim) + row_number() OVER (ORDER BY first_at, customer_id) FROM others
)
SELECT transaction_id, coalesce(customer_key, 0) AS customer_key, order_id, amount, sold_at, loaded_at
FROM (SELECT * FROM sales_txn QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1)
LEFT JOIN keys USING (customer_id)
"""


class SalesStar:
    """The customer dimension and the sales that refer to it, both versioned tables under ``root``.

    One load at a time.  The dimension is stored before the sales, so a load
    that stopped in between keeps the keys it gave when it is run again.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.customers = VersionedTable(spark, f"{root}/customers")
        self.sales = VersionedTable(spark, f"{root}/sales")

    def load(self, sales: DataFrame, customers: DataFrame) -> None:
        """Add landed sales and the customer table as it is now; what was loaded before may land again.

        Each transaction is kept once, as its latest delivery.  Customers that
        ``customers`` no longer holds keep their row.
        """
        self._load_customers(sales, customers.where(F.col(KEY) != UNKNOWN_ID))
        self._load_sales(sales)

    def _load_customers(self, sales: DataFrame, customers: DataFrame) -> None:
        attributes = [c for c in customers.columns if c != KEY]
        described = cleaning.keep_greatest(customers, [KEY], attributes)
        first_seen = sales.where(F.col(KEY) != UNKNOWN_ID).groupBy(KEY).agg(F.min("loaded_at").alias("first_at"))
        now = described.withColumn("described", F.lit(True)).join(first_seen, KEY, "full_outer")
        if self.customers.latest_version() is None:
            new = numbered(now, _key_order(), CUSTOMER_KEY).select(CUSTOMER_KEY, KEY, *attributes)
            nobody = new.sparkSession.range(1).select(F.lit(NOBODY).cast("bigint").alias(CUSTOMER_KEY), *[F.lit(None).cast(new.schema[c].dataType).alias(c) for c in new.columns[1:]])
            self.customers.write(nobody.union(new), "LOAD", stats_columns=(CUSTOMER_KEY,))
            return
        known = self.customers.read()
        last = known.agg(F.max(CUSTOMER_KEY)).first()[0]
        new = numbered(now.join(known.select(KEY), KEY, "left_anti"), _key_order(), CUSTOMER_KEY, last + 1).select(CUSTOMER_KEY, KEY, *attributes)
        told = described.join(known.select(CUSTOMER_KEY, KEY, F.struct(*attributes).alias("before")), KEY)
        changed = told.where(~F.struct(*attributes).eqNullSafe(F.col("before"))).select(CUSTOMER_KEY, KEY, *attributes)
        _upsert(self.customers, new.union(changed), CUSTOMER_KEY)

    def _load_sales(self, sales: DataFrame) -> None:
        latest = cleaning.latest_version(sales)
        keyed = joins.broadcast_left_join_using(latest, self.customers.read(), KEY, [CUSTOMER_KEY])
        facts = keyed.withColumn(CUSTOMER_KEY, F.coalesce(CUSTOMER_KEY, F.lit(NOBODY))).select("transaction_id", CUSTOMER_KEY, *[c for c in sales.columns if c not in (KEY, "transaction_id")])
        if self.sales.latest_version() is None:
            self.sales.write(facts, "LOAD", stats_columns=("transaction_id",))
            return
        stored = self.sales.read().select("transaction_id", F.col("loaded_at").alias("stored_at"))
        newer = facts.join(stored, "transaction_id", "left").where("stored_at IS NULL OR loaded_at > stored_at").drop("stored_at")
        _upsert(self.sales, newer, "transaction_id")


def _key_order() -> list:
    """Described customers by id, then the others by their first sale to land."""
    return [F.col("described").asc_nulls_last(), F.when(F.col("described").isNull(), F.col("first_at")).asc_nulls_last(), F.col(KEY).asc()]


def _upsert(table: VersionedTable, rows: DataFrame, key: str) -> None:
    """Merge ``rows`` into the table, as a version of its own unless there are none."""
    rows = materialize(rows)
    if not rows.isEmpty():
        layout.low_shuffle_upsert(table, rows, key_set(rows, key), operation="LOAD")


def sales_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sales, each transaction once, with a lasting customer key in place of the customer id."""
    star = SalesStar(spark, work_dir(spark, "sales_star"))
    star.load(tables.sales_txn(spark, data_dir), tables.cust_dim(spark, data_dir))
    return star.sales.read()
