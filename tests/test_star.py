"""The sales star schema: dense keys that later loads keep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck
from tidemill.jobs.star import SALES_STAR_LOAD_SQL, SalesStar
from tidemill.operators.numbering import numbered
from tidemill.session import work_dir
from tidemill.sources import tables

SALES = "transaction_id bigint, customer_id bigint, order_id bigint, amount float, sold_at timestamp_ntz, loaded_at timestamp_ntz"


def _sale(t, customer, day, amount=1.0):
    at = dt.datetime(2026, 1, day)
    return (t, customer, t, amount, at, at)


def _keys(star):
    return {r.customer_id: r.customer_key for r in star.customers.read().collect()}


def test_rows_are_numbered_without_gaps(spark):
    rows = numbered(spark.range(1000).repartition(7).withColumn("x", -F.col("id")), [F.col("x")], "n", 5).collect()
    assert sorted(r.n for r in rows) == list(range(5, 1005)) and all(r.n == 5 + r.x + 999 for r in rows)
    assert numbered(spark.range(0), [F.col("id")], "n").collect() == []


def test_later_loads_keep_all_keys(spark):
    star = SalesStar(spark, work_dir(spark, "star test"))
    customers = spark.createDataFrame([(30, 0.5), (10, None)], "customer_id bigint, c_0 float")
    first = [_sale(1, 99, 3), _sale(2, 50, 2), _sale(3, 10, 1), _sale(4, None, 1), _sale(5, -1, 1), _sale(1, 99, 3)]
    star.load(spark.createDataFrame(first, SALES), customers)
    assert _keys(star) == {None: 0, 10: 1, 30: 2, 50: 3, 99: 4}
    # Customer 50 gets a description, 7 is new with one and 40 without; sale 3 is corrected, an old copy of sale 2 lands again.
    customers = spark.createDataFrame([(30, 0.5), (50, 2.5), (7, 1.5)], "customer_id bigint, c_0 float")
    later = [_sale(3, 40, 9, 8.0), _sale(2, 10, 1, 7.0), _sale(6, 50, 9)]
    for _ in range(2):  # the second time there is nothing new
        star.load(spark.createDataFrame(later, SALES), customers)
        assert _keys(star) == {None: 0, 10: 1, 30: 2, 50: 3, 99: 4, 7: 5, 40: 6}
        assert {r.customer_key: r.c_0 for r in star.customers.read().collect()} == {0: None, 1: None, 2: 0.5, 3: 2.5, 4: None, 5: 1.5, 6: None}
        facts = {r.transaction_id: (r.customer_key, r.amount) for r in star.sales.read().collect()}
        assert facts == {1: (4, 1.0), 2: (3, 1.0), 3: (6, 8.0), 4: (0, 1.0), 5: (0, 1.0), 6: (3, 1.0)}
        assert star.sales.read().count() == 6
    assert (star.customers.latest_version(), star.sales.latest_version()) == (1, 1)


def test_a_load_in_two_parts_equals_one(spark):
    folder = data_dir("odd")
    sales, customers = tables.sales_txn(spark, folder), tables.cust_dim(spark, folder)
    middle = sales.agg(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), 0.5)).first()[0]
    early = F.unix_micros(F.col("loaded_at").cast("timestamp")) <= middle
    star = SalesStar(spark, work_dir(spark, "star halves"))
    star.load(sales.where(early), customers)
    star.load(sales.where(~early), customers)
    assert_same_rows(star.sales.read(), duck(folder).execute(SALES_STAR_LOAD_SQL).fetchall())
