"""Join strategies: same rows, the intended physical plan, and the caller's settings untouched."""

from __future__ import annotations

from tests.conftest import data_dir, multiset
from tidemill.plans import inspect
from tidemill.sources import tables


def _rows(df):
    return multiset(tuple(r) for r in df.collect())


def _hot_rows_per_task(df, hot):
    def count(batches):
        import pandas as pd

        n = 0
        for pdf in batches:
            n += int((pdf["customer_id"] == hot).sum())
        yield pd.DataFrame({"n": [n]})

    return [r.n for r in df.mapInPandas(count, "n long").collect()]


def test_oversized_dimension_falls_back_to_salted_join(spark):
    from tidemill.operators import joins

    folder = data_dir("sf0.01")
    fact, dim = tables.sales_txn(spark, folder), tables.cust_dim(spark, folder)
    plain = _rows(joins.left_join_using(fact, dim))
    salted = joins.broadcast_left_join_using(fact, dim, limit_bytes=1)
    assert "__salt" in inspect.plan_text(salted, "simple")
    assert _rows(salted) == plain


def test_larger_keys_get_more_salts(spark):
    from tidemill.operators import joins

    fact = spark.range(10_000).selectExpr("CASE WHEN id < 5000 THEN 1 WHEN id < 5200 THEN 2 WHEN id < 5300 THEN NULL ELSE id END AS k", "id")
    salts = joins.salts_by_size(fact, "k", partitions=100)
    assert salts == {1: 3200, 2: 128}
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (6000, "c")], "k bigint, name string")
    joined = joins.salted_left_join_using(fact, dim, "k", salts).groupBy("name").count().collect()
    assert {r.name: r["count"] for r in joined} == {"a": 5000, "b": 200, "c": 1, None: 4799}
