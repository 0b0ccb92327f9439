"""Versioned tables: immutable versions, history, properties and failures."""

from __future__ import annotations

import pytest

from tests.conftest import multiset
from tidemill.session import work_dir
from tidemill.sources.versioned import VersionedTable, VersionNotFoundError

SCHEMA = "customer_id bigint, amount double"


def test_versions_stay_readable_and_unknown_versions_fail(spark):
    table = VersionedTable(spark, work_dir(spark, "versions"))
    with pytest.raises(VersionNotFoundError):
        table.read()
    first = spark.createDataFrame([(1, 1.0), (1, 1.0), (2, None)], SCHEMA)
    second = spark.createDataFrame([(3, 3.0)], SCHEMA)
    assert table.write(first) == 0
    assert table.write(second) == 1
    assert multiset(tuple(r) for r in table.read(0).collect()) == multiset([(1, 1.0), (1, 1.0), (2, None)])
    assert [tuple(r) for r in table.read().collect()] == [(3, 3.0)]
    with pytest.raises(VersionNotFoundError):
        table.read(7)
    history = [(r.version, r.operation, r.n_rows) for r in table.history().collect()]
    assert history == [(1, "WRITE", 1), (0, "WRITE", 3)]
    reopened = VersionedTable(spark, table.path)
    assert reopened.latest_version() == 1


def test_failed_write_leaves_previous_version_current(spark):
    table = VersionedTable(spark, work_dir(spark, "failing"))
    table.write(spark.createDataFrame([(1, 1.0)], SCHEMA))
    bad = spark.createDataFrame([("x",)], "customer_id string").selectExpr("CAST(customer_id AS INT) AS customer_id")
    with pytest.raises(Exception):
        table.write(bad.selectExpr("customer_id", "assert_true(customer_id IS NOT NULL) AS amount"))
    table.refresh()
    assert table.latest_version() == 0
    assert [tuple(r) for r in table.read().collect()] == [(1, 1.0)]


def test_batch_replay_resumes_after_a_stop(spark):
    from tests.conftest import data_dir
    from tidemill.jobs import tables as table_jobs
    from tidemill.sources import tables

    folder = data_dir("sf0.01")
    updates = tables.sales_updates(spark, folder)
    ids = sorted(r.batch_id for r in updates.select("batch_id").distinct().collect())
    table = table_jobs.stored_sales(spark, folder)
    # A run that stopped after the first batch, then a full rerun.
    assert table_jobs.apply_batches(table, updates.where(updates.batch_id == ids[0])) == ids[:1]
    assert table_jobs.apply_batches(table, updates) == ids[1:]
    assert table_jobs.apply_batches(table, updates) == []
    fresh = table_jobs.stored_sales(spark, folder)
    table_jobs.apply_batches(fresh, updates)
    assert multiset(tuple(r) for r in table.read().collect()) == multiset(tuple(r) for r in fresh.read().collect())
