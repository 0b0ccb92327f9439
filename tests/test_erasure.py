"""Erasing rows from all versions of a table, and reading versions by folder."""

from __future__ import annotations

import pytest
from tidemill.session import work_dir
from tidemill.sources.versioned import VersionedTable

SCHEMA = "customer_id bigint, transaction_id bigint"


def _customers(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "customer_id bigint")


def test_damaged_versions_are_marked_together(spark):
    def jobs_to_delete(versions: int) -> int:
        table = VersionedTable(spark, work_dir(spark, "expiry test"))
        for i in range(versions + 1):
            table.write(spark.createDataFrame([(i, i)], SCHEMA))
        old = [r.file_path for r in table.files_of_versions().where(f"version < {versions}").collect()]
        spark.sparkContext.setJobGroup(group := f"delete {versions}", group)
        table.delete_files(old, range(versions))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert table.damaged_versions() == VersionedTable(spark, table.path).damaged_versions() == set(range(versions))
        assert [r.customer_id for r in table.read().collect()] == [versions]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs_to_delete(4) == jobs_to_delete(1)
