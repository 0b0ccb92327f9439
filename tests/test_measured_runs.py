"""Figures that jobs report about their own runs: measured, and consistent with each other."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.conftest import data_dir, duck
from tidemill.jobs import tables as table_jobs
from tidemill.plans import inspect
from tidemill.session import isolated_session


def test_shuffle_and_spill_are_what_the_operators_counted(spark):
    few = isolated_session(spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = few.range(0, 50_000, 1, 4).withColumn("text", F.sha2(F.col("id").cast("string"), 256))
    narrow = inspect.measured_run(rows)
    assert (narrow.n_rows, narrow.n_partitions, narrow.shuffle_bytes, narrow.spill_bytes) == (50_000, 4, 0, 0)
    sorted_ = inspect.measured_run(rows.repartition(3, "id").sortWithinPartitions("text"))
    assert (sorted_.n_rows, sorted_.n_partitions, sorted_.spill_bytes) == (50_000, 3, 0)
    assert 32 * 50_000 < sorted_.shuffle_bytes < 100 * 50_000  # 32 bytes of information a text
    spilling = isolated_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.adaptive.autoBroadcastJoinThreshold": -1})
    spilling.conf.set("spark.sql.sortMergeJoinExec.buffer.spill.threshold", 1000)
    spilling.conf.set("spark.sql.sortMergeJoinExec.buffer.in.memory.threshold", 100)
    same = spilling.range(20_000).withColumn("k", F.xxhash64("id") % 1)
    joined = same.where("id < 2").hint("merge").join(same.withColumnRenamed("id", "other"), "k")
    assert inspect.measured_run(joined).spill_bytes > 0


def test_merge_report_follows_the_files(spark):
    folder = data_dir("sf0.01")
    rows = table_jobs.merge_file_report(spark, folder).orderBy("batch_id").collect()
    want = duck(folder).execute("""
        SELECT b.batch_id, (SELECT count(*) FROM sales_txn)
          + (SELECT count(DISTINCT u.customer_id) FROM sales_updates u WHERE u.batch_id <= b.batch_id
             AND NOT EXISTS (SELECT 1 FROM sales_txn s WHERE s.customer_id = u.customer_id))
          + (SELECT count(DISTINCT u.batch_id) FROM sales_updates u WHERE u.batch_id <= b.batch_id AND u.customer_id IS NULL)
        FROM (SELECT DISTINCT batch_id FROM sales_updates) b ORDER BY 1""").fetchall()
    assert [(r.batch_id, r.n_rows) for r in rows] == want
    for before, after in zip(rows, rows[1:], strict=False):
        assert after.version == before.version + 1
        assert after.n_files_removed + after.n_files_reused == before.n_files_reused + before.n_files_added
