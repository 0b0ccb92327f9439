"""Session helpers: scoped settings, isolated sessions and shared work folders."""

from __future__ import annotations

from tidemill.session import isolated_session, settings, shared_root, work_dir


def test_settings_are_restored(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with settings(spark, {key: 3, "spark.sql.adaptive.skewJoin.enabled": False}):
        assert spark.conf.get(key) == "3"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "false"
    assert spark.conf.get(key) == before


def test_isolated_session_keeps_caller_settings(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    child = isolated_session(spark, {key: -1})
    assert child.conf.get(key) == "-1"
    assert spark.conf.get(key) == before
    assert child.sparkContext is spark.sparkContext


def test_work_dirs_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
