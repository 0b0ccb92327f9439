"""Session helpers: scoped settings, isolated sessions and shared work folders.

Spark reads SQL settings when an action runs, not when a DataFrame is declared.
A job that tunes a join therefore either encloses its action in ``settings``
or builds its DataFrames in an ``isolated_session``, whose settings travel
with every DataFrame created from it and never leak into the caller's session.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession


def _as_conf_value(value: object) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


@contextlib.contextmanager
def settings(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[SparkSession]:
    """Apply SQL settings for the duration of the block, then restore the caller's values.

    Actions must run inside the block: a DataFrame collected after it exits
    runs under the restored settings.
    """
    saved: dict[str, str | None] = {}
    for key, value in conf.items():
        saved[key] = spark.conf.get(key, None)
        spark.conf.set(key, _as_conf_value(value))
    try:
        yield spark
    finally:
        for key, old in saved.items():
            if old is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old)


def isolated_session(spark: SparkSession, conf: Mapping[str, object] | None = None) -> SparkSession:
    """A new session on the same SparkContext with its own SQL settings.

    DataFrames read in the returned session run under ``conf`` whenever their
    action runs, while the caller's session keeps its settings.
    """
    child = spark.newSession()
    for key, value in (conf or {}).items():
        child.conf.set(key, _as_conf_value(value))
    return child


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Local sessions without one get a fresh temporary folder, which is then
    registered as the checkpoint folder; a cluster session without one is an
    error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tidemill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root, for tables a job writes."""
    return f"{shared_root(spark)}/tidemill/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, its lineage cut.

    Used where one batch feeds several steps that must see the same rows; a
    lost executor then costs a reread, not a recomputation of the batch.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
