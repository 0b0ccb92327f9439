"""Upkeep of clustered tables: which files are joined, and what stays as it is."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tidemill.jobs import tables as table_jobs

FILES = "file_path string, file_size bigint, min_k bigint, max_k bigint"


def _parts(plan):
    parts: dict[int, str] = {}
    for r in sorted(plan.collect()):
        parts[r.part] = parts.get(r.part, "") + r.file_path
    return [parts[k] for k in sorted(parts)]


def _in_shape(files, target):
    files = sorted(files, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or 0))
    for i, (_, lo, hi) in enumerate(files):
        assert all(lo is None or a is None or max(lo, a) >= min(hi, b) for _, a, b in files[i + 1 :])
    assert all(a[0] + b[0] >= target / 2 for a, b in zip(files, files[1:]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upkeep_after_all_merges(spark, folder):
    files = table_jobs.clustered_table_upkeep(spark, data_dir(folder)).orderBy("file_number").collect()
    assert [r.file_number for r in files] == list(range(1, len(files) + 1)) and any(r.is_new for r in files)
    _in_shape([(r.n_bytes, r.min_customer_id, r.max_customer_id) for r in files], sum(r.n_bytes for r in files) / 16)
    assert sum(r.n_rows for r in files) == table_jobs.apply_all_update_batches(spark, data_dir(folder)).count()
