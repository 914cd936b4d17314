"""Every job runs on empty tables and returns its columns with no rows (audits return one row)."""

from __future__ import annotations

import inspect
import os

import pytest

from linewright import jobs
from tests.conftest import TABLES, data_root

ONE_ROW = {
    "hotel_sparse_audit",
    "hotel_sparse_records_audit",
    "hotel_required_audit",
    "hotel_validation_audit",
    "hotel_clean_chain_audit",
    "city_extremes",
    "city_true_extremes",
    "approx_phone_count",
    "approx_vocabulary_size",
}
JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and not name.endswith("_batch_run")
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    source = os.path.join(data_root(), "sf0.001")
    for name in TABLES:
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).limit(0).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = getattr(jobs, name)(spark, empty_dir).collect()
    assert len(rows) == (1 if name in ONE_ROW else 0)


def test_batch_runs_on_empty_tables(spark, empty_dir, tmp_path):
    for name in ("hotel_batch_run", "traffic_batch_run", "word_batch_run", "pair_batch_run"):
        manifest = getattr(jobs, name)(spark, empty_dir, out_dir=str(tmp_path / name)).collect()
        assert manifest and all(r.rows <= 1 for r in manifest)
