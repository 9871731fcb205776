"""Every job runs on the smallest tables and returns a stable schema."""

from __future__ import annotations

import pytest

from staylens.cli import available_jobs
from tests.conftest import tables_dir

JOBS = available_jobs()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs(spark, name):
    job = JOBS[name]
    first = job(spark, tables_dir("sf0.001"))
    first.collect()
    assert job(spark, tables_dir("sf0.001")).schema == first.schema
