"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from staylens import cli
from tests.conftest import tables_dir


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert "price_by_type_country" in names and "scrape_late_arrivals" in names
    assert names == sorted(names)


def test_writes_a_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="staylens-cli-"), "prices")
    assert cli.main(["price_by_type_country", tables_dir("sf0.01"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 15
