"""Shared fixtures: one local Spark session, table folders and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="staylens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("staylens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables_dir("odd")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(sql: str, tdir: str, tables: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tdir}/{t}.parquet')")
    out = [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]
    con.close()
    return out


def assert_same_rows(spark_rows, duck, ordered: bool = False):
    if ordered:
        assert spark_rows == duck
    else:
        key = lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)
        assert sorted(spark_rows, key=key) == sorted(duck, key=key)
