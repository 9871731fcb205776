"""The SQL texts of the reports give the same rows as the DataFrame reports."""

from __future__ import annotations

import pytest

from staylens.plans import reports
from staylens.plans.report_sql import REPORT_SQL, run_report_sql
from staylens.sources.tables import listings
from tests.conftest import rows_of, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_sql_equals_dataframe_report(spark, name, scale):
    df = listings(spark, tables_dir(scale))
    assert rows_of(run_report_sql(df, name)) == rows_of(reports.REPORTS[name](df))


def test_parameters_change_the_result(spark, sf001):
    df = listings(spark, tables_dir("sf0.01"))
    assert len(rows_of(run_report_sql(df, "price_by_type_country", limit=3))) == 3


def test_no_views_are_left_behind(spark):
    df = listings(spark, tables_dir("sf0.01"))
    before = {t.name for t in spark.catalog.listTables()}
    rows = rows_of(run_report_sql(df, "amenity_coverage"))
    assert len(rows) == 4
    assert {t.name for t in spark.catalog.listTables()} == before
