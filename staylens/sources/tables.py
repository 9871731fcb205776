"""Parquet scans of the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.
Scans are lazy, so Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing collection: one nested document per listing."""
    return read_table(spark, tables_dir, "listings")


def listing_scrapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact captures as the scraper delivers them, repeats and late rows included."""
    return read_table(spark, tables_dir, "listing_scrapes")


def export_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the dimension and fact export files, one per row, as text."""
    return read_table(spark, tables_dir, "export_docs")
