"""Scans and sinks: Parquet tables, catalog CSV, Extended JSON and published tables."""
