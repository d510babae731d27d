"""Readers for the service's stored tables.

Every table lives as Parquet under one folder, one ``<name>.parquet`` per
table.  Readers return lazy DataFrames; column pruning and filter pushdown
happen in the scan when later steps select or filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "slot_metrics",
    "api_responses",
    "fetch_runs",
    "slot_lists",
    "address_lists",
    "day_settings",
    "sql_dump",
    "media_rules",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def slot_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "slot_metrics")


def media_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "media_rules")


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def fetch_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_runs")
