"""Readers for a folder of stored tables (``netflow``, ``flow_lines``, ``flow_messages``).

A folder holds one parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.schema import FLOW_COLUMNS


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def netflow(spark: SparkSession, folder: str) -> DataFrame:
    """Typed flow records."""
    return spark.read.parquet(table_path(folder, "netflow")).select(*FLOW_COLUMNS)


def flow_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV lines with their position in the file."""
    return spark.read.parquet(table_path(folder, "flow_lines")).select("line_no", "line")


def flow_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored message feed."""
    return spark.read.parquet(table_path(folder, "flow_messages")).select("seq", "value")
