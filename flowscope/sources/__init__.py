"""Sources and sinks: the message feed, CSV flow files, typed flow tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.schema import FLOW_COLUMNS


def read_netflow(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed flow table (any format Spark reads as parquet) with the eleven columns."""
    return spark.read.parquet(path).select(*FLOW_COLUMNS)
