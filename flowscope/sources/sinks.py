"""Writing answers and flow tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ANSWER = "rank int, SrcDevice string, TotalPackets bigint"
QUERIES = ("heavy_hitters", "top_k", "outliers")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a table folder (parquet by default)."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_report(report: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a ``query``-tagged report, one sub-folder per query (``query=top_k`` ...),
    also for an answer without rows."""
    write_table(report, path, fmt, "overwrite", ["query"])
    spark = report.sparkSession
    written = {r["query"] for r in spark.read.format(fmt).schema(f"{ANSWER}, query string").load(path).select("query").distinct().collect()}
    for query in set(QUERIES) - written:
        write_table(spark.createDataFrame([], ANSWER), f"{path}/query={query}", fmt)


def read_report(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """``(query, rank, SrcDevice, TotalPackets)`` as :func:`write_report` wrote it."""
    return spark.read.format(fmt).schema(f"{ANSWER}, query string").load(path).select("query", "rank", "SrcDevice", "TotalPackets")
