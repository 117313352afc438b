"""Event-time and approximate queries over the typed flow table, by folder of tables.

Event-time windows place each flow by its start ``Time``, never by arrival,
so late rows land in the windows of their own time: windows of 100 seconds
starting at every multiple of 10 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import answers
from flowscope.operators import approx as _approx
from flowscope.operators.panes import event_time_totals as _event_time_totals
from flowscope.operators.panes import event_time_windows
from flowscope.operators.totals import traffic_stats
from flowscope.plans.tables import netflow

# Window length and slide in seconds; share, k and sigmas of the answers.
LENGTH = 100
SLIDE = 10
SHARE = 0.1
K = 3
SIGMAS = 2.0
# Allowed error of the approximate answers, as a share of all packets.
EPS = 0.001

# What tells windows apart where they are summed.
BY = ["block", "window_start"]


def event_time_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Packets per device in each 100-second window, every 10 seconds."""
    return _event_time_totals(netflow(spark, folder), LENGTH, SLIDE)


def event_time_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Devices with at least a tenth of each time window's packets."""
    return answers.heavy_hitters(event_time_windows(netflow(spark, folder), LENGTH, SLIDE), SHARE, BY).drop("block")


def event_time_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 devices of each time window."""
    return answers.top_k(event_time_windows(netflow(spark, folder), LENGTH, SLIDE), K, BY).drop("block")


def event_time_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Devices at least two deviations above each time window's mean (inclusive)."""
    return answers.outliers(event_time_windows(netflow(spark, folder), LENGTH, SLIDE), SIGMAS, BY, inclusive=True).drop("block")


def event_time_traffic_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Grand total, device count, mean and population deviation of device totals per time window."""
    return traffic_stats(event_time_windows(netflow(spark, folder), LENGTH, SLIDE), BY).drop("block")


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy hitters at share 0.1 from a bounded-memory summary (error 0.001 of all packets)."""
    return _approx.approx_heavy_hitters(netflow(spark, folder), SHARE, EPS)


def approx_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate top 3 devices from a bounded-memory summary."""
    return _approx.approx_top_k(netflow(spark, folder), K, EPS)
