"""Queries over a whole typed flow table or CSV file, by folder of tables.

Each function takes ``(spark, folder)``; the folder holds ``netflow`` and
``flow_lines``. Jobs that write answers put them below the session's
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import answers, history
from flowscope.operators.bandwidth import peak_bandwidth
from flowscope.operators.spread import trace_spread
from flowscope.operators.totals import byte_totals
from flowscope.operators.totals import device_totals as _device_totals
from flowscope.operators.totals import traffic_stats as _traffic_stats
from flowscope.plans import static
from flowscope.plans.tables import flow_lines, netflow
from flowscope.schema import BYTES
from flowscope.session import cut_lineage, scratch_path
from flowscope.sources.sinks import read_report, write_report, write_table


def device_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Packets per source device, both directions credited to the source."""
    return _device_totals(netflow(spark, folder))


def traffic_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Grand total, device count, mean and population deviation of device totals."""
    return _traffic_stats(_device_totals(netflow(spark, folder)))


def heavy_hitters(spark: SparkSession, folder: str, share: float = 0.1) -> DataFrame:
    """Devices with at least ``share`` of all packets."""
    return answers.heavy_hitters(_device_totals(netflow(spark, folder)), share)


def top_k(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` devices with the most packets, ranked."""
    return answers.top_k(_device_totals(netflow(spark, folder)), k)


def outliers(spark: SparkSession, folder: str, sigmas: float = 20.0) -> DataFrame:
    """Devices more than ``sigmas`` population deviations above the mean total."""
    return answers.outliers(_device_totals(netflow(spark, folder)), sigmas)


def outliers_inclusive(spark: SparkSession, folder: str, sigmas: float = 2.0) -> DataFrame:
    """Devices at least ``sigmas`` deviations above the mean: the live monitor's test."""
    return answers.outliers(_device_totals(netflow(spark, folder)), sigmas, inclusive=True)


def bandwidth_heavy_hitters(spark: SparkSession, folder: str, share: float = 0.1) -> DataFrame:
    """Devices with at least ``share`` of all bytes."""
    return answers.heavy_hitters(byte_totals(netflow(spark, folder)), share, value=BYTES)


def bandwidth_top_k(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` devices with the most bytes, ranked."""
    return answers.top_k(byte_totals(netflow(spark, folder)), k, value=BYTES)


def bandwidth_outliers(spark: SparkSession, folder: str, sigmas: float = 20.0) -> DataFrame:
    """Devices more than ``sigmas`` deviations above the mean byte total."""
    return answers.outliers(byte_totals(netflow(spark, folder)), sigmas, value=BYTES)


def bandwidth_report(spark: SparkSession, folder: str, share: float = 0.1, k: int = 3, sigmas: float = 20.0) -> DataFrame:
    """The static report in bytes: heavy hitters, top 3 and outliers of byte totals."""
    return answers.report(byte_totals(netflow(spark, folder)), share, k, sigmas, inclusive=False, value=BYTES)


def netflow_report(spark: SparkSession, folder: str) -> DataFrame:
    """The static report over the typed flow table, written one folder per query."""
    out = scratch_path(spark, "netflow_report")
    write_report(static.static_answers(netflow(spark, folder)), out)
    return read_report(spark, out)


def static_report(spark: SparkSession, folder: str) -> DataFrame:
    """The static report over the CSV lines, capped at the first 25,000,000 rows."""
    out = scratch_path(spark, "static_report")
    write_report(static.lines_report(flow_lines(spark, folder)), out)
    return read_report(spark, out)


def load_csv_flows(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV lines typed into a flow table and written out."""
    out = scratch_path(spark, "load_csv_flows")
    write_table(static.load_csv_lines(flow_lines(spark, folder)), out)
    return spark.read.parquet(out)


def flagged_device_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Where the traffic of each device in the static report went to."""
    flows = netflow(spark, folder)
    flagged = cut_lineage(static.static_answers(flows).select("SrcDevice").distinct(), "flagged")
    return history.destinations(flows, flagged)


def device_day_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a device's packets were over two deviations above its own mean day."""
    return history.device_day_outliers(netflow(spark, folder))


def new_contact_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Devices that reach far more new destinations on a day than the others: a sign of a scan."""
    return history.new_contacts(netflow(spark, folder))


def device_peak_bandwidth(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's busiest five minutes, and the 95th percentile by which links are sized."""
    return peak_bandwidth(netflow(spark, folder))


def spread_trace(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Where a break-in on each of the ``k`` busiest devices could have spread, and how soon."""
    return trace_spread(netflow(spark, folder), top_k(spark, folder, k))
