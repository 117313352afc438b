"""Static reports over a whole table, and loading CSV flow files.

A static report is the three answers over the device totals of every row
(or of a capped prefix in file order). The totals are one aggregate; Spark
reuses its shuffle across the three answers of the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.operators.answers import report
from flowscope.operators.ordinal import number_blocks, with_ordinal
from flowscope.operators.totals import device_totals
from flowscope.schema import FLOW_COLUMNS
from flowscope.sources import read_netflow
from flowscope.sources.csv_flows import is_blank, parse_lines, read_flow_csv_in_file_order, read_lines_in_file_order
from flowscope.sources.sinks import read_report, write_report, write_table

# Settings of the static report: share, k, sigmas and the row cap.
STATIC_SHARE = 0.1
STATIC_K = 3
STATIC_SIGMAS = 20.0
STATIC_ROW_CAP = 25_000_000


def static_answers(flows: DataFrame, share: float = STATIC_SHARE, k: int = STATIC_K, sigmas: float = STATIC_SIGMAS) -> DataFrame:
    """``(query, rank, SrcDevice, TotalPackets)``: the three answers, strict outlier test."""
    return report(device_totals(flows), share, k, sigmas, inclusive=False)


def first_rows(rows: DataFrame, order_col: str, cap: int, count: int | None = None) -> DataFrame:
    """The first ``cap`` rows in ``order_col`` order, without funnelling rows into one task.

    When the input is within the cap (``count``, if known, else counted)
    nothing is cut. Otherwise a blocked ordinal finds each row's position and
    a filter keeps the prefix.
    """
    if count is None:
        count = rows.count()
    if count <= cap:
        return rows
    numbered, _ = with_ordinal(rows, order_col, "_row")
    return numbered.where(F.col("_row") <= cap).drop("_row")


def lines_report(lines: DataFrame, share: float = STATIC_SHARE, k: int = STATIC_K, sigmas: float = STATIC_SIGMAS, cap: int = STATIC_ROW_CAP) -> DataFrame:
    """Static report over a table of CSV lines, capped at the first ``cap`` rows by ``line_no``.

    Blank lines give no row; counting the others reads only the line column.
    """
    count = lines.where(~is_blank(F.col("line"))).count()
    flows = first_rows(parse_lines(lines), "line_no", cap, count)
    return static_answers(flows, share, k, sigmas)


def netflow_report_job(spark: SparkSession, input_path: str, output_path: str, share: float = STATIC_SHARE, k: int = STATIC_K, sigmas: float = STATIC_SIGMAS) -> DataFrame:
    """Read a typed flow table, write the report (one folder per query), return it."""
    answers = static_answers(read_netflow(spark, input_path), share, k, sigmas)
    write_report(answers, output_path)
    return read_report(spark, output_path)


def static_report_job(spark: SparkSession, input_path: str, output_path: str, share: float = STATIC_SHARE, k: int = STATIC_K, sigmas: float = STATIC_SIGMAS, cap: int = STATIC_ROW_CAP) -> DataFrame:
    """Read headerless CSV flow files, cap at the first ``cap`` rows in file order,
    write the report (one folder per query) and return it.

    File order is by file path, then split start, then read position within
    the split; each split is a bounded block numbered by its own task.
    """
    flows = read_flow_csv_in_file_order(spark, input_path)
    if flows.count() > cap:
        numbered = number_blocks(flows, ["_file", "_block"], ["_pos"], "_row")
        flows = numbered.where(F.col("_row") <= cap)
    answers = static_answers(flows.select(*FLOW_COLUMNS), share, k, sigmas)
    write_report(answers, output_path)
    return read_report(spark, output_path)


def load_csv_lines(lines: DataFrame) -> DataFrame:
    """Typed flows from a table of CSV lines: ``line_no`` plus the eleven fields."""
    return parse_lines(lines).select("line_no", *FLOW_COLUMNS)


def load_csv_flows_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read headerless CSV flow files and write them as a typed flow table, each row with its ``line_no``."""
    write_table(load_csv_lines(read_lines_in_file_order(spark, input_path)), output_path)
    return spark.read.parquet(output_path)
