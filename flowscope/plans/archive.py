"""One flow history from three sources, filed by day, with rejected records set aside.

The typed export, the CSV lines and the live feed describe flows in their own
ways. Lines are judged by the feed's rules, and an exported row is complete if
none of its numbers is missing. What passes becomes one table in folders by day
and source, so that a question about a few days reads only those. Everything
else is kept as it came, with its source and the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.plans.tables import flow_lines, flow_messages, netflow
from flowscope.schema import FLOW_COLUMNS, FLOW_FIELDS, INT_COLUMNS, REASONS
from flowscope.session import scratch_path
from flowscope.sources.messages import classify, typed_fields
from flowscope.sources.sinks import write_table

SECONDS_PER_DAY = 86_400
HISTORY = ", ".join(["source string", "day int", *(f"{name} {kind.simpleString()}" for name, kind in FLOW_FIELDS)])


def archive_records(exported: DataFrame, lines: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The kept records, ``(source, day, *flow)``, and the rejected ones,
    ``(source, position, record, reason)``.

    A line is judged as the message it would be with a ``#`` before it.
    ``record`` is the message or line as it came, or an exported row as JSON.
    """
    framed = lines.select(F.col("line_no").alias("seq"), F.concat(F.lit("#"), "line").alias("value"))
    kept, rejected = [], []
    for source, received, record in (("flow_messages", messages, F.col("value")), ("flow_lines", framed, F.expr("substr(value, 2)"))):
        checked = classify(received)
        kept.append(checked.where(F.col("reason") == REASONS[3]).select(F.lit(source).alias("source"), *typed_fields(F.col("_parts"))))
        rejected.append(checked.where(F.col("reason") != REASONS[3]).select(F.lit(source).alias("source"), F.col("seq").alias("position"), record.alias("record"), "reason"))
    complete = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in INT_COLUMNS))
    kept.append(exported.where(complete).select(F.lit("netflow").alias("source"), *FLOW_COLUMNS))
    as_json = F.to_json(F.struct(*FLOW_COLUMNS), {"ignoreNullFields": "false"})
    rejected.append(exported.where(~complete).select(F.lit("netflow").alias("source"), F.lit(None).cast("bigint").alias("position"), as_json.alias("record"), F.lit("incomplete").alias("reason")))
    history = reduce(DataFrame.unionByName, kept).withColumn("day", F.floor(F.col("Time") / SECONDS_PER_DAY).cast("int"))
    return history.select("source", "day", *FLOW_COLUMNS), reduce(DataFrame.unionByName, rejected)


def archive_flows(exported: DataFrame, lines: DataFrame, messages: DataFrame, output: str) -> None:
    """Write ``history`` and ``quarantine`` below ``output``.

    A run files its sources as they are and takes the place of what an earlier
    run wrote there, so it can be repeated at any time. Rows are dealt out by
    day and source to files of even size, however many a day has.
    """
    history, rejected = archive_records(exported, lines, messages)
    balanced = history.sparkSession.sql("SELECT /*+ REBALANCE(day, source) */ * FROM {history}", history=history)
    write_table(balanced, f"{output}/history", partition_by=["day", "source"])
    write_table(rejected, f"{output}/quarantine", partition_by=["source"])


def read_history(spark: SparkSession, output: str) -> DataFrame:
    """The filed flows: ``(source, day, *flow)``."""
    return spark.read.schema(HISTORY).parquet(f"{output}/history").select("source", "day", *FLOW_COLUMNS)


def flow_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The history of all three tables of ``folder``."""
    out = scratch_path(spark, "archive")
    archive_flows(netflow(spark, folder), flow_lines(spark, folder), flow_messages(spark, folder), out)
    return read_history(spark, out)
