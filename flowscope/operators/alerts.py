"""Alerts: unbroken runs of ticks in which a device stays in an answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.schema import DEVICE, PACKETS
from flowscope.session import cut_lineage

KEYS = ["scope", "query", DEVICE]


def alert_log(report: DataFrame, block: int = 4096) -> DataFrame:
    """``(scope, query, SrcDevice, first_w, last_w, peak_packets, peak_w)``, one row per run.

    ``report`` holds one row per answer: scope, query, SrcDevice, its tick ``w``
    and TotalPackets; or ``first_w`` and ``last_w`` in place of ``w``, where an answer
    holds unchanged for several ticks. A run ends where the device is missing for a
    tick, or with the last one. The peak is the largest total in the run, at its
    earliest tick.

    A device can stay in an answer for the whole feed, so runs are found among the
    answers that begin within the same ``block`` ticks. Only the first and the last
    run of each block are then joined to the ones that they continue.
    """
    if "w" in report.columns:
        report = report.withColumns({"first_w": F.col("w"), "last_w": F.col("w")})
    in_block = report.select(*KEYS, "first_w", "last_w", F.struct(F.col(PACKETS), (-F.col("first_w")).alias("_early")).alias("peak"), F.floor(F.col("first_w") / block).alias("_blk"))
    ends = [F.min("first_w").alias("first_w"), F.max("last_w").alias("last_w"), F.max("peak").alias("peak")]

    def numbered(answers: DataFrame, *by: str) -> DataFrame:
        """``answers`` with ``_run``, the number of the run that each belongs to."""
        in_order = Window.partitionBy(*KEYS, *by).orderBy("first_w")
        begins = F.coalesce(F.lag("last_w").over(in_order) + 1 != F.col("first_w"), F.lit(True))
        return answers.withColumn("_new", begins.cast("int")).withColumn("_run", F.sum("_new").over(in_order))

    runs = numbered(in_block, "_blk").groupBy(*KEYS, "_blk", "_run").agg(*ends)
    last_run = F.max("_run").over(Window.partitionBy(*KEYS, "_blk"))
    runs = cut_lineage(runs.withColumn("_edge", (F.col("_run") == 1) | (F.col("_run") == last_run)), "runs")
    joined = numbered(runs.where("_edge").drop("_run")).groupBy(*KEYS, "_run").agg(*ends)
    columns = [*KEYS, "first_w", "last_w", "peak"]
    every = runs.where(~F.col("_edge")).select(columns).union(joined.select(columns))
    return every.select(*KEYS, "first_w", "last_w", F.col(f"peak.{PACKETS}").alias("peak_packets"), (-F.col("peak._early")).alias("peak_w"))
