"""Bandwidth of devices over time, with long flows spread over the seconds they last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.schema import DEVICE
from flowscope.session import cut_lineage

AMOUNT = "decimal(28,12)"  # sums of decimals cancel exactly, so an idle device is at 0


def peak_bandwidth(flows: DataFrame, seconds: int = 300, percent: int = 95) -> DataFrame:
    """``(SrcDevice, total_bytes, peak_bandwidth, peak_start, p95_bandwidth)`` in bytes a second.

    A flow's bytes of both directions are spread evenly over ``Duration`` seconds
    from ``Time`` on, one second at least. Intervals last ``seconds`` and reach from
    the first active one of all devices to the last; ``p95_bandwidth`` is the
    smallest of a device's bandwidths that ``percent`` of them don't exceed. Null
    counts are 0; flows without a device or time are left out.

    A flow gives the at most four changes of its level, however long it lasts. They
    are added up by device and interval before a device's levels are put in order,
    so that one task holds no more than a device's intervals with changes.
    """
    whole = lambda name: F.coalesce(F.col(name).cast("bigint"), F.lit(0).cast("bigint"))
    timed = flows.where(F.col(DEVICE).isNotNull() & F.col("Time").isNotNull()).select(
        DEVICE, F.col("Time").cast("bigint").alias("start"), F.greatest(whole("Duration"), F.lit(1)).alias("length"), (whole("SrcBytes") + whole("DstBytes")).alias("bytes")
    )
    first, last = F.floor(F.col("start") / seconds), F.floor((F.col("start") + F.col("length") - 1) / seconds)
    part = lambda active: F.when(F.col("first") == F.col("last"), F.col("bytes")).otherwise(F.col("bytes") * active / F.col("length")).cast(AMOUNT)
    timed = timed.withColumn("first", first).withColumn("last", last).select(
        DEVICE, "first", "last", "bytes",
        part((F.col("first") + 1) * seconds - F.col("start")).alias("head"),
        part(F.lit(seconds)).alias("full"),
        part(F.col("start") + F.col("length") - F.col("last") * seconds).alias("tail"),
    )
    change = lambda at, by, size: F.struct(at.alias("at"), by.cast(AMOUNT).alias("by"), size.cast("bigint").alias("bytes"))
    head, full, tail, none = F.col("head"), F.col("full"), F.col("tail"), F.lit(0)
    steps = [change(F.col("first"), head, F.col("bytes")), change(F.col("first") + 1, full - head, none), change(F.col("last"), tail - full, none), change(F.col("last") + 1, -tail, none)]
    add_up = lambda changes: changes.groupBy(DEVICE, "at").agg(F.sum("by").cast("decimal(38,12)").alias("by"), F.sum("bytes").alias("bytes"))
    changes = cut_lineage(add_up(timed.select(DEVICE, F.inline(F.array(*steps)))), "changes")

    span = F.broadcast(changes.agg(F.min("at").alias("from"), F.max("at").alias("to")))
    ends = changes.select(DEVICE).distinct().crossJoin(span).select(DEVICE, F.explode(F.array("from", "to")).alias("at"), none.cast("decimal(38,12)").alias("by"), none.cast("bigint").alias("bytes"))
    own = Window.partitionBy(DEVICE)
    levels = add_up(changes.union(ends)).select(
        DEVICE, "at", "bytes", F.sum("by").over(own.orderBy("at")).alias("level"), (F.lead("at").over(own.orderBy("at")) - F.col("at")).alias("intervals")
    )
    levels = levels.where("intervals IS NOT NULL").withColumn("upto", F.sum("intervals").over(own.orderBy("level"))).withColumn("all", F.sum("intervals").over(own))
    a_second = lambda level: level.cast("double") / seconds
    return levels.groupBy(DEVICE).agg(
        F.sum("bytes").alias("total_bytes"),
        a_second(F.max("level")).alias("peak_bandwidth"),
        (F.max_by("at", F.struct(F.col("level"), -F.col("at"))) * seconds).alias("peak_start"),
        a_second(F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("level")))).alias("p95_bandwidth"),
    )
