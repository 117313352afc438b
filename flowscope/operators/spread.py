"""How far a break-in on a device could have spread along the flows that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.schema import DEVICE
from flowscope.session import cut_lineage

BEFORE_ALL = -(1 << 40)  # a start device passes the trace on with all its flows
# Up to so many devices are sent to every task; more are dealt out beside their flows.
FEW_DEVICES = 100_000
# A sender of more than one in so many flows is busy.
BUSY_SHARE = 1000


def _beside(devices: DataFrame, rows: int) -> DataFrame:
    """``devices`` marked for a join that never collects more than a few of them."""
    return F.broadcast(devices) if rows <= FEW_DEVICES else devices.hint("merge")


def trace_spread(flows: DataFrame, starts: DataFrame, parts: int = 16) -> DataFrame:
    """``(start_device, device, reached_at, via_device)`` for every device that a trace
    from one of the ``starts`` (SrcDevice) reaches.

    A device passes the trace on with flows later than the one that reached it.
    ``reached_at`` is the earliest time at which that can happen, and ``via_device``
    the sender then, on ties the first name in byte order. Flows without a device at
    either end or without a time are left out, and each trace runs on its own.

    Each turn follows the flows of those devices only for which the turn before found
    an earlier time, until there are none: as many turns as the longest chain of flows
    that brings a time forward. Where many devices are followed at once, a busy
    sender's flows are dealt over ``parts`` by receiver.
    """
    named = flows.where(F.col(DEVICE).isNotNull() & F.col("DstDevice").isNotNull() & F.col("Time").isNotNull() & (F.col(DEVICE) != F.col("DstDevice")))
    links = cut_lineage(named.select(F.col(DEVICE).alias("sender"), F.col("DstDevice").alias("receiver"), F.col("Time").cast("bigint").alias("time")).distinct(), "links")
    busy = links.groupBy("sender").count().where(F.col("count") > links.count() / BUSY_SHARE)
    busy = F.broadcast(cut_lineage(busy.select("sender", F.lit(True).alias("busy")), "busy"))  # fewer than BUSY_SHARE rows
    part = F.when(F.col("busy"), F.pmod(F.hash("receiver"), F.lit(parts))).otherwise(0)
    every_part = F.when(F.col("busy"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    begin = F.lit(BEFORE_ALL).cast("bigint")
    reached = starts.where(F.col(DEVICE).isNotNull()).select(F.col(DEVICE).alias("start_device"), F.col(DEVICE).alias("device"), begin.alias("at"), F.lit(True).alias("earlier")).distinct()
    reached = cut_lineage(reached, "reached")
    while followed := reached.where("earlier").count():
        senders, flows_of, by = reached.where("earlier").select("start_device", F.col("device").alias("sender"), "at"), links, ["sender"]
        if followed > FEW_DEVICES:
            senders = senders.join(busy, "sender", "left").withColumn("part", F.explode(every_part)).drop("busy")
            flows_of, by = links.join(busy, "sender", "left").withColumn("part", part).drop("busy"), ["sender", "part"]
        found = flows_of.join(_beside(senders, followed), by).where("time > at").groupBy("start_device", F.col("receiver").alias("device")).agg(F.min("time").alias("at"))
        known = reached.select("start_device", "device", "at", F.col("at").alias("old")).union(found.withColumn("old", F.lit(None).cast("bigint")))
        least = known.groupBy("start_device", "device").agg(F.min("at").alias("at"), F.min("old").alias("old"))
        reached = cut_lineage(least.select("start_device", "device", "at", (F.col("old").isNull() | (F.col("at") < F.col("old"))).alias("earlier")), "reached")

    devices = reached.count()
    times = reached.where("start_device <> device").select("start_device", F.col("device").alias("receiver"), F.col("at").alias("time"))
    arrivals = links.join(_beside(times, devices), ["receiver", "time"])
    senders = reached.select("start_device", F.col("device").alias("sender"), "at")
    passed_on = arrivals.join(_beside(senders, devices), ["start_device", "sender"]).where("time > at").groupBy("start_device", F.col("receiver").alias("device"))
    return passed_on.agg(F.min("time").cast("int").alias("reached_at"), F.min("sender").alias("via_device"))
