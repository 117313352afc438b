"""Devices against their own past and each other, and what stands behind a device's total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.operators.totals import device_totals
from flowscope.schema import DEVICE, PACKETS
from flowscope.session import cut_lineage


def device_day_outliers(flows: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """``(SrcDevice, day, TotalPackets, mean_packets, stddev_packets)``: the days on which
    a device's total is over ``sigmas`` deviations above its own mean day.

    Only days with a total count. A device has as many rows here as it has days,
    so its days are compared in one task. Of equal days none stands out.
    """
    days = flows.withColumn("day", F.floor(F.col("Time") / 86_400).cast("int"))
    own, total = Window.partitionBy(DEVICE), F.col(PACKETS)
    known = device_totals(days, ["day"]).where(total.isNotNull() & F.col("day").isNotNull())
    known = known.withColumn("mean_packets", F.sum(total).over(own) / F.count(total).over(own)).withColumn("stddev_packets", F.stddev_pop(total).over(own))
    known = known.withColumn("_same", F.min(total).over(own) == F.max(total).over(own))
    above = total > F.col("mean_packets") + F.lit(float(sigmas)) * F.col("stddev_packets")
    return known.where(~F.col("_same") & above).select(DEVICE, "day", PACKETS, "mean_packets", "stddev_packets")


def destinations(flows: DataFrame, devices: DataFrame) -> DataFrame:
    """``(SrcDevice, DstDevice, flows, packets, bytes, share)`` for the distinct ``devices``.

    Other devices' flows are dropped before anything is shuffled, if Spark finds
    ``devices`` small enough to send around. ``share`` is a destination's part of
    the device's packets, null if that has none. A null destination is one of its
    own, like the empty name.
    """
    none = F.lit(0).cast("bigint")
    both = lambda a, b: (F.coalesce(F.sum(F.col(a).cast("bigint")), none) + F.coalesce(F.sum(F.col(b).cast("bigint")), none))
    named = flows.join(devices.select(DEVICE).distinct(), DEVICE, "left_semi")
    pairs = named.groupBy(DEVICE, "DstDevice").agg(F.count("*").alias("flows"), both("SrcPackets", "DstPackets").alias("packets"), both("SrcBytes", "DstBytes").alias("bytes"))
    whole = pairs.groupBy(DEVICE).agg(F.sum("packets").alias("_all"))
    share = F.when(F.col("_all") != 0, F.col("packets") / F.col("_all"))
    return pairs.join(whole, DEVICE).select(DEVICE, "DstDevice", "flows", "packets", "bytes", share.alias("share"))


def new_contacts(flows: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """``(SrcDevice, day, destinations, new_destinations, mean_new, stddev_new)``: devices that
    reach far more destinations for the first time than the others do on that day.

    A destination is new to a device on the earliest day with a flow to it. The
    first day of all is left out, since every contact is new then. Repeated flows
    change nothing.
    """
    day = F.floor(F.col("Time") / 86_400).cast("int").alias("day")
    pairs = flows.where(F.col(DEVICE).isNotNull() & F.col("DstDevice").isNotNull() & F.col("Time").isNotNull()).groupBy(DEVICE, "DstDevice").agg(F.collect_set(day).alias("days"))
    known = pairs.select(DEVICE, F.array_min("days").alias("_first"), F.explode("days").alias("day")).groupBy(DEVICE, "day")
    known = cut_lineage(known.agg(F.count("*").alias("destinations"), F.count_if(F.col("day") == F.col("_first")).alias("new_destinations")), "contacts")
    new = F.col("new_destinations")
    days = known.groupBy("day").agg(F.avg(new).alias("mean_new"), F.stddev_pop(new).alias("stddev_new"), (F.min(new) < F.max(new)).alias("_differ"))
    # An INT of seconds spans fewer than 50,000 days.
    judged = known.join(F.broadcast(days), "day").join(F.broadcast(known.agg(F.min("day").alias("_start"))), F.col("day") > F.col("_start"))
    above = new > F.col("mean_new") + F.lit(float(sigmas)) * F.col("stddev_new")
    return judged.where(F.col("_differ") & above).select(DEVICE, "day", "destinations", "new_destinations", "mean_new", "stddev_new")
