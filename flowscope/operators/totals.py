"""Per-device totals and the population statistics of those totals.

Both directions of a flow are credited to its source device: the total is the
sum of its source packets plus the sum of its destination packets, each summed
as BIGINT and added last, so a direction with no non-null value makes the
total null. Grouping is one hash aggregate with partial (map-side) sums, which
absorbs hot devices before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.schema import BYTES, DEVICE, PACKETS


def device_totals(
    flows: DataFrame,
    by: Sequence[str] = (),
    src: str = "SrcPackets",
    dst: str = "DstPackets",
    out: str = PACKETS,
) -> DataFrame:
    """``(*by, SrcDevice, out)``: per non-null source device, sum(src) + sum(dst).

    Device names compare exactly; the empty string is a device; rows with a
    null device count nowhere.
    """
    return (
        flows.where(F.col(DEVICE).isNotNull())
        .groupBy(*by, DEVICE)
        .agg((F.sum(F.col(src).cast("bigint")) + F.sum(F.col(dst).cast("bigint"))).alias(out))
    )


def byte_totals(flows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-device byte totals, the bandwidth form of :func:`device_totals`."""
    return device_totals(flows, by, "SrcBytes", "DstBytes", BYTES)


def traffic_stats(totals: DataFrame, by: Sequence[str] = (), value: str = PACKETS) -> DataFrame:
    """``(*by, total_packets, devices, mean_packets, stddev_packets)`` over non-null totals.

    The mean is over devices, not flows; the deviation is the population form,
    exactly 0 for equal totals.
    Groups with no non-null total give no row.
    """
    return (
        totals.where(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(
            F.sum(value).cast("bigint").alias("total_packets"),
            F.count(value).alias("devices"),
            F.when(F.min(value) == F.max(value), F.lit(0.0)).otherwise(F.stddev_pop(value)).alias("stddev_packets"),
        )
        .where(F.col("devices") > 0)
        .select(
            *by,
            "total_packets",
            "devices",
            (F.col("total_packets") / F.col("devices")).alias("mean_packets"),
            "stddev_packets",
        )
    )
