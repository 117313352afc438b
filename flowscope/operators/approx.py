"""Bounded-memory heavy hitters: weighted Misra-Gries summaries.

Each partition folds its rows into a summary of at most ``m`` device counters
(Misra and Gries, 1982, with weights): rows are first summed per device within
an Arrow batch, added to the counters, and whenever more than ``m`` counters
exist the (m+1)-th largest value is subtracted from the ``m`` largest, which
stay even at 0. Summaries are mergeable (Agarwal et al., 2012): adding two and
pruning again keeps the error bound. Every estimate ``f_hat`` satisfies
``f - G/(m+1) <= f_hat <= f`` for non-negative weights, where ``G`` is the
total weight.

Memory is ``O(m)`` per task and ``O(m x partitions)`` for the merge, whatever
the number of devices. With ``m = ceil(2/eps)`` each estimate lies within
``eps*G/2`` of the truth; heavy hitters are reported at ``f_hat >= (H - eps/2) G``,
which keeps every device at or above ``H*G`` and none below ``(H - eps) G``.

A device's total is null when one direction has no non-null count; the
summary carries a flag per direction so such devices are never reported.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.schema import DEVICE, PACKETS
from flowscope.session import cut_lineage

SUMMARY_SCHEMA = f"{DEVICE} string, _w bigint, _hs boolean, _hd boolean"


def counters_for(eps: float) -> int:
    """Counters needed for an error of at most ``eps * G / 2``."""
    return max(1, math.ceil(2.0 / eps))


def _prune(summary: pd.DataFrame, m: int) -> pd.DataFrame:
    if len(summary) <= m:
        return summary
    ranked = summary.sort_values(["_w", DEVICE], ascending=[False, True])
    return ranked.head(m).assign(_w=lambda kept: kept["_w"] - ranked["_w"].iloc[m])


def _combine(parts: list[pd.DataFrame]) -> pd.DataFrame:
    both = pd.concat(parts, ignore_index=True)
    return both.groupby(DEVICE, sort=False, as_index=False).agg({"_w": "sum", "_hs": "max", "_hd": "max"})


def _summarize(m: int, src: str, dst: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.DataFrame({DEVICE: pd.Series(dtype=object), "_w": pd.Series(dtype="int64"), "_hs": pd.Series(dtype=bool), "_hd": pd.Series(dtype=bool)})
        total = 0
        for pdf in batches:
            pdf = pdf[pdf[DEVICE].notna()]
            if pdf.empty:
                continue
            s = pdf[src].astype("Int64")
            d = pdf[dst].astype("Int64")
            batch = pd.DataFrame(
                {
                    DEVICE: pdf[DEVICE].to_numpy(),
                    "_w": (s.fillna(0) + d.fillna(0)).astype("int64").to_numpy(),
                    "_hs": s.notna().to_numpy(),
                    "_hd": d.notna().to_numpy(),
                }
            )
            total += int(batch["_w"].sum())
            summary = _prune(_combine([summary, batch]), m)
        # A row with a null device carries the partition's total weight.
        tail = pd.DataFrame({DEVICE: [None], "_w": [total], "_hs": [False], "_hd": [False]})
        yield pd.concat([summary, tail], ignore_index=True)

    return run


def misra_gries(flows: DataFrame, eps: float, src: str = "SrcPackets", dst: str = "DstPackets") -> tuple[DataFrame, DataFrame]:
    """``(summary, total)``: merged device counters ``(SrcDevice, _est, _hs, _hd)`` and ``(_g)``.

    One pass over ``flows``; per-partition summaries are merged by a group-by
    over at most ``m`` rows per partition, then pruned to ``m`` counters.
    """
    m = counters_for(eps)
    # Read by several small steps below; written once, so that ``flows`` is scanned once.
    partial = cut_lineage(partial_summaries(flows, eps, src, dst), "summaries")
    total = partial.where(F.col(DEVICE).isNull()).agg(F.sum("_w").alias("_g"))
    merged = (
        partial.where(F.col(DEVICE).isNotNull())
        .groupBy(DEVICE)
        .agg(F.sum("_w").alias("_w"), F.max("_hs").alias("_hs"), F.max("_hd").alias("_hd"))
    )
    return prune_summary(merged, m), total


def prune_summary(merged: DataFrame, m: int) -> DataFrame:
    """Keep the ``m`` largest counters, less the (m+1)-th largest count."""
    cut = (
        merged.orderBy(F.col("_w").desc())
        .limit(m + 1)
        .agg(F.when(F.count(F.lit(1)) > m, F.min("_w")).otherwise(F.lit(0)).alias("_cut"))
    )
    largest = merged.orderBy(F.col("_w").desc(), DEVICE).limit(m)
    pruned = largest.crossJoin(F.broadcast(cut)).withColumn("_w", F.col("_w") - F.col("_cut"))
    return pruned.select(DEVICE, F.col("_w").alias("_est"), "_hs", "_hd")


def _countable_weight(summary: DataFrame, total: DataFrame) -> DataFrame:
    """``(_g)``: total weight less the weight held by summarised devices whose total is null."""
    nulls = summary.where(~(F.col("_hs") & F.col("_hd"))).agg(F.coalesce(F.sum("_est"), F.lit(0)).alias("_n"))
    return total.crossJoin(nulls).select((F.col("_g") - F.col("_n")).alias("_g"))


def approx_heavy_hitters(flows: DataFrame, share: float, eps: float) -> DataFrame:
    """``(SrcDevice, TotalPackets)``: devices whose estimated total is at least ``(share - eps/2)`` of ``G``.

    ``G`` is the total weight less what the summary holds for devices with a
    null total; a null-total device evicted from the summary still counts, so
    ``G`` may be slightly high when such devices are many and heavy.
    """
    summary, total = misra_gries(flows, eps)
    thr = _countable_weight(summary, total).select((F.lit(float(share) - eps / 2.0) * F.col("_g")).alias("_thr"))
    return (
        summary.where(F.col("_hs") & F.col("_hd"))
        .crossJoin(F.broadcast(thr))
        .where(F.col("_est") >= F.col("_thr"))
        .select(DEVICE, F.col("_est").alias(PACKETS))
    )


def approx_top_k(flows: DataFrame, k: int, eps: float) -> DataFrame:
    """``(rank, SrcDevice, TotalPackets)``: the ``k`` largest estimated totals, ties by name."""
    summary, _ = misra_gries(flows, eps)
    order = [F.col("_est").desc(), F.col(DEVICE).asc()]
    head = summary.where(F.col("_hs") & F.col("_hd")).orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return head.select(rank.alias("rank"), DEVICE, F.col("_est").alias(PACKETS))


def partial_summaries(flows: DataFrame, eps: float, src: str = "SrcPackets", dst: str = "DstPackets") -> DataFrame:
    """Per-partition summaries in :data:`SUMMARY_SCHEMA`; the null-device rows carry total weight."""
    return flows.select(DEVICE, src, dst).mapInPandas(_summarize(counters_for(eps), src, dst), SUMMARY_SCHEMA)


def merge_summaries(parts: DataFrame, eps: float) -> DataFrame:
    """Merge summaries (and weight rows) into one pruned summary in the same schema."""
    m = counters_for(eps)
    weight = parts.where(F.col(DEVICE).isNull()).agg(F.coalesce(F.sum("_w"), F.lit(0)).alias("_w")).select(
        F.lit(None).cast("string").alias(DEVICE), "_w", F.lit(False).alias("_hs"), F.lit(False).alias("_hd")
    )
    merged = (
        parts.where(F.col(DEVICE).isNotNull())
        .groupBy(DEVICE)
        .agg(F.sum("_w").alias("_w"), F.max("_hs").alias("_hs"), F.max("_hd").alias("_hd"))
    )
    pruned = prune_summary(merged, m).select(DEVICE, F.col("_est").alias("_w"), "_hs", "_hd")
    return pruned.unionByName(weight)


def heavy_from_summary(summary: DataFrame, share: float, eps: float) -> DataFrame:
    """Heavy hitters from a merged summary that carries its weight row."""
    devices = summary.where(F.col(DEVICE).isNotNull()).select(DEVICE, F.col("_w").alias("_est"), "_hs", "_hd")
    weight = summary.where(F.col(DEVICE).isNull()).select(F.col("_w").alias("_g"))
    g = _countable_weight(devices, weight).select((F.lit(float(share) - eps / 2.0) * F.col("_g")).alias("_thr"))
    return (
        summary.where(F.col(DEVICE).isNotNull() & F.col("_hs") & F.col("_hd"))
        .crossJoin(F.broadcast(g))
        .where(F.col("_w") >= F.col("_thr"))
        .select(DEVICE, F.col("_w").alias(PACKETS))
    )
