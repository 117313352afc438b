"""The three questions asked of device totals, for any grouping.

heavy hitters: totals at least a share ``H`` of the group's grand total.
top-k: the ``k`` largest totals, ties broken by device name in byte order.
outliers: totals more than (or at least, when inclusive) ``X`` population
standard deviations above the group's mean total.

With no ``by`` keys the group statistics are a one-row table, broadcast into
the filter. With ``by`` keys (a window or tick) they are computed beside the
group's totals, which are read and dealt out once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.schema import DEVICE, PACKETS


def _with_statistics(totals: DataFrame, by: Sequence[str], **statistics: Column) -> DataFrame:
    """``totals`` with aggregates of each row's whole group."""
    if by:
        group = Window.partitionBy(*by)
        return totals.select("*", *(c.over(group).alias(name) for name, c in statistics.items()))
    return totals.crossJoin(F.broadcast(totals.agg(*(c.alias(name) for name, c in statistics.items()))))


def heavy_hitters(
    totals: DataFrame, share: float, by: Sequence[str] = (), value: str = PACKETS, all_when_zero: bool = False
) -> DataFrame:
    """Devices whose total is at least ``share`` of the group's grand total.

    With ``all_when_zero``, a group whose grand total is 0 returns every
    device with a total (signed counts can cancel out).
    """
    known = _with_statistics(totals, by, _sum=F.sum(value))
    return known.where(_is_heavy(share, value, all_when_zero)).select(*by, DEVICE, value)


def _is_heavy(share: float, value: str, all_when_zero: bool) -> Column:
    """The test of :func:`heavy_hitters`, given the group's ``_sum``."""
    test = F.col(value) >= F.lit(float(share)) * F.col("_sum")
    if all_when_zero:
        test = test | (F.col(value).isNotNull() & (F.col("_sum") == 0))
    return test


def outliers(
    totals: DataFrame,
    sigmas: float,
    by: Sequence[str] = (),
    inclusive: bool = False,
    value: str = PACKETS,
) -> DataFrame:
    """Devices above mean + sigmas * population deviation (``>=`` when inclusive).

    Equal totals are their own threshold exactly, whatever rounding would make of it.
    """
    known = _with_statistics(totals, by, **_spread(value))
    return known.where(_is_outlier(sigmas, value, inclusive)).select(*by, DEVICE, value)


def _spread(value: str) -> dict[str, Column]:
    """What :func:`_is_outlier` has to know of a group."""
    return {"_sum": F.sum(value), "_n": F.count(value), "_sd": F.stddev_pop(value), "_least": F.min(value), "_most": F.max(value)}


def _is_outlier(sigmas: float, value: str, inclusive: bool) -> Column:
    """The test of :func:`outliers`, given the group's statistics."""
    same = F.when(F.col("_least") == F.col("_most"), F.col("_least").cast("double"))
    threshold = F.coalesce(same, F.col("_sum") / F.col("_n") + F.lit(float(sigmas)) * F.col("_sd"))
    return F.col(value) >= threshold if inclusive else F.col(value) > threshold


def ranking(value: str = PACKETS) -> list[Column]:
    """Largest total first, null totals last, ties by device name in byte order."""
    return [F.col(value).desc_nulls_last(), F.col(DEVICE).asc()]


def top_k(totals: DataFrame, k: int, by: Sequence[str] = (), value: str = PACKETS) -> DataFrame:
    """``(*by, rank, SrcDevice, value)`` for the first ``k`` devices of each group.

    Without keys this is a take-ordered (a bounded top-k heap per task); with
    keys it is a per-group ``row_number`` that Spark plans as a group limit.
    """
    order = ranking(value)
    if not by:
        head = totals.orderBy(*order).limit(k)
        rank = F.row_number().over(Window.orderBy(*order)).cast("int")
        return head.select(rank.alias("rank"), DEVICE, value)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("int")
    return totals.withColumn("rank", rank).where(F.col("rank") <= k).select(*by, "rank", DEVICE, value)


def report(
    totals: DataFrame,
    share: float,
    k: int,
    sigmas: float,
    inclusive: bool = False,
    by: Sequence[str] = (),
    value: str = PACKETS,
) -> DataFrame:
    """The three answers in one table: ``(*by, query, rank, SrcDevice, value)``.

    ``rank`` is set for top_k rows and null for the others.
    """
    null_rank = F.lit(None).cast("int").alias("rank")
    hh = heavy_hitters(totals, share, by, value).select(*by, F.lit("heavy_hitters").alias("query"), null_rank, DEVICE, value)
    tk = top_k(totals, k, by, value).select(*by, F.lit("top_k").alias("query"), "rank", DEVICE, value)
    out = outliers(totals, sigmas, by, inclusive, value).select(
        *by, F.lit("outliers").alias("query"), null_rank, DEVICE, value
    )
    return hh.unionByName(tk).unionByName(out)


def window_report(totals: DataFrame, share: float, k: int, sigmas: float, by: Sequence[str], value: str = PACKETS) -> DataFrame:
    """The monitor's three answers for many small groups, such as sliding windows, in one pass.

    The same columns as :func:`report`. Outliers are inclusive, and a group whose
    grand total is 0 has all its devices with a total as heavy hitters.
    """
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*ranking(value))).cast("int")
    known = _with_statistics(totals.withColumn("_place", place), by, **_spread(value))
    unranked = F.lit(None).cast("int")
    asked = [
        ("heavy_hitters", unranked, _is_heavy(share, value, all_when_zero=True)),
        ("top_k", F.col("_place"), F.col("_place") <= k),
        ("outliers", unranked, _is_outlier(sigmas, value, inclusive=True)),
    ]
    answers = F.array(*(F.when(test, F.struct(F.lit(query).alias("query"), rank.alias("rank"))) for query, rank, test in asked))
    named = known.where(asked[0][2] | asked[1][2] | asked[2][2]).select(*by, DEVICE, value, F.explode(answers).alias("_answer"))
    return named.where(F.col("_answer").isNotNull()).select(*by, "_answer.query", "_answer.rank", DEVICE, value)
