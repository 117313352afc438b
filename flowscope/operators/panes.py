"""Sliding windows built from panes ("No Pane, No Gain", Li et al., 2005).

A window of length ``size`` advancing by ``slide`` is a union of panes of
``g = gcd(size, slide)`` units. Rows are dealt out once, by blocks of
neighbouring windows. Within a block they are first summed per (pane, device),
and each pane sum is then added to the ``size / g`` windows that contain it. The
fan-out applies to pane sums, never to raw rows, and never crosses the network.

The ``*_windows`` functions keep the column ``block``. Questions asked by
``block`` and window are answered where the window already is; the ``*_totals``
functions return the same rows without it.

Two kinds of windows use this: count-based windows over the arrival ordinal
``n`` (tick ``w`` covers ``n`` from ``slide*w + 1`` to ``slide*w + size``, only
full windows) and event-time windows over ``Time`` (the window starting at
``s``, a multiple of ``slide``, covers ``Time`` from ``s`` to ``s + size - 1``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.operators.ordinal import SMALL_BLOCK
from flowscope.schema import DEVICE, PACKETS

# About as many sums of a window and device are made by one task.
WINDOW_ROWS = 1_000_000
# Tasks that a feed of some size is dealt out to at least.
MIN_TASKS = 32


def tick_count(rows: int, size: int, slide: int) -> int:
    """Number of full count-based windows over ``rows`` rows."""
    return (rows - size) // slide + 1 if rows >= size else 0


def _floor_div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("bigint")


def _windows_of_pane(g: int, size: int, slide: int) -> tuple[Column, Column]:
    """First and last window index whose range contains pane ``_p`` of ``g`` units."""
    start = F.col("_p") * F.lit(g)
    first = F.ceil((start + F.lit(g - size)) / F.lit(slide)).cast("bigint")
    last = _floor_div(start, slide)
    return first, last


def _window_sums(flows: DataFrame, rows: int, g: int, unit: Column, kinds: Sequence[Column], fan_out: int, src: str, dst: str, out: str) -> DataFrame:
    """``(block, kind, w, SrcDevice, out)``: sums over the windows that contain each row.

    ``unit`` is a row's place, counted from 0, and each of ``kinds`` is ``(kind, first,
    last)``, the windows that contain pane ``_p``. A single kind is not named. A pane reaches at most
    ``fan_out`` windows of a kind. ``rows`` sets the number of tasks, so that what
    one has to hold doesn't grow with the input.
    """
    width = 8 * fan_out
    parts = max(1, min(MIN_TASKS, math.ceil(rows / SMALL_BLOCK)), math.ceil(rows * fan_out / WINDOW_ROWS))
    named = flows.where(F.col(DEVICE).isNotNull()).select(DEVICE, _floor_div(unit, g).alias("_p"), F.col(src).cast("bigint").alias("_s"), F.col(dst).cast("bigint").alias("_d"))
    reached = F.filter(F.array(*kinds), lambda k: k["first"] <= k["last"])
    blocks = F.flatten(F.transform(reached, lambda k: F.sequence(_floor_div(k["first"], width), _floor_div(k["last"], width))))
    dealt = named.withColumn("block", F.explode(F.array_distinct(blocks))).repartition(parts, "block")
    panes = dealt.groupBy("block", "_p", DEVICE).agg(F.sum("_s").alias("_s"), F.sum("_d").alias("_d"))
    low, high = F.col("block") * width, F.col("block") * width + (width - 1)
    first, last = F.greatest("_kind.first", low), F.least("_kind.last", high)
    inside = panes.select("block", DEVICE, "_s", "_d", F.explode(F.array(*kinds)).alias("_kind")).where(first <= last)
    window = ["block", "kind", "w"] if len(kinds) > 1 else ["block", "w"]
    spread = inside.select("block", "_kind.kind", DEVICE, "_s", "_d", F.explode(F.sequence(first, last)).alias("w"))
    return spread.groupBy(*window, DEVICE).agg((F.sum("_s") + F.sum("_d")).alias(out))


def _kind(name: str, first: Column, last: Column) -> Column:
    return F.struct(F.lit(name).alias("kind"), first.cast("bigint").alias("first"), last.cast("bigint").alias("last"))


def sliding_windows(
    flows: DataFrame,
    rows: int,
    size: int = 100,
    slide: int = 10,
    src: str = "SrcPackets",
    dst: str = "DstPackets",
    out: str = PACKETS,
    first_tick: int = 0,
) -> DataFrame:
    """:func:`sliding_totals` with the ``block`` of each window."""
    ticks = tick_count(rows, size, slide)
    if ticks <= first_tick:
        return flows.sparkSession.createDataFrame([], f"block bigint, w bigint, {DEVICE} string, {out} bigint")
    g = math.gcd(size, slide)
    last_row = slide * (ticks - 1) + size
    window_rows = (F.col("n") <= last_row) & (F.col("n") > slide * first_tick)
    first, last = _windows_of_pane(g, size, slide)
    kinds = [_kind("", F.greatest(first, F.lit(first_tick)), F.least(last, F.lit(ticks - 1)))]
    return _window_sums(flows.where(window_rows), last_row - slide * first_tick, g, F.col("n") - 1, kinds, math.ceil(size / slide), src, dst, out)


def sliding_totals(
    flows: DataFrame,
    rows: int,
    size: int = 100,
    slide: int = 10,
    src: str = "SrcPackets",
    dst: str = "DstPackets",
    out: str = PACKETS,
    first_tick: int = 0,
) -> DataFrame:
    """``(w, SrcDevice, out)`` per count-based window and device present in it.

    ``flows`` carries the gap-free ordinal ``n`` and ``rows`` is its largest
    value. Only ticks from ``first_tick`` on are produced, so ``flows`` needs
    rows from ``n = slide*first_tick + 1`` on.
    """
    return sliding_windows(flows, rows, size, slide, src, dst, out, first_tick).drop("block")


def sliding_windows_by_size(flows: DataFrame, rows: int, sizes: Sequence[int], slide: int = 10) -> DataFrame:
    """:func:`sliding_totals_by_size` with the ``block`` of each window."""
    g = math.gcd(slide, *sizes)

    def windows(size: int) -> Column:
        first, last = _windows_of_pane(g, size, slide)
        return _kind(str(size), F.greatest(first, F.lit(0)), F.least(last, F.lit(tick_count(rows, size, slide) - 1)))

    fan_out = math.ceil(sum(sizes) / slide)
    sums = _window_sums(flows, rows, g, F.col("n") - 1, [*map(windows, sizes)], fan_out, "SrcPackets", "DstPackets", PACKETS)
    return sums.withColumnRenamed("kind", "window_size") if len(sizes) > 1 else sums.withColumn("window_size", F.lit(str(sizes[0])))


def sliding_totals_by_size(flows: DataFrame, rows: int, sizes: Sequence[int], slide: int = 10) -> DataFrame:
    """``(window_size, w, SrcDevice, TotalPackets)``: the sliding totals for several sizes.

    ``flows`` is read once: panes that divide every window serve all sizes.
    ``window_size`` is text.
    """
    return sliding_windows_by_size(flows, rows, sizes, slide).drop("block")


def event_time_windows(
    flows: DataFrame,
    size: int = 100,
    slide: int = 10,
    time_col: str = "Time",
    src: str = "SrcPackets",
    dst: str = "DstPackets",
    out: str = PACKETS,
) -> DataFrame:
    """:func:`event_time_totals` with the ``block`` of each window."""
    g = math.gcd(size, slide)
    kinds = [_kind("", *_windows_of_pane(g, size, slide))]
    placed = flows.where(F.col(time_col).isNotNull())
    sums = _window_sums(placed, flows.count(), g, F.col(time_col), kinds, math.ceil(size / slide), src, dst, out)
    return sums.select("block", (F.col("w") * F.lit(slide)).cast("int").alias("window_start"), DEVICE, out)


def event_time_totals(
    flows: DataFrame,
    size: int = 100,
    slide: int = 10,
    time_col: str = "Time",
    src: str = "SrcPackets",
    dst: str = "DstPackets",
    out: str = PACKETS,
) -> DataFrame:
    """``(window_start, SrcDevice, out)`` per time window with at least one row of the device.

    Windows start at every multiple of ``slide`` (negative starts included);
    each row lies in ``size / slide`` windows when ``slide`` divides ``size``.
    """
    return event_time_windows(flows, size, slide, time_col, src, dst, out).drop("block")
