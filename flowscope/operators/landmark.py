"""The running history ("landmark" windows): totals of all rows up to each tick.

Tick ``w`` covers rows ``n`` from 1 to ``slide*w + size``; nothing expires, so
every device seen so far competes at every tick, idle or not. Filling every
(tick, device) pair costs ticks x devices rows, which grows quadratically with
the input. This module never builds that table:

* The change log holds one row per (tick, device) with rows new at that tick,
  with the device's running total -- one row per new row at most.
* Per-tick statistics are running sums over the change log of three deltas:
  the device count, the total and the sum of squared totals (kept exact as
  DECIMAL), from which mean and population deviation follow.
* Each device's running total is constant between its changes. A question
  that is a per-tick threshold test (``total >= threshold(w)``) is answered by
  descending a tree of per-range lowest and highest thresholds (fan-out 32) for
  each constant stretch, visiting only ranges that the stretch passes in part.
  The answer is found as stretches and written out by tick last, so an idle
  device that stays in it costs nothing until then.
* Top-k finds its own thresholds: within a range of ticks, a total below the
  lowest ones of ``k`` devices cannot matter. Narrowing the ranges down to
  single ticks leaves the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.operators.ordinal import BROADCAST_ROWS, running_sums
from flowscope.operators.panes import tick_count
from flowscope.schema import DEVICE, PACKETS
from flowscope.session import cut_lineage

FANOUT = 32
TICK_BLOCK = 4096
# Most blocks in the unkeyed prefix sum over ticks.
MAX_TICK_BLOCKS = 65_536


def _bcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def first_tick(n, size: int, slide: int):
    """The first tick that covers row ``n``."""
    return F.when(n <= size, F.lit(0)).otherwise(F.ceil((n - F.lit(size)) / F.lit(slide))).cast("bigint")


def change_log(flows: DataFrame, rows: int, size: int = 100, slide: int = 10) -> tuple[DataFrame, int]:
    """``(w, SrcDevice, TotalPackets, _delta, _first)`` per tick and device with new rows.

    ``TotalPackets`` is the device's running total at tick ``w``; ``_delta`` the
    packets new at that tick; ``_first`` marks the device's first tick. Rows
    after the last tick count nowhere. Returns the log and the tick count.
    """
    ticks = tick_count(rows, size, slide)
    last_row = slide * (ticks - 1) + size if ticks > 0 else 0
    per_tick = tick_sums(flows.where(F.col("n") <= last_row), size, slide)
    return log_from_tick_sums(per_tick, ticks), ticks


def tick_sums(flows: DataFrame, size: int, slide: int, tick_offset: int = 0) -> DataFrame:
    """``(w, SrcDevice, _s, _d)``: packets of the rows new at each tick, per device.

    ``tick_offset`` is subtracted from every tick, to index a run of ticks from 0.
    """
    return (
        flows.where(F.col(DEVICE).isNotNull())
        .withColumn("w", first_tick(F.col("n"), size, slide) - F.lit(tick_offset))
        .groupBy("w", DEVICE)
        .agg(F.sum(F.col("SrcPackets").cast("bigint")).alias("_s"), F.sum(F.col("DstPackets").cast("bigint")).alias("_d"))
    )


def log_from_tick_sums(per_tick: DataFrame, ticks: int | None = None) -> DataFrame:
    """The change log from per-tick sums, in one keyed pass.

    Columns: ``w``, ``SrcDevice``, ``TotalPackets`` (running total), ``_delta``
    (packets new at ``w``), ``_first`` (the device's first tick) and ``_e``,
    the device's next change tick, else ``ticks``. Rows are split into blocks
    of TICK_BLOCK ticks per device, so a device active at every tick is spread
    over many tasks; sums and next ticks cross blocks through a small per-device
    table of block totals.
    """
    blocked = per_tick.withColumn("_blk", F.floor(F.col("w") / F.lit(TICK_BLOCK)).cast("bigint"))
    inner = Window.partitionBy(DEVICE, "_blk").orderBy("w")
    upto = inner.rowsBetween(Window.unboundedPreceding, 0)
    staged = (
        blocked.withColumn("_in_s", F.sum("_s").over(upto))
        .withColumn("_in_d", F.sum("_d").over(upto))
        .withColumn("_in_c", F.count(F.lit(1)).over(upto))
        .withColumn("_nx", F.lead("w").over(inner))
    )
    blocks = blocked.groupBy(DEVICE, "_blk").agg(
        F.sum("_s").alias("_bs"), F.sum("_d").alias("_bd"), F.count(F.lit(1)).alias("_bc"), F.min("w").alias("_fw")
    )
    outer = Window.partitionBy(DEVICE).orderBy("_blk")
    before = outer.rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.select(
        DEVICE,
        "_blk",
        F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_ps"),
        F.coalesce(F.sum("_bd").over(before), F.lit(0)).alias("_pd"),
        F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_pc"),
        F.lead("_fw").over(outer).alias("_nb"),
    )
    end = F.coalesce(F.col("_nx"), F.col("_nb"), F.lit(ticks).cast("bigint"))
    return staged.join(prior, [DEVICE, "_blk"]).select(
        "w",
        DEVICE,
        (F.col("_ps") + F.col("_in_s") + F.col("_pd") + F.col("_in_d")).alias(PACKETS),
        (F.col("_s") + F.col("_d")).alias("_delta"),
        (F.col("_pc") + F.col("_in_c") == 1).alias("_first"),
        end.alias("_e"),
    )


def cumulative_totals(log: DataFrame) -> DataFrame:
    """``(w, SrcDevice, TotalPackets)``: the log of changed running totals."""
    return log.select("w", DEVICE, PACKETS)


def landmark_stats(log: DataFrame, ticks: int) -> DataFrame:
    """``(w, total_packets, devices, mean_packets, stddev_packets)`` for every tick.

    Idle devices keep their totals and count. The squares are summed around the
    whole part of the mean, exactly, so nothing large is subtracted in floating
    point and equal totals give a deviation of exactly 0.
    """
    total = F.col(PACKETS).cast("decimal(19,0)")
    before = (F.col(PACKETS) - F.col("_delta")).cast("decimal(19,0)")
    deltas = log.groupBy("w").agg(
        F.sum("_delta").alias("_dt"),
        F.sum(F.col("_first").cast("bigint")).alias("_dn"),
        F.sum(total * total - before * before).alias("_dq"),
    )
    block = max(TICK_BLOCK, -(-ticks // MAX_TICK_BLOCKS))
    running = running_sums(deltas, [], "w", {"_G": "_dt", "_N": "_dn", "_Q": "_dq"}, block, ticks // block + 1)
    n, g = F.col("_N"), F.col("_G")
    whole, rest = F.expr("_G div _N").cast("decimal(19,0)"), g % n
    around = F.col("_Q") - whole * (g.cast("decimal(19,0)") + rest.cast("decimal(19,0)"))
    var = around.cast("double") / n - (rest / n) * (rest / n)
    return running.select(
        "w",
        g.cast("bigint").alias("total_packets"),
        n.cast("bigint").alias("devices"),
        (g / n).alias("mean_packets"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("stddev_packets"),
    )


def stretches(log: DataFrame) -> DataFrame:
    """``(SrcDevice, _a, _e, TotalPackets)``: ticks ``[_a, _e)`` over which a device's total is constant."""
    return log.select(DEVICE, F.col("w").alias("_a"), "_e", PACKETS)


def stretches_meeting_threshold(spans: DataFrame, thresholds: DataFrame, ticks: int, fanout: int = FANOUT) -> DataFrame:
    """``(SrcDevice, TotalPackets, _a, _e)``: the parts ``[_a, _e)`` of ``spans`` where ``total >= _thr(w)``.

    ``thresholds`` holds ``(w, _thr)`` for every tick. A tree over tick ranges has the
    lowest and the highest threshold of each: a stretch is dropped where it is below the
    first, kept in one piece where it reaches the second, and cut up further only between.
    """
    if ticks == 0:
        return spans.sparkSession.createDataFrame([], f"{DEVICE} string, {PACKETS} bigint, _a bigint, _e bigint")
    # One row per tick, read by every level of the tree: computed once.
    thresholds = cut_lineage(thresholds.select("w", "_thr"), "thresholds")
    levels = 1
    while fanout**levels < ticks:
        levels += 1
    total, node, kept = F.col(PACKETS), F.col("_node"), F.col("_kept")
    parts = spans.select(DEVICE, PACKETS, "_a", "_e", F.lit(False).alias("_kept"))
    for width in (fanout**level for level in reversed(range(levels))):
        # A range where a tick has no threshold is never kept in one piece.
        known = F.count("_thr") == F.least((node + 1) * width, F.lit(ticks)) - node * width
        table = thresholds.groupBy(F.floor(F.col("w") / width).alias("_node")).agg(F.min("_thr").alias("_min"), F.when(known, F.max("_thr")).alias("_max"))
        first, last = F.floor(F.col("_a") / width), F.floor((F.col("_e") - 1) / width)
        parts = parts.withColumn("_node", F.explode(F.sequence(first, F.when(kept, first).otherwise(last))))
        parts = parts.join(_bcast(table, ticks // width + 1), "_node", "left").where(kept | (total >= F.col("_min"))).select(
            DEVICE,
            PACKETS,
            F.when(kept, F.col("_a")).otherwise(F.greatest("_a", node * width)).alias("_a"),
            F.when(kept, F.col("_e")).otherwise(F.least("_e", (node + 1) * width)).alias("_e"),
            (kept | F.coalesce(total >= F.col("_max"), F.lit(False))).alias("_kept"),
        )
    return parts.drop("_kept")


def each_tick(spans: DataFrame, ticks: int) -> DataFrame:
    """``spans`` with a row for every tick ``w`` in ``[_a, _e)``.

    Long stretches are dealt out in pieces first, so no task writes one alone.
    """
    block = F.col("_blk")
    cut = spans.withColumn("_blk", F.explode(F.sequence(F.floor(F.col("_a") / TICK_BLOCK), F.floor((F.col("_e") - 1) / TICK_BLOCK))))
    dealt = cut.repartition(-(-ticks // (4 * TICK_BLOCK)) or 1, DEVICE, "_blk")
    first, last = F.greatest("_a", block * TICK_BLOCK), F.least("_e", (block + 1) * TICK_BLOCK) - 1
    return dealt.withColumn("w", F.explode(F.sequence(first, last))).drop("_a", "_e", "_blk")


def meeting_threshold(spans: DataFrame, thresholds: DataFrame, ticks: int, fanout: int = FANOUT) -> DataFrame:
    """``(w, SrcDevice, TotalPackets)`` for every tick ``w`` in a stretch with ``total >= _thr(w)``."""
    return each_tick(stretches_meeting_threshold(spans, thresholds, ticks, fanout), ticks).select("w", DEVICE, PACKETS)


def share_thresholds(stats: DataFrame, share: float) -> DataFrame:
    """``(w, _thr)``: ``share`` of all packets so far."""
    return stats.select("w", (F.lit(float(share)) * F.col("total_packets")).alias("_thr"))


def deviation_thresholds(stats: DataFrame, sigmas: float) -> DataFrame:
    """``(w, _thr)``: ``sigmas`` deviations above the mean running total."""
    return stats.select("w", (F.col("mean_packets") + F.lit(float(sigmas)) * F.col("stddev_packets")).alias("_thr"))


def landmark_heavy_hitters(spans: DataFrame, stats: DataFrame, ticks: int, share: float) -> DataFrame:
    """Per tick, devices whose running total is at least ``share`` of all packets so far."""
    return meeting_threshold(spans, share_thresholds(stats, share), ticks)


def landmark_outliers(spans: DataFrame, stats: DataFrame, ticks: int, sigmas: float) -> DataFrame:
    """Per tick, devices at least ``sigmas`` deviations above the mean running total (inclusive)."""
    return meeting_threshold(spans, deviation_thresholds(stats, sigmas), ticks)


def landmark_report(spans: DataFrame, stats: DataFrame, ticks: int, share: float, k: int, sigmas: float, by_tick: bool = True) -> DataFrame:
    """``(w, query, rank, SrcDevice, TotalPackets)``: the three answers per tick.

    An idle device can stay in an answer for most of the history. Without ``by_tick``
    it has one row for many ticks, ``first_w`` to ``last_w`` instead of ``w``.
    """
    asked = {"heavy_hitters": share_thresholds(stats, share), "outliers": deviation_thresholds(stats, sigmas)}
    found = [stretches_meeting_threshold(spans, thr, ticks).withColumn("query", F.lit(query)) for query, thr in asked.items()]
    found = found[0].unionByName(found[1]).withColumn("rank", F.lit(None).cast("int"))
    top = landmark_top_k(spans, ticks, k).withColumn("query", F.lit("top_k"))
    columns = ["query", "rank", DEVICE, PACKETS]
    if by_tick:
        return each_tick(found, ticks).select("w", *columns).unionByName(top.select("w", *columns))
    top = top.select(F.col("w").alias("first_w"), F.col("w").alias("last_w"), *columns)
    return found.select(F.col("_a").alias("first_w"), (F.col("_e") - 1).alias("last_w"), *columns).unionByName(top)


def narrowed_stretches(spans: DataFrame, ticks: int, width: int, k: int) -> DataFrame:
    """``spans`` cut at multiples of ``width`` ticks, without those that cannot be in a top ``k``.

    A device that has a total throughout a range of ``width`` ticks has at least its
    lowest one there. What comes after the ``k``-th largest of these lowest totals
    (ties by name) has ``k`` devices before it at every tick of the range. Only one
    row for each range and device is dealt out to find it, never the stretches.
    """
    node, total = F.col("_node"), F.col(PACKETS)
    low, high = node * width, F.least((node + 1) * width, F.lit(ticks))
    cut = spans.withColumn("_node", F.explode(F.sequence(F.floor(F.col("_a") / width), F.floor((F.col("_e") - 1) / width))))
    cut = cut.select("_node", DEVICE, PACKETS, F.greatest("_a", low).alias("_a"), F.least("_e", high).alias("_e"))
    lowest = cut.groupBy("_node", DEVICE).agg(F.min(PACKETS).alias("_least"), F.sum(F.col("_e") - F.col("_a")).alias("_known"))
    order = Window.partitionBy("_node").orderBy(F.col("_least").desc(), F.col(DEVICE))
    last = lowest.where(F.col("_known") == high - low).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == k)
    last = _bcast(last.select("_node", "_least", F.col(DEVICE).alias("_name")), ticks // width + 1)
    before = F.col("_least").isNull() | (total > F.col("_least")) | ((total == F.col("_least")) & (F.col(DEVICE) <= F.col("_name")))
    return cut.join(last, "_node", "left").where(before).select("_node", DEVICE, PACKETS, "_a", "_e")


def landmark_top_k(spans: DataFrame, ticks: int, k: int, fanout: int = FANOUT) -> DataFrame:
    """``(w, rank, SrcDevice, TotalPackets)``: the ``k`` largest running totals per tick.

    Ranges of ticks are narrowed by ``fanout`` at a time. A stretch begins and
    ends in at most two ranges of each width, and at most ``k`` others stay in a
    range, so the work grows with stretches and ticks, not with their product.
    """
    width = 1
    while width * fanout < ticks:
        width *= fanout
    rows = spans.where(F.col(PACKETS).isNotNull())
    while width > 1:
        # Read twice by the next turn, so written once.
        rows = cut_lineage(narrowed_stretches(rows, ticks, width, k), "narrowed")
        width //= fanout
    each = rows.select(F.explode(F.sequence(F.col("_a"), F.col("_e") - 1)).alias("w"), DEVICE, PACKETS)
    order = Window.partitionBy("w").orderBy(F.col(PACKETS).desc(), F.col(DEVICE))
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("w", "rank", DEVICE, PACKETS)
