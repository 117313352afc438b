"""Load shedding: a systematic sample of the feed and a reservoir of accepted rows.

Systematic: keep every ``every``-th message by arrival position, counted
before validation, so a rejected message still uses up its turn.

Reservoir (Algorithm R, Vitter 1985): the first ``size`` rows fill the slots;
row ``n > size`` draws ``j`` uniformly from ``[0, n - 1]`` and replaces slot
``j`` when ``j < size``. Every draw is independent and the last write to a slot
wins, so the reservoir is the latest row per slot among rows whose draw hits a
slot -- a filter and one small aggregate, with no sequential scan. The draw is
a seeded 64-bit hash of ``n``, so the sample depends only on the seed and the
numbered input, never on partitioning. About ``size * (1 + ln(N / size))`` rows
pass the filter, so the aggregate stays small at any input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.operators.ordinal import with_ordinal
from flowscope.schema import REASONS
from flowscope.sources.messages import classify, typed_fields


def systematic_sample(messages: DataFrame, every: int = 2, rows_per_block: int = 1 << 20) -> DataFrame:
    """``(seq, m, *flow)``: accepted messages whose position ``m`` among all messages is a multiple of ``every``."""
    positioned, _ = with_ordinal(messages, "seq", "m", rows_per_block)
    kept = classify(positioned.where(F.col("m") % every == 0)).where(F.col("reason") == REASONS[3])
    return kept.select("seq", "m", *typed_fields(F.col("_parts")))


def reservoir_draw(n: Column, size: int, seed: int) -> Column:
    """The slot row ``n`` writes to: ``n - 1`` while filling, else a seeded draw in ``[0, n - 1]``."""
    draw = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), n), n)
    return F.when(n <= size, n - 1).otherwise(draw)


def reservoir_sample(flows: DataFrame, size: int = 10_000, seed: int = 42) -> DataFrame:
    """``min(size, N)`` accepted rows chosen uniformly without replacement.

    ``flows`` must carry the gap-free ordinal ``n``. Returns the same columns.
    """
    cols = flows.columns
    hits = flows.withColumn("_slot", reservoir_draw(F.col("n"), size, seed)).where(F.col("_slot") < size)
    latest = hits.groupBy("_slot").agg(F.max_by(F.struct(*cols), F.col("n")).alias("_row"))
    return latest.select("_row.*")


__all__ = ["reservoir_draw", "reservoir_sample", "systematic_sample"]
