"""Which settings of the three questions a device answers to, all in one pass.

Asking each question anew for every threshold would read the totals once per
setting. Here the statistics of a group are computed once, and each total gets
a bit for every setting under which its device answers. Counts over many groups
are then counts over a few distinct bit patterns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.operators.answers import ranking
from flowscope.schema import DEVICE, PACKETS
from flowscope.session import cut_lineage


@dataclass(frozen=True)
class Settings:
    """Shares of heavy hitters, sizes of top-k, and deviations of (inclusive) outliers."""

    shares: tuple[float, ...]
    ks: tuple[int, ...]
    sigmas: tuple[float, ...]

    def all(self) -> list[tuple[str, float, int]]:
        """(query, setting, its bit) for each."""
        named = [("heavy_hitters", self.shares), ("top_k", self.ks), ("outliers", self.sigmas)]
        return [(query, float(s), 1 << i) for i, (query, s) in enumerate((q, s) for q, found in named for s in found)]


def answering(totals: DataFrame, settings: Settings, by: Sequence[str]) -> DataFrame:
    """``totals`` with ``answers``, the bits of the settings under which the device answers.

    Groups must be small, like windows of a fixed number of rows: each is
    sorted in one task. A group whose grand total is 0 has all its devices as
    heavy hitters, and one of equal totals all as outliers.
    """
    group, total = Window.partitionBy(*by), F.col(PACKETS)
    known = totals.select(
        "*",
        F.sum(total).over(group).alias("_g"),
        F.count(total).over(group).alias("_n"),
        F.stddev_pop(total).over(group).alias("_sd"),
        (F.min(total).over(group) == F.max(total).over(group)).alias("_same"),
        F.row_number().over(group.orderBy(*ranking())).alias("_place"),
    )

    def test(query: str, setting: float) -> Column:
        if query == "heavy_hitters":
            return (total >= F.lit(setting) * F.col("_g")) | (total.isNotNull() & (F.col("_g") == 0))
        if query == "top_k":
            return F.col("_place") <= setting
        return total.isNotNull() & (F.col("_same") | (total >= F.col("_g") / F.col("_n") + F.lit(setting) * F.col("_sd")))

    bits = [F.when(test(query, setting), F.lit(bit).cast("bigint")).otherwise(0) for query, setting, bit in settings.all()]
    return known.withColumn("answers", sum(bits[1:], bits[0])).drop("_g", "_n", "_sd", "_same", "_place")


def settings_report(totals: DataFrame, settings: Settings, groups: dict[str, int], by: Sequence[str] = ("kind", "w")) -> DataFrame:
    """How much each setting would report over all ticks of each kind of window.

    ``totals`` has ``(kind, w, SrcDevice, TotalPackets, answers)``; ``groups`` names
    every kind with its number of ticks, and ``by`` the columns that tell windows
    apart. Returns ``(kind, query, setting, answers, devices, quiet_ticks)``:
    answering devices summed over the ticks, distinct ones, and ticks without any.

    Rows are counted by device and bit pattern before anything is written or sent;
    the first row of each window also carries ``loud``, the bits of the whole window.
    """
    spark, window = totals.sparkSession, Window.partitionBy(*by)
    loud = F.when(F.row_number().over(window.orderBy(*ranking())) == 1, F.bit_or("answers").over(window))
    marked = totals.withColumn("loud", loud).groupBy("kind", DEVICE, "answers", "loud").agg(F.count("*").alias("n"))
    marked = cut_lineage(marked, "patterns")
    devices = marked.groupBy("kind", DEVICE).agg(F.bit_or("answers").alias("answers")).withColumn("n", F.lit(1))
    windows = marked.where("loud IS NOT NULL").select("kind", F.col("loud").alias("answers"), "n")
    counted = [("answers", marked), ("devices", devices), ("loud", windows)]
    patterns = [df.groupBy("kind", "answers").agg(F.sum("n").alias("n")).withColumn("what", F.lit(what)) for what, df in counted]
    patterns = patterns[0].unionByName(patterns[1]).unionByName(patterns[2])
    bits = F.array(*(F.lit(bit).cast("bigint") for _, _, bit in settings.all()))
    found = patterns.select("kind", "what", "n", F.explode(F.filter(bits, lambda b: F.col("answers").bitwiseAND(b) != 0)).alias("bit"))
    sums = found.groupBy("kind", "bit").agg(*(F.sum(F.when(F.col("what") == what, F.col("n"))).alias(what) for what, _ in counted))
    every = [(kind, ticks, query, setting, bit) for kind, ticks in groups.items() for query, setting, bit in settings.all()]
    rows = spark.createDataFrame(every, "kind string, ticks bigint, query string, setting double, bit bigint")
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return rows.join(sums, ["kind", "bit"], "left").select("kind", "query", "setting", none("answers"), none("devices"), (F.col("ticks") - F.coalesce("loud", F.lit(0))).alias("quiet_ticks"))
