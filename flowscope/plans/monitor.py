"""The live monitor's questions over the stored feed, in batch.

Every ``slide`` accepted rows the monitor asks heavy hitters, top-k and
(inclusive) outliers of two scopes: the last ``size`` rows (sliding) and all
rows so far (cumulative). Answers carry the tick ``w``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.operators import answers, landmark
from flowscope.operators.alerts import alert_log
from flowscope.operators.panes import sliding_windows, sliding_windows_by_size, tick_count
from flowscope.operators.settings import Settings, answering, settings_report
from flowscope.operators.totals import traffic_stats
from flowscope.plans.tables import flow_messages
from flowscope.schema import BYTES, DEVICE, PACKETS
from flowscope.session import cut_lineage
from flowscope.sources.messages import accepted_flows

# Monitor settings: window size and slide in rows, share, k and sigmas.
SIZE = 100
SLIDE = 10
SHARE = 0.1
K = 3
SIGMAS = 2.0
# What tells sliding windows apart where they are summed.
WINDOW = ["block", "w"]
# What the monitor lets its user choose from.
SIZES = (100, 300, 500)
CHOICES = Settings(tuple(i / 10 for i in range(11)), tuple(range(1, 6)), tuple(map(float, range(11))))


class Monitor:
    """The two scopes of the monitor over one numbered flow table."""

    def __init__(self, flows: DataFrame, rows: int, size: int = SIZE, slide: int = SLIDE):
        self.flows, self.rows, self.size, self.slide = flows, rows, size, slide
        self._log = None
        self._spans_df = None
        self._stats_df = None

    # sliding scope
    def _sliding_windows(self) -> DataFrame:
        return sliding_windows(self.flows, self.rows, self.size, self.slide)

    def sliding_totals(self) -> DataFrame:
        return self._sliding_windows().drop("block")

    def sliding_stats(self) -> DataFrame:
        return traffic_stats(self._sliding_windows(), WINDOW).drop("block")

    def sliding_heavy_hitters(self, share: float = SHARE) -> DataFrame:
        return answers.heavy_hitters(self._sliding_windows(), share, WINDOW, all_when_zero=True).drop("block")

    def sliding_top_k(self, k: int = K) -> DataFrame:
        return answers.top_k(self._sliding_windows(), k, WINDOW).drop("block")

    def sliding_outliers(self, sigmas: float = SIGMAS) -> DataFrame:
        return answers.outliers(self._sliding_windows(), sigmas, WINDOW, inclusive=True).drop("block")

    # cumulative scope
    def log(self) -> tuple[DataFrame, int]:
        """The change log, materialised once: every cumulative answer reads it."""
        if self._log is None:
            log, ticks = landmark.change_log(self.flows, self.rows, self.size, self.slide)
            self._log = (cut_lineage(log), ticks)
        return self._log

    def cumulative_totals(self) -> DataFrame:
        return landmark.cumulative_totals(self.log()[0])

    def cumulative_stats(self) -> DataFrame:
        if self._stats_df is not None:
            return self._stats_df
        log, ticks = self.log()
        return landmark.landmark_stats(log, ticks)

    def _spans(self) -> DataFrame:
        if self._spans_df is None:
            log, _ = self.log()
            self._spans_df = landmark.stretches(log)
        return self._spans_df

    def cumulative_heavy_hitters(self, share: float = SHARE) -> DataFrame:
        _, ticks = self.log()
        return landmark.landmark_heavy_hitters(self._spans(), self.cumulative_stats(), ticks, share)

    def cumulative_top_k(self, k: int = K) -> DataFrame:
        _, ticks = self.log()
        return landmark.landmark_top_k(self._spans(), ticks, k)

    def cumulative_outliers(self, sigmas: float = SIGMAS) -> DataFrame:
        _, ticks = self.log()
        return landmark.landmark_outliers(self._spans(), self.cumulative_stats(), ticks, sigmas)

    def report(self, share: float = SHARE, k: int = K, sigmas: float = SIGMAS, by_tick: bool = True) -> DataFrame:
        """``(w, scope, query, rank, SrcDevice, TotalPackets)``: the six answers side by side.

        Without ``by_tick``, an answer that holds unchanged for several ticks is one
        row, with ``first_w`` and ``last_w`` in place of ``w``. The per-tick
        statistics, read by several answers, are written once first.
        """
        _, ticks = self.log()
        self._stats_df = cut_lineage(self.cumulative_stats(), "tick_stats")
        sliding = answers.window_report(self._sliding_windows(), share, k, sigmas, WINDOW)
        cumulative = landmark.landmark_report(self._spans(), self._stats_df, ticks, share, k, sigmas, by_tick)
        at = ["w"] if by_tick else ["first_w", "last_w"]
        if not by_tick:
            sliding = sliding.withColumns({name: F.col("w") for name in at})
        scopes = [df.select(*at, F.lit(scope).alias("scope"), "query", "rank", DEVICE, PACKETS) for scope, df in (("sliding", sliding), ("cumulative", cumulative))]
        return scopes[0].unionByName(scopes[1])


def monitor_of(spark: SparkSession, folder: str, size: int = SIZE, slide: int = SLIDE) -> Monitor:
    flows, rows = accepted_flows(flow_messages(spark, folder), columns=[DEVICE, "SrcPackets", "DstPackets"])
    return Monitor(flows, rows, size, slide)


# --- by folder of tables -----------------------------------------------------


def sliding_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Packets per device in each window of the last 100 accepted rows, every 10 rows."""
    return monitor_of(spark, folder).sliding_totals()


def sliding_traffic_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Grand total, device count, mean and deviation of each sliding window."""
    return monitor_of(spark, folder).sliding_stats()


def sliding_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Devices with at least a tenth of each sliding window's packets."""
    return monitor_of(spark, folder).sliding_heavy_hitters()


def sliding_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 devices of each sliding window."""
    return monitor_of(spark, folder).sliding_top_k()


def sliding_bandwidth_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 devices by bytes of each sliding window."""
    flows, rows = accepted_flows(flow_messages(spark, folder), columns=[DEVICE, "SrcBytes", "DstBytes"])
    totals = sliding_windows(flows, rows, SIZE, SLIDE, "SrcBytes", "DstBytes", BYTES)
    return answers.top_k(totals, K, WINDOW, BYTES).drop("block")


def sliding_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Devices at least two deviations above each sliding window's mean."""
    return monitor_of(spark, folder).sliding_outliers()


def cumulative_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running device totals at each tick, logged when they change."""
    return monitor_of(spark, folder).cumulative_totals()


def cumulative_traffic_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Grand total, device count, mean and deviation of running totals per tick."""
    return monitor_of(spark, folder).cumulative_stats()


def cumulative_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Devices with at least a tenth of all packets so far, per tick."""
    return monitor_of(spark, folder).cumulative_heavy_hitters()


def cumulative_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 devices by running total, per tick."""
    return monitor_of(spark, folder).cumulative_top_k()


def cumulative_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Devices at least two deviations above the mean running total, per tick."""
    return monitor_of(spark, folder).cumulative_outliers()


def monitor_report(spark: SparkSession, folder: str) -> DataFrame:
    """The six monitor answers per tick, written as a table and read back."""
    from flowscope.session import scratch_path
    from flowscope.sources.sinks import write_table

    out = scratch_path(spark, "monitor_report")
    write_table(monitor_of(spark, folder).report(), out)
    return spark.read.parquet(out)


def monitor_settings_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """How much each window size and threshold on offer would report over the whole feed."""
    monitor = monitor_of(spark, folder)
    totals = sliding_windows_by_size(monitor.flows, monitor.rows, SIZES, SLIDE).withColumnRenamed("window_size", "kind")
    windows = ["block", "kind", "w"]
    ticks = {str(size): tick_count(monitor.rows, size, SLIDE) for size in SIZES}
    report = settings_report(answering(totals, CHOICES, windows), CHOICES, ticks, windows)
    return report.select(F.col("kind").cast("int").alias("window_size"), "query", "setting", "answers", "devices", "quiet_ticks")


def monitor_alert_log(spark: SparkSession, folder: str) -> DataFrame:
    """The monitor's answers as alerts, one for each unbroken run of ticks; written as a table."""
    from flowscope.session import scratch_path
    from flowscope.sources.sinks import write_table

    out = scratch_path(spark, "alert_log")
    write_table(alert_log(monitor_of(spark, folder).report(by_tick=False)), out)
    return spark.read.parquet(out)
