"""Streaming jobs over the message feed, each a :class:`FeedJob`.

Every job keeps only bounded or per-device state between micro-batches:

* :class:`IngestJob` -- accepted flows and a quarantine of rejects; no state.
* :class:`SystematicJob` -- every ``every``-th message; no state beyond counters.
* :class:`ReservoirJob` -- the reservoir itself, at most ``size`` rows.
* :class:`SlidingJob` -- the tail of accepted rows still needed by open
  windows, at most ``size + slide`` rows; closed windows are written once.
* :class:`TotalsJob` -- one running total per device; optionally the report.
* :class:`ApproxJob` -- a Misra-Gries summary of at most ``2/eps`` counters.
* :class:`HistoryJob` -- rows since the last closed tick and one running total
  per device; each closed tick's changed totals are written once.
* :class:`MonitorJob` -- the same with the rows that open windows still need;
  each closed tick's six answers are written once.
* :class:`EventTimeJob` -- sums of the rows within the allowed lateness; the
  totals of changed windows are written in each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.operators import answers, approx, landmark
from flowscope.operators.panes import event_time_totals, sliding_totals, sliding_windows, tick_count
from flowscope.operators.sampling import reservoir_draw
from flowscope.operators.totals import device_totals
from flowscope.schema import DEVICE, FLOW_COLUMNS, PACKETS
from flowscope.streaming.engine import FLOW_ROW, FeedJob

TOTALS_ROW = f"{DEVICE} string, {PACKETS} bigint"
OPEN_ROW = f"Time int, {DEVICE} string, SrcPackets bigint, DstPackets bigint"
REPORT_ROW = f"w bigint, scope string, query string, rank int, {TOTALS_ROW}"


class IngestJob(FeedJob):
    """Accepted flows (``accepted``) and rejected messages (``quarantine``)."""

    quarantine = True

    def process(self, spark, batch_id, checked, numbered, before, after):
        self.write(numbered.select("seq", "n", *FLOW_COLUMNS), "accepted", batch_id)


class SystematicJob(FeedJob):
    """Accepted messages whose position among all messages is a multiple of ``every``."""

    numbers_messages = True
    numbers_accepted = False

    def __init__(self, output: str, every: int = 2):
        super().__init__(output)
        self.every = every

    def choose(self, messages: DataFrame) -> DataFrame:
        return messages.where(F.col("m") % self.every == 0)

    def process(self, spark, batch_id, checked, numbered, before, after):
        self.write(numbered.select("seq", "m", *FLOW_COLUMNS), "sample", batch_id)


class ReservoirJob(FeedJob):
    """A uniform reservoir of accepted rows; each batch writes the whole reservoir."""

    def __init__(self, output: str, size: int = 10_000, seed: int = 42):
        super().__init__(output)
        self.size, self.seed = size, seed

    def process(self, spark, batch_id, checked, numbered, before, after):
        cols = ["seq", "n", *FLOW_COLUMNS]
        prior = self.read_state(spark, "reservoir", batch_id, FLOW_ROW)
        hits = numbered.select(*cols).withColumn("_slot", reservoir_draw(F.col("n"), self.size, self.seed))
        hits = hits.where(F.col("_slot") < self.size)
        held = prior.withColumn("_slot", reservoir_draw(F.col("n"), self.size, self.seed))
        latest = (
            held.unionByName(hits)
            .groupBy("_slot")
            .agg(F.max_by(F.struct(*cols), F.col("n")).alias("_row"))
            .select("_row.*")
        )
        self.write_state(latest, "reservoir", batch_id)


class SlidingJob(FeedJob):
    """Per-device totals of each count-based window, written when the window closes."""

    def __init__(self, output: str, size: int = 100, slide: int = 10):
        super().__init__(output)
        self.size, self.slide = size, slide

    def process(self, spark, batch_id, checked, numbered, before, after):
        tail = self.read_state(spark, "tail", batch_id, FLOW_ROW)
        rows = tail.unionByName(numbered.select("seq", "n", *FLOW_COLUMNS))
        total = after["accepted"]
        ticks = tick_count(total, self.size, self.slide)
        first = before["ticks"]
        self.write(sliding_totals(rows, total, self.size, self.slide, first_tick=first), "windows", batch_id)
        done = max(ticks, first)
        self.write_state(rows.where(F.col("n") > self.slide * done), "tail", batch_id)
        return {**after, "ticks": done}


class TotalsJob(FeedJob):
    """Running packet totals per device, merged batch by batch; optionally the report."""

    numbers_accepted = False

    def __init__(self, output: str, report: tuple[float, int, float] | None = None):
        super().__init__(output)
        self.report_settings = report

    def process(self, spark, batch_id, checked, numbered, before, after):
        prior = self.read_state(spark, "totals", batch_id, TOTALS_ROW)
        merged = (
            prior.unionByName(device_totals(numbered))
            .groupBy(DEVICE)
            .agg(F.sum(PACKETS).alias(PACKETS))
        )
        self.write_state(merged, "totals", batch_id)
        if self.report_settings:
            share, k, sigmas = self.report_settings
            state = spark.read.parquet(f"{self.output}/totals/batch_id={batch_id}")
            self.write(answers.report(state, share, k, sigmas, inclusive=True), "report", batch_id)


class ApproxJob(FeedJob):
    """Heavy hitters from a Misra-Gries summary carried between batches."""

    numbers_accepted = False

    def __init__(self, output: str, share: float = 0.01, eps: float = 0.001):
        super().__init__(output)
        self.share, self.eps = share, eps

    def process(self, spark, batch_id, checked, numbered, before, after):
        prior = self.read_state(spark, "summary", batch_id, approx.SUMMARY_SCHEMA)
        parts = prior.unionByName(approx.partial_summaries(numbered, self.eps))
        self.write_state(approx.merge_summaries(parts, self.eps), "summary", batch_id)
        summary = spark.read.parquet(f"{self.output}/summary/batch_id={batch_id}")
        self.write(approx.heavy_from_summary(summary, self.share, self.eps), "answer", batch_id)


class HistoryJob(FeedJob):
    """The running totals of each closed tick, as a log of the devices that changed (``history``)."""

    def __init__(self, output: str, size: int = 100, slide: int = 10):
        super().__init__(output)
        self.size, self.slide = size, slide

    def process(self, spark, batch_id, checked, numbered, before, after):
        tail = self.read_state(spark, "tail", batch_id, FLOW_ROW)
        base = self.read_state(spark, "base", batch_id, TOTALS_ROW)
        self.write_state(tail.unionByName(numbered.select("seq", "n", *FLOW_COLUMNS)), "rows", batch_id)
        rows = spark.read.parquet(f"{self.output}/rows/batch_id={batch_id}")
        ticks = max(before["ticks"], tick_count(after["accepted"], self.size, self.slide))
        first = before["ticks"]
        # Ticks first..ticks-1 become relative ticks 1..; tick 0 holds the base totals.
        offset = first - 1
        done_row = self.slide * (first - 1) + self.size if first > 0 else 0
        last_row = self.slide * (ticks - 1) + self.size if ticks > 0 else 0
        fresh = rows.where((F.col("n") > done_row) & (F.col("n") <= last_row))
        base_sums = base.select(F.lit(0).cast("bigint").alias("w"), DEVICE, F.col(PACKETS).alias("_s"), F.lit(0).cast("bigint").alias("_d"))
        per_tick = landmark.tick_sums(fresh, self.size, self.slide, offset).unionByName(base_sums)
        self.write_state(landmark.log_from_tick_sums(per_tick, ticks - offset), "log", batch_id)
        log = spark.read.parquet(f"{self.output}/log/batch_id={batch_id}")
        self.answer(spark, batch_id, rows, log, after["accepted"], first, ticks)
        new_base = base.unionByName(device_totals(fresh)).groupBy(DEVICE).agg(F.sum(PACKETS).alias(PACKETS))
        self.write_state(new_base, "base", batch_id)
        # Open windows still need their rows, and the next tick those since the last.
        self.write_state(rows.where(F.col("n") > min(self.slide * ticks, last_row)), "tail", batch_id)
        return {**after, "ticks": ticks}

    def answer(self, spark, batch_id, rows, log, total, first, ticks):
        """Write what is told of the ticks from ``first`` to before ``ticks``."""
        closed = log.where(F.col("w") >= 1).withColumn("w", F.col("w") + F.lit(first - 1))
        self.write(landmark.cumulative_totals(closed), "history", batch_id)


class MonitorJob(HistoryJob):
    """The live monitor: six answers per closed tick, for the sliding and cumulative scopes.

    Rejected messages are set aside with their reason under ``quarantine``.
    """

    quarantine = True

    def __init__(self, output: str, size: int = 100, slide: int = 10, share: float = 0.1, k: int = 3, sigmas: float = 2.0):
        super().__init__(output, size, slide)
        self.share, self.k, self.sigmas = share, k, sigmas

    def answer(self, spark, batch_id, rows, log, total, first, ticks):
        if ticks <= first:
            self.write(spark.createDataFrame([], REPORT_ROW), "report", batch_id)
            return
        windows = sliding_windows(rows, total, self.size, self.slide, first_tick=first)
        sliding = answers.window_report(windows, self.share, self.k, self.sigmas, ["block", "w"])
        offset = first - 1
        rel_ticks = ticks - offset
        self.write_state(landmark.landmark_stats(log, rel_ticks), "tick_stats", batch_id)
        stats = spark.read.parquet(f"{self.output}/tick_stats/batch_id={batch_id}")
        cumulative = landmark.landmark_report(landmark.stretches(log), stats, rel_ticks, self.share, self.k, self.sigmas)
        cumulative = cumulative.where(F.col("w") >= 1).withColumn("w", F.col("w") + F.lit(offset))
        scopes = [df.select("w", F.lit(scope).alias("scope"), "query", "rank", DEVICE, PACKETS) for scope, df in (("sliding", sliding), ("cumulative", cumulative))]
        self.write(scopes[0].unionByName(scopes[1]), "report", batch_id)


class EventTimeJob(FeedJob):
    """Totals per device in windows of event time, written as they change (``windows``).

    A row more than ``lateness`` seconds older than the latest ``Time`` of earlier
    batches is dropped. Sums of the rows that such a late one may still meet in a
    window are kept for the next batch.
    """

    numbers_accepted = False

    def __init__(self, output: str, size: int = 100, slide: int = 10, lateness: int = 3600):
        super().__init__(output)
        self.size, self.slide, self.lateness = size, slide, lateness

    def process(self, spark, batch_id, checked, numbered, before, after):
        amounts = [F.col(c).cast("bigint").alias(c) for c in ("SrcPackets", "DstPackets")]
        fresh = numbered.select("Time", DEVICE, *amounts)
        seen = self.read_state(spark, "latest", batch_id, "last_time int").first()
        last = seen["last_time"] if seen else None
        rows = fresh
        if last is not None:
            fresh = fresh.where(F.col("Time") >= last - self.lateness)
            rows = self.read_state(spark, "open", batch_id, OPEN_ROW).unionByName(fresh)
        totals = event_time_totals(rows, self.size, self.slide)
        if last is not None:
            changed = event_time_totals(fresh, self.size, self.slide).select("window_start", DEVICE)
            totals = totals.join(changed, ["window_start", DEVICE], "left_semi")
        self.write(totals, "windows", batch_id)
        newest = max((t for t in (last, fresh.agg(F.max("Time")).first()[0]) if t is not None), default=None)
        self.write_state(spark.createDataFrame([(newest,)], "last_time int"), "latest", batch_id)
        still_open = F.lit(False) if newest is None else F.col("Time") > newest - self.lateness - self.size
        sums = [F.sum(c).alias(c) for c in ("SrcPackets", "DstPackets")]
        self.write_state(rows.where(still_open).groupBy("Time", DEVICE).agg(*sums), "open", batch_id)


def stream_event_time_totals(feed: DataFrame, output: str, checkpoint: str, size: int = 100, slide: int = 10, lateness: int = 3600) -> None:
    """Run an :class:`EventTimeJob` over the feed until all available input is processed."""
    EventTimeJob(output, size, slide, lateness).run(feed, checkpoint)


def latest_window_totals(spark: SparkSession, output: str) -> DataFrame:
    """The last value written per (window_start, device) by :func:`stream_event_time_totals`."""
    written = spark.read.parquet(f"{output}/windows")
    if len(written.select("batch_id").distinct().head(2)) < 2:  # nothing was written twice
        return written.select("window_start", DEVICE, PACKETS)
    return (
        written.groupBy("window_start", DEVICE)
        .agg(F.max_by(F.col(PACKETS), F.col("batch_id")).alias(PACKETS))
        .select("window_start", DEVICE, PACKETS)
    )


def stream_csv_flows(spark: SparkSession, folder: str, output: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Typed flows from headerless CSV files landing in ``folder``, appended to a parquet table."""
    from flowscope.schema import FLOW_TEXT
    from flowscope.sources.csv_flows import CSV_OPTIONS, type_fields

    lines = spark.readStream.schema(FLOW_TEXT).options(**CSV_OPTIONS).option("maxFilesPerTrigger", files_per_batch).csv(folder)
    query = (
        type_fields(lines).writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
