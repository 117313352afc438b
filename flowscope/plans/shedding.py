"""Load-shedding reports: answers over a sample, and how well they match the exact ones.

The sampled answers use the samplers' settings (share 0.01, top 5, 1 sigma,
strict outlier test) and are not scaled up. The exact answers apply the same
queries to all accepted rows. Reservoir jobs write the reservoir they answer
from, with ``seq``, and read it back, so answers and sample always agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.operators import answers
from flowscope.operators.ordinal import with_ordinal
from flowscope.operators.panes import sliding_windows
from flowscope.operators.sampling import reservoir_sample as _reservoir_sample
from flowscope.operators.sampling import systematic_sample as _systematic_sample
from flowscope.operators.settings import Settings, answering
from flowscope.operators.totals import device_totals
from flowscope.plans.tables import flow_messages
from flowscope.schema import DEVICE, FLOW_COLUMNS
from flowscope.session import cut_lineage, scratch_path
from flowscope.sources.messages import accepted_flows, accepted_rows
from flowscope.sources.sinks import write_table

# Settings of the sampling reports: share, k, sigmas, every, reservoir size and seed.
SHED_SHARE = 0.01
SHED_K = 5
SHED_SIGMAS = 1.0
EVERY = 2
RESERVOIR_SIZE = 10_000
RESERVOIR_SEED = 42

QUERIES = ("heavy_hitters", "top_k", "outliers")


def sample_answers(sample: DataFrame, share: float = SHED_SHARE, k: int = SHED_K, sigmas: float = SHED_SIGMAS) -> DataFrame:
    """``(query, rank, SrcDevice, TotalPackets)`` over the rows of a sample."""
    return answers.report(device_totals(sample), share, k, sigmas, inclusive=False)


def accuracy(exact: DataFrame, sampled: DataFrame) -> DataFrame:
    """Per query: sizes of the exact and sampled device sets, their overlap, precision and recall."""
    spark = exact.sparkSession
    names = spark.createDataFrame([(q,) for q in QUERIES], "query string")
    e = exact.select("query", "SrcDevice").distinct().withColumn("_e", F.lit(1))
    s = sampled.select("query", "SrcDevice").distinct().withColumn("_s", F.lit(1))
    both = e.join(s, ["query", "SrcDevice"], "full_outer")
    counts = both.groupBy("query").agg(
        F.count("_e").alias("exact_devices"),
        F.count("_s").alias("sample_devices"),
        F.count(F.when(F.col("_e").isNotNull() & F.col("_s").isNotNull(), 1)).alias("common_devices"),
    )
    out = names.join(F.broadcast(counts), "query", "left").select(
        "query",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("exact_devices", "sample_devices", "common_devices")],
    )
    return out.select(
        "*",
        _ratio("common_devices", "sample_devices").alias("precision"),
        _ratio("common_devices", "exact_devices").alias("recall"),
    )


def _ratio(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def _pick(report: DataFrame, query: str) -> DataFrame:
    if query == "top_k":
        return report.where(F.col("query") == query).select("rank", "SrcDevice", "TotalPackets")
    return report.where(F.col("query") == query).select("SrcDevice", "TotalPackets")


# --- by folder of tables -----------------------------------------------------


def systematic_sample(spark: SparkSession, folder: str, every: int = EVERY) -> DataFrame:
    """Every ``every``-th message by arrival position, accepted ones typed."""
    return _systematic_sample(flow_messages(spark, folder), every)


def systematic_report(spark: SparkSession, folder: str, every: int = EVERY) -> DataFrame:
    """The three answers over the systematic sample."""
    return sample_answers(_systematic_sample(flow_messages(spark, folder), every))


def systematic_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy hitters at share 0.01 of the systematic sample."""
    return answers.heavy_hitters(device_totals(_systematic_sample(flow_messages(spark, folder), EVERY)), SHED_SHARE)


def systematic_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 devices of the systematic sample."""
    return answers.top_k(device_totals(_systematic_sample(flow_messages(spark, folder), EVERY)), SHED_K)


def systematic_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Devices more than one deviation above the mean in the systematic sample."""
    return answers.outliers(device_totals(_systematic_sample(flow_messages(spark, folder), EVERY)), SHED_SIGMAS)


def written_reservoir(spark: SparkSession, folder: str, size: int = RESERVOIR_SIZE, seed: int = RESERVOIR_SEED) -> DataFrame:
    """Draw the reservoir of accepted rows, write it with ``seq``, and read it back.

    Only ``seq`` is numbered and drawn from; then the chosen rows are fetched.
    """
    messages = flow_messages(spark, folder)
    numbers, _ = with_ordinal(accepted_rows(messages).select("seq"), "seq", "n", bounds_from=messages)
    chosen = cut_lineage(_reservoir_sample(numbers, size, seed), "chosen")
    out = scratch_path(spark, "reservoir")
    rows = accepted_rows(messages.join(F.broadcast(chosen), "seq", "left_semi"))  # at most size rows
    write_table(rows.join(F.broadcast(chosen), "seq").select("seq", "n", *FLOW_COLUMNS), out)
    return spark.read.parquet(out)


def reservoir_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform reservoir of 10,000 accepted rows (seed 42)."""
    return written_reservoir(spark, folder)


def reservoir_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy hitters at share 0.01 of the written reservoir."""
    return _pick(sample_answers(written_reservoir(spark, folder)), "heavy_hitters")


def reservoir_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 devices of the written reservoir."""
    return _pick(sample_answers(written_reservoir(spark, folder)), "top_k")


def reservoir_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Devices more than one deviation above the mean in the written reservoir."""
    return _pick(sample_answers(written_reservoir(spark, folder)), "outliers")


def exact_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The sampling reports' queries over all accepted rows (totals need no arrival order)."""
    return sample_answers(accepted_rows(flow_messages(spark, folder)))


def systematic_sample_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How well the every-second-message sample reproduces the exact answers."""
    return accuracy(exact_answers(spark, folder), systematic_report(spark, folder))


def reservoir_sample_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How well the written reservoir reproduces the exact answers."""
    return accuracy(exact_answers(spark, folder), sample_answers(written_reservoir(spark, folder)))


def window_accuracy(flows: DataFrame, rows: int, samples: dict[str, DataFrame], settings: Settings, size: int = 100, slide: int = 10) -> DataFrame:
    """How well samples reproduce the answers of every sliding window: ``(w, sample, query,
    exact_devices, sample_devices, common_devices, precision, recall)``.

    ``flows`` are all accepted rows with their ordinal ``n``, ``samples`` some of
    them by name, and ``settings`` one of each question. A sample's answers come
    from its own rows in the window, not scaled up.
    """
    found = []
    for name, part in {"": flows, **samples}.items():
        totals = sliding_windows(part, rows, size, slide)
        known = answering(totals, settings, ["block", "w"]).where("answers <> 0")  # each window has a top device
        found.append(known.select("block", "w", DEVICE, F.lit(name).alias("of"), "answers"))
    side_by_side = found[0]
    for more in found[1:]:
        side_by_side = side_by_side.union(more)
    of = lambda name: F.coalesce(F.max(F.when(F.col("of") == name, F.col("answers"))), F.lit(0))
    devices = side_by_side.groupBy("block", "w", DEVICE).agg(of("").alias("_exact"), *(of(name).alias(name) for name in samples))
    hits = lambda bits, bit: F.count_if(bits.bitwiseAND(F.lit(bit)) != 0)
    cases = [
        F.struct(
            F.lit(name).alias("sample"),
            F.lit(query).alias("query"),
            hits(F.col("_exact"), bit).alias("exact_devices"),
            hits(F.col(name), bit).alias("sample_devices"),
            hits(F.col("_exact").bitwiseAND(F.col(name)), bit).alias("common_devices"),
        )
        for name in samples
        for query, _, bit in settings.all()
    ]
    out = devices.groupBy("block", "w").agg(F.array(*cases).alias("_cases")).select("w", F.explode("_cases").alias("_case")).select("w", "_case.*")
    return out.select("*", _ratio("common_devices", "sample_devices").alias("precision"), _ratio("common_devices", "exact_devices").alias("recall"))


def monitor_shed_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How well both samples of the feed reproduce the monitor's answers, tick by tick.

    The reservoir it answers from is written first, with ``seq``.
    """
    messages = flow_messages(spark, folder)
    flows, rows = accepted_flows(messages, columns=[DEVICE, "SrcPackets", "DstPackets"])
    reservoir = written_reservoir(spark, folder)
    positions, _ = with_ordinal(messages.select("seq"), "seq", "m")
    samples = {
        "systematic": flows.join(positions.where(F.col("m") % EVERY == 0), "seq", "left_semi"),
        "reservoir": flows.join(F.broadcast(reservoir.select("seq")), "seq", "left_semi"),  # at most RESERVOIR_SIZE rows
    }
    return window_accuracy(flows, rows, samples, Settings((0.1,), (3,), (2.0,)))
