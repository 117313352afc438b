"""Split, short, flat and empty inputs give whole answers."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from flowscope.operators import answers, approx
from flowscope.operators.panes import event_time_totals, sliding_totals
from flowscope.operators.totals import traffic_stats
from flowscope.schema import FLOW_COLUMNS
from flowscope.sources.sinks import read_report, write_report


@pytest.fixture(scope="module")
def split_feed(spark, small):
    """The feed table in 6 files, each with messages from all over the feed."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{small}/flow_messages.parquet").repartition(6, F.xxhash64("seq")).write.parquet(f"{folder}/flow_messages.parquet")
    return folder


def test_equal_totals_have_no_deviation(spark):
    totals = spark.range(1, 61).select(F.col("id").alias("g"), F.explode(F.transform(F.sequence(F.lit(1), F.lit(100)), lambda i: i.cast("string"))).alias("SrcDevice"), F.col("id").alias("TotalPackets"))
    assert answers.outliers(totals, 2.0, ["g"], inclusive=True).count() == 6000
    assert answers.outliers(totals, 2.0, ["g"]).count() == 0
    assert {r["stddev_packets"] for r in traffic_stats(totals, ["g"]).collect()} == {0.0}


def _flows(spark, rows):
    """Made-up flows from (n, device, packets)."""
    given = spark.createDataFrame(rows, "n bigint, SrcDevice string, SrcPackets int").withColumn("DstPackets", F.lit(0))
    return given.select("n", F.col("n").cast("int").alias("Time"), *(c if c in given.columns else F.lit(None).alias(c) for c in FLOW_COLUMNS if c != "Time"))


@pytest.mark.parametrize("size,slide", [(10, 15), (10, 10), (4, 6)])
def test_windows_with_gaps_between_them(spark, size, slide):
    rows = [(n, f"d{n % 2}", n) for n in range(1, 100)]
    want = {(w, f"d{d}"): sum(n for n, x, _ in rows if slide * w < n <= slide * w + size and n % 2 == d) for w in range((99 - size) // slide + 1) for d in (0, 1)}
    got = {(r["w"], r["SrcDevice"]): r["TotalPackets"] for r in sliding_totals(_flows(spark, rows), 99, size, slide).collect()}
    assert got == want
    by_time = {(r["window_start"], r["SrcDevice"]): r["TotalPackets"] for r in event_time_totals(_flows(spark, rows), size, slide).collect()}
    assert by_time == {k: v for k, v in {(slide * w, f"d{d}"): sum(n for n, _, _ in rows if slide * w <= n < slide * w + size and n % 2 == d) for w in range(math.ceil(100 / slide)) for d in (0, 1)}.items() if v}


def test_flat_totals_still_have_a_top_k(spark):
    flat = _flows(spark, [(i, f"d{i}", 7) for i in range(3000)])
    top = approx.approx_top_k(flat, 3, 0.01).collect()
    assert [r["rank"] for r in top] == [1, 2, 3] and all(0 <= r["TotalPackets"] <= 7 for r in top)
    assert approx.approx_top_k(_flows(spark, [(1, "a", 0), (2, "b", 0)]), 3, 0.01).count() == 2


def test_answers_without_rows_have_a_folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    nobody = spark.createDataFrame([], "SrcDevice string, TotalPackets bigint")
    write_report(answers.report(nobody, 0.1, 3, 20.0), path)
    assert read_report(spark, path).collect() == []
    assert spark.read.parquet(f"{path}/query=top_k").columns == ["rank", "SrcDevice", "TotalPackets"]
