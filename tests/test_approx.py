"""Misra-Gries heavy hitters within their stated error, with bounded summaries."""

from __future__ import annotations

import random

from flowscope.operators.approx import approx_heavy_hitters, approx_top_k, counters_for, misra_gries
from flowscope.operators.totals import device_totals

FLOWS = "SrcDevice string, SrcPackets int, DstPackets int"


def _skewed(spark, rows: int = 40_000, devices: int = 5_000):
    rng = random.Random(1)
    data = []
    for _ in range(rows):
        r = rng.random()
        dev = "hot" if r < 0.2 else ("warm" if r < 0.3 else f"d{rng.randrange(devices)}")
        data.append((dev, rng.randrange(1, 20), rng.randrange(0, 5)))
    return spark.createDataFrame(data, FLOWS).repartition(6)


def test_heavy_hitters_within_bounds(spark):
    flows = _skewed(spark)
    share, eps = 0.05, 0.01
    exact = {r["SrcDevice"]: r["TotalPackets"] for r in device_totals(flows).collect()}
    g = sum(v for v in exact.values() if v is not None)
    got = {r["SrcDevice"]: r["TotalPackets"] for r in approx_heavy_hitters(flows, share, eps).collect()}
    for dev, total in exact.items():
        if total >= share * g:
            assert dev in got
    for dev, est in got.items():
        assert exact[dev] >= (share - eps) * g
        assert abs(est - exact[dev]) <= eps * g


def test_summary_is_bounded(spark):
    flows = _skewed(spark, devices=20_000)
    summary, _ = misra_gries(flows, 0.01)
    assert summary.count() <= counters_for(0.01)


def test_top_k_within_bounds(spark):
    flows = _skewed(spark)
    eps = 0.01
    exact = {r["SrcDevice"]: r["TotalPackets"] for r in device_totals(flows).collect()}
    g = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[2]
    got = approx_top_k(flows, 3, eps).collect()
    assert [r["rank"] for r in got] == [1, 2, 3]
    for r in got:
        assert abs(r["TotalPackets"] - exact[r["SrcDevice"]]) <= eps * g
        assert exact[r["SrcDevice"]] >= kth - 2 * eps * g


def test_null_total_devices_are_never_reported(spark):
    flows = spark.createDataFrame([("x", 1000, None), ("y", 1, 1)], FLOWS)
    assert [r["SrcDevice"] for r in approx_heavy_hitters(flows, 0.1, 0.01).collect()] == ["y"]


def _check_bounds(got: dict, exact: dict, share: float, eps: float):
    g = sum(v for v in exact.values() if v is not None)
    for dev, total in exact.items():
        if total is not None and total >= share * g:
            assert dev in got, dev
    for dev, est in got.items():
        assert exact[dev] is not None and exact[dev] >= (share - eps) * g
        assert abs(est - exact[dev]) <= eps * g


def test_table_heavy_hitters_within_bounds(spark, small):
    from flowscope.plans.event_time import approx_heavy_hitters as on_table

    flows = spark.read.parquet(f"{small}/netflow.parquet")
    exact = {r["SrcDevice"]: r["TotalPackets"] for r in device_totals(flows).collect()}
    got = {r["SrcDevice"]: r["TotalPackets"] for r in on_table(spark, small).collect()}
    _check_bounds(got, exact, 0.1, 0.001)


def test_streamed_summary_within_bounds(spark, small, tmp_path):
    from flowscope.sources.messages import accepted_rows, read_messages
    from flowscope.streaming.jobs import ApproxJob

    feed = read_messages(spark, f"{small}/flow_messages.parquet")
    landing = str(tmp_path / "feed")
    for lo, hi in [(0, 50_000), (50_000, 100_000), (100_000, 10**12)]:
        feed.where((feed.seq >= lo) & (feed.seq < hi)).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema("seq bigint, value string").option("maxFilesPerTrigger", 1).parquet(landing)
    job = ApproxJob(str(tmp_path / "out"), 0.01, 0.001)
    job.run(stream, str(tmp_path / "ck"))
    assert job.last_batch(spark) == 2
    exact = {r["SrcDevice"]: r["TotalPackets"] for r in device_totals(accepted_rows(feed)).collect()}
    got = {r["SrcDevice"]: r["TotalPackets"] for r in job.latest(spark, "answer").collect()}
    _check_bounds(got, exact, 0.01, 0.001)
