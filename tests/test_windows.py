"""Count-based sliding windows, the running history and event-time windows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from flowscope.operators import landmark
from flowscope.operators.panes import event_time_totals, sliding_totals, sliding_windows_by_size, tick_count
from flowscope.operators.settings import Settings, answering
from flowscope.plans import event_time
from flowscope.plans import event_time_sql as es
from flowscope.plans import monitor_sql as ms
from flowscope.plans.monitor import Monitor, monitor_of
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("rows, ticks", [(99, 0), (100, 1), (109, 1), (110, 2)])
def test_tick_count(rows, ticks):
    assert tick_count(rows, 100, 10) == ticks


def _flows(spark, n_rows: int, devices: int = 7):
    rows = [(n, f"d{(n * 7) % devices}", n % 13, (n * 3) % 5) for n in range(1, n_rows + 1)]
    return spark.createDataFrame(rows, "n bigint, SrcDevice string, SrcPackets int, DstPackets int")


def _dense_cumulative(flows, rows, size=100, slide=10):
    """Every (tick, device) running total by brute force."""
    spark = flows.sparkSession
    ticks = spark.range(tick_count(rows, size, slide)).withColumnRenamed("id", "w")
    return (
        ticks.join(flows, F.col("n") <= F.col("w") * slide + size)
        .groupBy("w", "SrcDevice")
        .agg((F.sum("SrcPackets") + F.sum("DstPackets")).alias("TotalPackets"))
    )


def test_every_window_holds_size_rows(spark):
    flows = _flows(spark, 345)
    totals = sliding_totals(flows.withColumn("one", F.lit(1)), 345, 100, 10, "one", "one", "rows")
    per_tick = totals.groupBy("w").agg(F.sum("rows").alias("r")).collect()
    assert len(per_tick) == tick_count(345, 100, 10)
    assert all(r["r"] == 200 for r in per_tick)


def test_uneven_slide_uses_gcd_panes(spark):
    flows = _flows(spark, 300)
    got = sliding_totals(flows, 300, 35, 15)
    windows = spark.range(tick_count(300, 35, 15)).withColumnRenamed("id", "w")
    want = (
        windows.join(flows, (F.col("n") > F.col("w") * 15) & (F.col("n") <= F.col("w") * 15 + 35))
        .groupBy("w", "SrcDevice")
        .agg((F.sum("SrcPackets") + F.sum("DstPackets")).alias("TotalPackets"))
    )
    assert_same_rows(got.collect(), want.collect())


@pytest.mark.parametrize("k, fanout", [(3, 32), (100, 4)])
def test_cumulative_answers_match_dense_fill(spark, k, fanout):
    flows = _flows(spark, 1234, devices=23)
    mon = Monitor(flows, 1234)
    dense = _dense_cumulative(flows, 1234)
    from flowscope.operators import answers

    log, ticks = mon.log()
    spans = landmark.stretches(log)
    assert_same_rows(mon.cumulative_heavy_hitters().collect(), answers.heavy_hitters(dense, 0.1, ["w"]).collect())
    assert_same_rows(mon.cumulative_outliers().collect(), answers.outliers(dense, 2.0, ["w"], inclusive=True).collect())
    assert_same_rows(landmark.landmark_top_k(spans, ticks, k, fanout).collect(), answers.top_k(dense, k, ["w"]).collect())


def test_cumulative_stats_with_equal_totals(spark):
    rows = [(n, f"d{n % 4}", 1, 0) for n in range(1, 121)]
    flows = spark.createDataFrame(rows, "n bigint, SrcDevice string, SrcPackets int, DstPackets int")
    stats = Monitor(flows, 120).cumulative_stats().orderBy("w").collect()
    # Ticks 0 and 2 cover 100 and 120 rows: 25 and 30 per device, all equal.
    assert [r["stddev_packets"] for r in stats] == [0.0, 0.5, 0.0]
    assert [r["total_packets"] for r in stats] == [100, 110, 120]
    ticks = sorted(r["w"] for r in Monitor(flows, 120).cumulative_outliers().collect())
    assert ticks == [0] * 4 + [2] * 4


@pytest.mark.parametrize(
    "name, sql",
    [
        ("sliding_totals", ms.SLIDING_TOTALS_SQL),
        ("sliding_stats", ms.SLIDING_TRAFFIC_STATS_SQL),
        ("cumulative_totals", ms.CUMULATIVE_TOTALS_SQL),
        ("cumulative_stats", ms.CUMULATIVE_TRAFFIC_STATS_SQL),
        ("report", ms.MONITOR_REPORT_SQL),
    ],
)
def test_monitor_against_sql(spark, small, name, sql):
    mon = monitor_of(spark, small)
    frames = {
        "sliding_totals": mon.sliding_totals,
        "sliding_stats": mon.sliding_stats,
        "cumulative_totals": mon.cumulative_totals,
        "cumulative_stats": mon.cumulative_stats,
        "report": mon.report,
    }
    assert_same_rows(frames[name]().collect(), duck_rows(small, sql))


def test_event_time_against_sql(spark, small):
    flows = spark.read.parquet(f"{small}/netflow.parquet")
    assert_same_rows(event_time_totals(flows).collect(), duck_rows(small, es.EVENT_TIME_TOTALS_SQL))
    from flowscope.plans.event_time import event_time_traffic_stats

    assert_same_rows(event_time_traffic_stats(spark, small).collect(), duck_rows(small, es.EVENT_TIME_TRAFFIC_STATS_SQL))


def test_every_row_lies_in_ten_windows(spark):
    rows = [(t, "d", 1, 0) for t in (0, 5, 99, 100, 12345)]
    flows = spark.createDataFrame(rows, "Time int, SrcDevice string, SrcPackets int, DstPackets int")
    total = event_time_totals(flows).agg(F.sum("TotalPackets")).first()[0]
    assert total == 10 * len(rows)
    starts = sorted(r["window_start"] for r in event_time_totals(flows.where("Time = 0")).collect())
    assert starts == list(range(-90, 10, 10))


def test_top_k_work_grows_with_the_input(spark):
    """Every device is new and larger than all before it, so no early one stays in the top."""
    kept = []
    for ticks in (1000, 4000):
        spans = spark.range(ticks).selectExpr("concat('d', id) SrcDevice", "id _a", f"{ticks}L _e", "id + 1 TotalPackets")
        kept.append(landmark.narrowed_stretches(spans, ticks, 32, 3).count())
        top = landmark.landmark_top_k(spans, ticks, 3)
        assert top.count() == 3 * ticks - 3
        assert top.where("TotalPackets <> w + 2 - rank").count() == 0
    assert kept[1] < 4.5 * kept[0]


def test_top_k_drops_small_devices_that_change(spark):
    """Three devices lead throughout; the others change in every range and never come near."""
    ticks = 1024
    leading = spark.range(3 * ticks).selectExpr("concat('top', id % 3) SrcDevice", "id div 3 _a", "id div 3 + 1 _e", "1000000 + id TotalPackets")
    small = spark.range(50 * ticks).selectExpr("concat('d', id % 50) SrcDevice", "id div 50 _a", "id div 50 + 1 _e", "id div 50 TotalPackets")
    assert landmark.narrowed_stretches(leading.union(small), ticks, 32, 3).count() == 3 * ticks
    assert landmark.landmark_top_k(leading.union(small), ticks, 3).where("SrcDevice LIKE 'top%'").count() == 3 * ticks


def test_deviation_of_large_totals(spark):
    """Totals near 10^15 that differ by one: their squares alone would drown the difference."""
    rows = [(i, 10**15 + i % 2) for i in range(1000)]
    log = spark.createDataFrame(rows, "id long, TotalPackets long").selectExpr("0L w", "concat('d', id) SrcDevice", "TotalPackets", "TotalPackets _delta", "true _first")
    assert landmark.landmark_stats(log, 1).first()["stddev_packets"] == 0.5


@pytest.mark.parametrize("rows, ticks", [(99, 0), (100, 1)])
def test_short_feeds_have_only_full_windows(spark, rows, ticks):
    flows = _flows(spark, rows)
    mon = Monitor(flows, rows)
    assert mon.sliding_totals().select("w").distinct().count() == ticks
    assert mon.cumulative_totals().select("w").distinct().count() == ticks
    assert mon.report().select("w").distinct().count() == ticks


@pytest.mark.parametrize("seed", [1, 2])
def test_cumulative_with_hot_device_and_negative_counts(spark, seed):
    import random

    from flowscope.operators import answers

    rng = random.Random(seed)
    rows = []
    for n in range(1, 801):
        dev = "gw" if rng.random() < 0.33 else f"d{rng.randrange(40)}"
        rows.append((n, dev, rng.randrange(-30, 60), rng.randrange(-10, 20)))
    flows = spark.createDataFrame(rows, "n bigint, SrcDevice string, SrcPackets int, DstPackets int")
    mon = Monitor(flows, 800, 50, 7)
    dense = _dense_cumulative(flows, 800, 50, 7)
    assert_same_rows(mon.cumulative_heavy_hitters().collect(), answers.heavy_hitters(dense, 0.1, ["w"]).collect())
    assert_same_rows(mon.cumulative_outliers().collect(), answers.outliers(dense, 2.0, ["w"], inclusive=True).collect())
    assert_same_rows(mon.cumulative_top_k().collect(), answers.top_k(dense, 3, ["w"]).collect())
    assert_same_rows(mon.cumulative_stats().select("w", "total_packets", "devices").collect(),
                     dense.groupBy("w").agg(F.sum("TotalPackets"), F.count("*")).collect())


def _times_dealt(df) -> int:
    """How often the plan deals rows out anew."""
    return len(re.findall(r"\bExchange ", df._jdf.queryExecution().executedPlan().toString()))


def test_windows_of_several_sizes_are_answered_where_they_are_summed(spark):
    totals = sliding_windows_by_size(_flows(spark, 900), 900, (100, 300)).withColumnRenamed("window_size", "kind")
    choices = Settings((0.1,), (3,), (2.0,))
    assert _times_dealt(answering(totals, choices, ["block", "kind", "w"])) == 1


@pytest.mark.parametrize("question", ["sliding_outliers", "sliding_heavy_hitters", "sliding_stats", "sliding_totals"])
def test_sliding_answers_deal_rows_out_once(spark, question):
    assert _times_dealt(getattr(Monitor(_flows(spark, 900), 900), question)()) == 1


@pytest.mark.parametrize("question", ["event_time_heavy_hitters", "event_time_outliers"])
def test_event_time_answers_deal_rows_out_once(spark, small, question):
    assert _times_dealt(getattr(event_time, question)(spark, small)) == 1


def test_idle_devices_stay_in_an_answer_as_few_stretches(spark):
    ticks = 5000
    spans = spark.createDataFrame([("idle", 0, ticks, 7), ("small", 0, ticks, 1)], "SrcDevice string, _a bigint, _e bigint, TotalPackets bigint")
    thresholds = spark.range(ticks).selectExpr("id AS w", "CASE WHEN id = 4000 THEN NULL WHEN id < 100 THEN 9D ELSE 5D END AS _thr")
    kept = sorted((r["_a"], r["_e"]) for r in landmark.stretches_meeting_threshold(spans, thresholds, ticks).collect())
    assert len(kept) < 200
    want = [w for w in range(100, ticks) if w != 4000]
    assert [w for a, e in kept for w in range(a, e)] == want
    assert sorted(r["w"] for r in landmark.meeting_threshold(spans, thresholds, ticks).collect()) == want
