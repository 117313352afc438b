"""The settings sweep, the alert log and window accuracy against brute force on small feeds."""

from __future__ import annotations

import re
from collections import defaultdict
from random import Random
from statistics import fmean, pstdev

import pytest

from flowscope.operators.alerts import alert_log
from flowscope.operators.panes import sliding_totals_by_size, tick_count
from flowscope.operators.settings import Settings, answering, settings_report
from flowscope.plans import monitor, shedding
from flowscope.plans import monitor_sql as ms
from flowscope.plans import shedding_sql as hs
from tests.conftest import assert_same_rows, duck_rows

CHOICES = Settings((0.0, 0.1, 0.5, 1.0), (1, 2, 9), (0.0, 1.5, 4.0))


def made_up_flows(rows: int, seed: int = 1) -> list[tuple[int, str, int, int]]:
    draw = Random(seed)
    return [(n, draw.choice("aaaabbcdefgh"), draw.choice([-3, 0, 1, 5, 200]), draw.randrange(4)) for n in range(1, rows + 1)]


def answer_sets(flows, size, tick):
    """(query, setting) -> answering devices, for the window of one tick; None if it has no rows."""
    totals = defaultdict(int)
    for n, device, a, b in flows:
        if 10 * tick < n <= 10 * tick + size:
            totals[device] += a + b
    if not totals:
        return defaultdict(set)
    grand, mean, spread = sum(totals.values()), fmean(totals.values()), pstdev(totals.values())
    ranked = sorted(totals, key=lambda d: (-totals[d], d))
    out = {("heavy_hitters", h): {d for d, t in totals.items() if t >= h * grand or grand == 0} for h in CHOICES.shares}
    out |= {("top_k", float(k)): set(ranked[:k]) for k in CHOICES.ks}
    return out | {("outliers", x): {d for d, t in totals.items() if t >= mean + x * spread} for x in CHOICES.sigmas}


def test_every_setting_is_counted_as_if_asked_alone(spark):
    flows = made_up_flows(137)
    table = spark.createDataFrame(flows, "n bigint, SrcDevice string, SrcPackets int, DstPackets int")
    sizes, want = (20, 50, 200), []
    for size in sizes:
        ticks = [answer_sets(flows, size, w) for w in range(tick_count(137, size, 10))]
        for query, setting, _ in CHOICES.all():
            found = [t[query, setting] for t in ticks]
            want.append((str(size), query, setting, sum(map(len, found)), len(set().union(*found)), found.count(set())))
    totals = sliding_totals_by_size(table, 137, sizes).withColumnRenamed("window_size", "kind")
    got = settings_report(answering(totals, CHOICES, ["kind", "w"]), CHOICES, {str(s): tick_count(137, s, 10) for s in sizes})
    assert_same_rows(got.collect(), want)


def test_sample_answers_are_compared_in_each_window(spark):
    flows = made_up_flows(90, 2)
    schema = "n bigint, SrcDevice string, SrcPackets int, DstPackets int"
    samples = {"third": [f for f in flows if f[0] % 3 == 0], "late": [f for f in flows if f[0] > 70], "none": []}
    got = shedding.window_accuracy(spark.createDataFrame(flows, schema), 90, {k: spark.createDataFrame(v, schema) for k, v in samples.items()}, Settings((0.1,), (2,), (1.5,)), size=30)
    want = []
    for w in range(tick_count(90, 30, 10)):
        exact = answer_sets(flows, 30, w)
        for name, sample in samples.items():
            drawn = answer_sets(sample, 30, w)
            for key in (("heavy_hitters", 0.1), ("top_k", 2.0), ("outliers", 1.5)):
                e, s = exact[key], drawn[key]
                want.append((w, name, key[0], len(e), len(s), len(e & s), len(e & s) / len(s) if s else None, len(e & s) / len(e) if e else None))
    assert_same_rows(got.collect(), want)


@pytest.mark.parametrize("block", [1, 4, 4096])
def test_runs_are_joined_over_block_edges(spark, block):
    # Device a stays for ticks 2 to 13, over several edges; b comes and goes; c ends right at an edge.
    ticks = {"a": range(2, 14), "b": [0, 1, 3, 4, 7, 8, 15], "c": [3], "d": [4, 5, 6, 7]}
    rows = [(w, "sliding", q, d, 100 - abs(w - 6) if d == "a" else 5) for q in ("top_k", "outliers") for d, ws in ticks.items() for w in ws]
    runs = {"a": [(2, 13, 100, 6)], "b": [(0, 1, 5, 0), (3, 4, 5, 3), (7, 8, 5, 7), (15, 15, 5, 15)], "c": [(3, 3, 5, 3)], "d": [(4, 7, 5, 4)]}
    report = spark.createDataFrame(rows, "w bigint, scope string, query string, SrcDevice string, TotalPackets bigint")
    want = [("sliding", q, d, *run) for q in ("top_k", "outliers") for d, found in runs.items() for run in found]
    assert_same_rows(alert_log(report, block).collect(), want)


def test_against_sql(spark, small):
    assert_same_rows(monitor.monitor_settings_sweep(spark, small).collect(), duck_rows(small, ms.MONITOR_SETTINGS_SWEEP_SQL))
    assert_same_rows(monitor.monitor_alert_log(spark, small).collect(), duck_rows(small, ms.MONITOR_ALERT_LOG_SQL))
    found = shedding.monitor_shed_accuracy(spark, small).where("sample = 'systematic'")
    assert_same_rows(found.collect(), duck_rows(small, hs.MONITOR_SYSTEMATIC_ACCURACY_SQL))


def test_accuracy_deals_each_sample_out_once(spark):
    """All later steps stay where a window's rows are."""
    flows = spark.createDataFrame(made_up_flows(90), "n bigint, SrcDevice string, SrcPackets int, DstPackets int")
    found = shedding.window_accuracy(flows, 90, {"third": flows.where("n % 3 = 0")}, Settings((0.1,), (2,), (1.5,)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bExchange ", plan)) == 2


@pytest.mark.parametrize("block", [3, 16, 4096])
def test_answers_that_hold_for_many_ticks_make_the_same_alerts(spark, block):
    draw, held = Random(5), []
    for device in "abcd":
        tick = 0
        while tick < 120:
            first = tick + draw.choice([0, 0, 1, 4])
            tick = first + draw.randrange(1, 25)
            held.append(("cumulative", "outliers", device, first, tick - 1, draw.randrange(4)))
    report = spark.createDataFrame(held, "scope string, query string, SrcDevice string, first_w bigint, last_w bigint, TotalPackets bigint")
    by_tick = report.selectExpr("scope", "query", "SrcDevice", "explode(sequence(first_w, last_w)) AS w", "TotalPackets")
    assert_same_rows(alert_log(report, block).collect(), alert_log(by_tick, 4096).collect())
