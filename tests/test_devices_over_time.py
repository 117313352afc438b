"""Peak bandwidth and the spread of a break-in, against plain searches."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from random import Random

from flowscope.operators import spread
from flowscope.operators.bandwidth import peak_bandwidth
from flowscope.operators.spread import trace_spread
from flowscope.schema import FLOW
from flowscope.session import cut_lineage


def flow(time, src, dst="d", duration=1, sent=1, received=0):
    return (time, duration, src, dst, 6, "1", "", 1, 1, sent, received)


def test_peaks_equal_a_count_of_every_second(spark):
    draw = Random(4)
    amounts = [None, -40, 0, 7, 1000, 2**31 - 1]
    rows = [flow(draw.randrange(-50, 900), draw.choice(["a", "b", "", None]), None, draw.choice([None, -3, 0, 1, 30, 61, 700]), draw.choice(amounts), draw.choice(amounts)) for _ in range(60)]
    rows += [flow(500, "even", duration=120, sent=240), flow(100, "idle", sent=0), flow(5, "owes", sent=-9), *[flow(90, "twice", duration=60, sent=60)] * 2]
    step, by_interval, total = 30, defaultdict(lambda: defaultdict(Fraction)), defaultdict(int)
    for time, duration, src, _, _, _, _, _, _, sent, received in rows:
        if src is not None:
            length, size = max(duration or 1, 1), (sent or 0) + (received or 0)
            total[src] += size
            for second in range(time, time + length):
                by_interval[src][second // step] += Fraction(size, length)
    seen = [i for found in by_interval.values() for i in found]
    everywhere = range(min(seen), max(seen) + 1)
    got = {r["SrcDevice"]: r for r in peak_bandwidth(spark.createDataFrame(rows, FLOW), seconds=step).collect()}
    assert set(got) == set(total)
    near = lambda a, b: abs(a - float(b)) <= 1e-9 * max(1, abs(float(b)))
    for device, row in got.items():
        levels = sorted(by_interval[device][i] / step for i in everywhere)
        assert row["total_bytes"] == total[device] and near(row["peak_bandwidth"], levels[-1])
        assert row["peak_start"] % step == 0 and row["peak_start"] // step in everywhere
        assert near(by_interval[device][row["peak_start"] // step] / step, levels[-1])
        assert near(row["p95_bandwidth"], levels[-(-len(levels) * 95 // 100) - 1])
    assert got["owes"]["peak_bandwidth"] == got["idle"]["peak_bandwidth"] == got["owes"]["p95_bandwidth"] == 0


def spread_one_flow_at_a_time(rows, start):
    """Times in order; what a moment's flows reach is known only after that moment."""
    reached, by_time = {}, defaultdict(list)
    for time, _, src, dst, *_ in rows:
        if None not in (src, dst):
            by_time[time].append((src, dst))
    for time in sorted(by_time):
        new = defaultdict(list)
        for src, dst in by_time[time]:
            if (src == start or src in reached) and dst != start and dst not in reached:
                new[dst].append(src)
        reached |= {dst: (time, min(sources, key=str.encode)) for dst, sources in new.items()}
    return {(start, dst, *found) for dst, found in reached.items()}


def test_trace_equals_a_walk_through_time(spark):
    draw = Random(9)
    names = [f"n{i}" for i in range(40)] + ["", "N1", "é", "\U0001f5a7", "ｎ", None]
    rows = [flow(draw.randrange(60), draw.choice(names), draw.choice(names)) for _ in range(160)]
    rows += [flow(100 - i, f"chain{i}", f"chain{i + 1}") for i in range(5)] + [flow(200 + i, f"chain{i}", f"chain{i + 1}") for i in range(5)]
    rows += [flow(7, "n1", x) for x in ("same1", "same2")] + [flow(9, x, "last") for x in ("same2", "same1")] + [flow(9, "last", "never")]
    starts = ["n1", "chain0", "", "silent"]
    found = trace_spread(spark.createDataFrame(rows * 2, FLOW), spark.createDataFrame([(s,) for s in starts], "SrcDevice string"), parts=3).collect()
    want = set().union(*(spread_one_flow_at_a_time(rows, s) for s in starts))
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_many_devices_are_followed_without_collecting_them(spark, monkeypatch):
    """With a limit of 2 devices: every turn after the first, and one sender that has most flows."""
    draw, plans = Random(5), []
    rows = [flow(draw.randrange(80), draw.choice(["hub", f"m{draw.randrange(30)}"]), f"m{draw.randrange(30)}") for _ in range(200)]

    def written(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(df, label)

    monkeypatch.setattr(spread, "cut_lineage", written)
    monkeypatch.setattr(spread, "FEW_DEVICES", 2, raising=False)
    found = trace_spread(spark.createDataFrame(rows, FLOW), spark.createDataFrame([("hub",), ("m1",)], "SrcDevice string"), parts=3)
    assert {tuple(r) for r in found.collect()} == spread_one_flow_at_a_time(rows, "hub") | spread_one_flow_at_a_time(rows, "m1")
    assert sum("SortMergeJoin [sender" in p for p in plans) >= 2


def test_nothing_comes_of_no_flows(spark):
    none = spark.createDataFrame([], FLOW)
    assert peak_bandwidth(none).collect() == [] == trace_spread(none, none).collect()
