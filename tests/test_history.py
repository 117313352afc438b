"""The flow archive, devices against their own days, and destinations of flagged devices."""

from __future__ import annotations
from random import Random
from flowscope.operators.history import destinations, device_day_outliers, new_contacts
from flowscope.plans.archive import archive_flows, flow_archive, read_history
from flowscope.plans.archive_sql import FLOW_ARCHIVE_SQL
from flowscope.schema import FLOW
from tests.conftest import assert_same_rows

DAY = 86_400


def flow(time, src, dst="d", packets=1, **other):
    return tuple({**dict(Time=time, Duration=1, SrcDevice=src, DstDevice=dst, Protocol=6, SrcPort="1", DstPort="", SrcPackets=packets, DstPackets=0, SrcBytes=1, DstBytes=1), **other}.values())


def test_archive_keeps_or_sets_aside_every_record_and_can_run_again(spark, tmp_path):
    exported = spark.createDataFrame([flow(5, "a"), flow(5, "a"), flow(-1, None, ""), flow(DAY, "b", SrcBytes=None)], FLOW)
    text = "90000,1,a,,6,p,q,5,7,1,1"
    lines = spark.createDataFrame([(1, text), (2, ""), (3, "1,2"), (4, "#" + text), (5, text.replace("90000", "x"))], "line_no bigint, line string")
    messages = spark.createDataFrame([(1, "#" + text), (2, text), (3, "#3000000000" + text[5:])], "seq bigint, value string")
    for _ in range(2):
        archive_flows(exported, lines, messages, str(tmp_path))
        kept = read_history(spark, str(tmp_path))
        typed = (1, 90000, 1, "a", "", 6, "p", "q", 5, 7, 1, 1)
        want = [("netflow", 0, *flow(5, "a"))] * 2 + [("netflow", -1, *flow(-1, None, ""))]
        want += [("flow_lines", *typed)] * 2 + [("flow_messages", *typed)]
        assert_same_rows(kept.collect(), want)
        aside = spark.read.parquet(str(tmp_path / "quarantine")).select("source", "position", "reason", "record").collect()
        assert sorted((r[:3] for r in aside), key=str) == sorted(
            [("flow_lines", 2, "malformed"), ("flow_lines", 3, "malformed"), ("flow_lines", 5, "malformed"), ("flow_messages", 2, "unframed"), ("flow_messages", 3, "out_of_range"), ("netflow", None, "incomplete")], key=str
        )
        assert {r["position"]: r["record"] for r in aside}[3] in ("1,2", "#3000000000" + text[5:])
    only = kept.where("day = 1")
    assert "PartitionFilters: [isnotnull(day" in only._jdf.queryExecution().toString()


def test_a_day_is_compared_with_the_device_s_own_days(spark):
    rows = [flow(d * DAY, "spiky", packets=900 if d == 8 else 10 + d) for d in range(9)]
    rows += [flow(d * DAY + 7, "even", packets=3) for d in range(9)] + [flow(d * DAY, "few", packets=10**d) for d in range(4)]
    rows += [flow(3 * DAY, "spiky", packets=None), flow(8 * DAY, None, packets=10**6), flow(20 * DAY, "spiky", packets=None)]
    found = device_day_outliers(spark.createDataFrame(rows, FLOW)).collect()
    assert [(r["SrcDevice"], r["day"], r["TotalPackets"]) for r in found] == [("spiky", 8, 900)]


def test_destinations_of_a_device_add_up(spark):
    rows = [flow(1, "a", "x", 5), flow(2, "a", "x", None), flow(3, "a", None, 3), flow(4, "a", "", 2), flow(5, "b", "x", 9), flow(6, "z", "x", 0)]
    devices = spark.createDataFrame([("a",), ("a",), ("z",)], "SrcDevice string")
    want = [("a", "x", 2, 5, 4, 0.5), ("a", None, 1, 3, 2, 0.3), ("a", "", 1, 2, 2, 0.2), ("z", "x", 1, 0, 2, None)]
    assert_same_rows(destinations(spark.createDataFrame(rows, FLOW), devices).collect(), want)


def test_only_sudden_new_contacts_are_told(spark):
    rows = [flow(d * DAY, f"dev{i}", f"server{d % 2}") for d in range(4) for i in range(9)]  # all they ever reach within two days
    rows += [flow(2 * DAY + k, "dev3", f"host{k}") for k in range(20)] * 2 + [flow(3 * DAY, "dev3", f"host{k}") for k in range(20)]
    rows += [flow(k, "dev4", f"early{k}") for k in range(50)] + [flow(2 * DAY, None), flow(2 * DAY, "dev5", None)]
    found = new_contacts(spark.createDataFrame(rows, FLOW)).collect()
    assert [tuple(r)[:4] for r in found] == [("dev3", 2, 21, 20)]
    assert abs(found[0]["mean_new"] - 20 / 9) < 1e-9
