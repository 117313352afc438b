"""Message classification, typing and numbering."""

from __future__ import annotations

import os

import pytest

from flowscope.sources import feed_sql
from flowscope.sources import messages as m
from tests.conftest import assert_same_rows, duck_rows

# Made-up feed messages for the test, one per validation edge case.
CASES = [
    ("#1,1,a,d,6,p,q,5,7,1,1", "ok"),
    ("##1,1,a,d,6,p,q,5,7,1,1", "ok"),
    ("#1,1,a,d,6,p,q,5,7,1,1,extra", "ok"),
    ("#1,1,,d,6,p,q,5,7,1,1", "ok"),
    ("#1,1,a,d,6,p,q,-2147483648,2147483647,1,1", "ok"),
    ("# 1 ,\t2,a,d,+6,p,q,007,7,1,1\r\n", "ok"),
    ("1,1,a,d,6,p,q,5,7,1,1", "unframed"),
    (" #1,1,a,d,6,p,q,5,7,1,1", "unframed"),
    ("", "unframed"),
    ("#1,1,a,d,6,p,q,5.0,7,1,1", "malformed"),
    ("#1,1,a,d,6,p,q,1e3,7,1,1", "malformed"),
    ("#1,1,a,d,6,p,q,1_000,7,1,1", "malformed"),
    ("#1,1,a,d,6,p,q,0x10,7,1,1", "malformed"),
    ("#1,1,a,d,6,p,q,NaN,7,1,1", "malformed"),
    ("#1,1,a,d,6,p,q,12 3,7,1,1", "malformed"),
    ("#1,1,a,d,6,p,q,٣٤,7,1,1", "malformed"),
    ("#1,1,a,d,6,p,q,５,7,1,1", "malformed"),
    ("#1,1,a,d,6,p,q,,7,1,1", "malformed"),
    ("#1,1,a,d,6,p,q,5,7,1,1#2,1,b", "malformed"),
    ("#1,1,a", "malformed"),
    ("#1,1,a,d,6,p,q,5,7,2147483648,1", "out_of_range"),
    ("#2147483648,1,a,d,6,p,q,5,7,1,1", "out_of_range"),
    ("#1,1,a,d,6,p,q,5,7,1,99999999999999999999999", "out_of_range"),
]


@pytest.fixture(scope="module")
def feed(spark):
    rows = [(i + 1, v) for i, (v, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "seq bigint, value string")


def test_reasons(feed):
    got = dict(m.classify_messages(feed).collect())
    for i, (_, reason) in enumerate(CASES):
        assert got[i + 1] == reason, CASES[i]


def test_typed_fields_keep_text_and_parse_integers(feed):
    flows, count = m.accepted_flows(feed)
    by_seq = {r["seq"]: r for r in flows.collect()}
    assert count == sum(1 for _, r in CASES if r == "ok")
    assert by_seq[4]["SrcDevice"] == ""
    spaced = by_seq[6]
    assert (spaced["Time"], spaced["Duration"], spaced["Protocol"], spaced["SrcPackets"]) == (1, 2, 6, 7)
    assert spaced["DstBytes"] == 1
    assert sorted(r["n"] for r in by_seq.values()) == list(range(1, count + 1))


def test_summary_always_has_four_reasons(spark):
    empty = spark.createDataFrame([], "seq bigint, value string")
    assert sorted(m.reject_summary(empty).collect()) == sorted(
        [("malformed", 0), ("ok", 0), ("out_of_range", 0), ("unframed", 0)]
    )


def test_numbering_across_many_blocks(spark, small):
    feed = m.read_messages(spark, f"{small}/flow_messages.parquet")
    one, n1 = m.accepted_flows(feed)
    many, n2 = m.accepted_flows(feed.repartition(7), rows_per_block=37)
    assert n1 == n2
    assert sorted(one.select("seq", "n").collect()) == sorted(many.select("seq", "n").collect())


@pytest.mark.parametrize(
    "name, sql",
    [
        ("classify", feed_sql.CLASSIFY_MESSAGES_SQL),
        ("accepted", feed_sql.ACCEPTED_FLOWS_SQL),
        ("quarantine", feed_sql.REJECT_QUARANTINE_SQL),
        ("summary", feed_sql.REJECT_SUMMARY_SQL),
    ],
)
def test_against_sql(spark, small, name, sql):
    feed = m.read_messages(spark, f"{small}/flow_messages.parquet")
    frames = {
        "classify": lambda: m.classify_messages(feed),
        "accepted": lambda: m.accepted_flows(feed)[0],
        "quarantine": lambda: m.reject_quarantine(feed),
        "summary": lambda: m.reject_summary(feed),
    }
    assert_same_rows(frames[name]().collect(), duck_rows(small, sql))


def test_odd_feed_matches_sql(spark, data_dir):
    odd = f"{data_dir}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    feed = m.read_messages(spark, f"{odd}/flow_messages.parquet")
    assert_same_rows(m.accepted_flows(feed)[0].collect(), duck_rows(odd, feed_sql.ACCEPTED_FLOWS_SQL))


def test_plan_has_no_python(spark, small, capsys):
    feed = m.read_messages(spark, f"{small}/flow_messages.parquet")
    m.accepted_rows(feed).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Python" not in plan
    assert "ReadSchema" in plan


def test_filters_on_the_reason_repeat_no_check(spark):
    messages = spark.createDataFrame([(1, "#")], "seq bigint, value string")
    plan = m.reject_quarantine(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 7  # one for each integer field
