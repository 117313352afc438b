"""Systematic and reservoir samples: laws, a sequential brute force and uniformity."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowscope.operators.sampling import reservoir_draw, reservoir_sample, systematic_sample
from flowscope.plans import shedding_sql
from flowscope.sources import feed_sql
from flowscope.sources.messages import accepted_flows, read_messages
from tests.conftest import assert_same_rows, duck_rows

FLOW = "n bigint, SrcDevice string, SrcPackets int, DstPackets int"


def test_rejected_message_uses_its_turn(spark):
    good = "#1,1,a,d,6,p,q,5,7,1,1"
    # Made-up feed of six messages; the fourth is malformed.
    feed = spark.createDataFrame([(10 * i, good if i != 4 else "#1,x") for i in range(1, 7)], "seq bigint, value string")
    assert sorted(r["seq"] for r in systematic_sample(feed, 2).collect()) == [20, 60]


def test_every_one_keeps_all_accepted(spark, small):
    feed = read_messages(spark, f"{small}/flow_messages.parquet")
    assert systematic_sample(feed, 1).count() == accepted_flows(feed)[1]


def test_systematic_against_sql(spark, small):
    feed = read_messages(spark, f"{small}/flow_messages.parquet")
    assert_same_rows(systematic_sample(feed, 2).collect(), duck_rows(small, feed_sql.SYSTEMATIC_SAMPLE_SQL))
    from flowscope.plans.shedding import systematic_heavy_hitters

    assert_same_rows(systematic_heavy_hitters(spark, small).collect(), duck_rows(small, shedding_sql.SYSTEMATIC_HEAVY_HITTERS_SQL))


def _flows(spark, rows: int):
    return spark.createDataFrame([(n, f"d{n % 17}", n % 9, 1) for n in range(1, rows + 1)], FLOW)


def test_reservoir_equals_sequential_algorithm_r(spark):
    flows = _flows(spark, 3000)
    size, seed = 100, 11
    draws = {r["n"]: r["j"] for r in flows.select("n", reservoir_draw(F.col("n"), size, seed).alias("j")).collect()}
    slots: list[int] = []
    for n in range(1, 3001):
        if n <= size:
            slots.append(n)
        elif draws[n] < size:
            slots[draws[n]] = n
    got = sorted(r["n"] for r in reservoir_sample(flows, size, seed).collect())
    assert got == sorted(slots)


def test_reservoir_size_distinct_and_partition_free(spark):
    flows = _flows(spark, 5000)
    a = sorted(r["n"] for r in reservoir_sample(flows, 300, 5).collect())
    b = sorted(r["n"] for r in reservoir_sample(flows.repartition(9), 300, 5).collect())
    assert a == b and len(a) == 300 and len(set(a)) == 300
    assert sorted(r["n"] for r in reservoir_sample(flows, 9000, 5).collect()) == list(range(1, 5001))


def test_reservoir_is_uniform(spark):
    flows = _flows(spark, 20_000)
    size, q = 500, 0.5
    bound = 4 * (q * (1 - q) / size) ** 0.5
    misses = 0
    for seed in range(12):
        kept = reservoir_sample(flows, size, seed).where(F.col("n") <= 10_000).count()
        misses += abs(kept / size - q) > bound
    assert misses <= 1


def test_full_samples_reproduce_exact_answers(spark, small):
    from flowscope.plans.shedding import accuracy, sample_answers
    from flowscope.sources.messages import accepted_rows

    feed = read_messages(spark, f"{small}/flow_messages.parquet")
    exact = sample_answers(accepted_rows(feed))
    flows, total = accepted_flows(feed)
    for sample in (systematic_sample(feed, 1), reservoir_sample(flows, total + 10, 3)):
        for row in accuracy(exact, sample_answers(sample)).collect():
            assert row["exact_devices"] == row["sample_devices"] == row["common_devices"]
            assert row["precision"] in (None, 1.0) and row["recall"] in (None, 1.0)
