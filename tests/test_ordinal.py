"""Blocked ordinals, running sums and next-value lookups against plain windows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from flowscope.operators.ordinal import next_in_key, running_sums, with_ordinal


def test_ordinal_is_gap_free_rank(spark):
    rng = random.Random(7)
    keys = rng.sample(range(1, 10_000_000), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(5)
    numbered, count = with_ordinal(df, "k", "n", rows_per_block=50)
    assert count == 3000
    got = dict((r["k"], r["n"]) for r in numbered.collect())
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_far_off_values_leave_every_block_small(spark):
    # All but two values lie within a thousandth of the whole range.
    keys = [-(10**15), *range(20_000), 10**15]
    numbered, count = with_ordinal(spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(7), "k", "n", rows_per_block=1000)
    assert count == len(keys)
    rows = numbered.withColumn("task", F.spark_partition_id()).withColumn("file", F.input_file_name()).collect()
    assert {r["k"]: r["n"] for r in rows} == {k: i for i, k in enumerate(keys, 1)}
    sizes = Counter(r["file"] for r in rows)
    assert len(sizes) > 15 and max(sizes.values()) < 2000


def test_rows_left_by_parsing_are_numbered_without_gaps(spark):
    df = spark.range(3000).withColumnRenamed("id", "k").repartition(5)
    odd = lambda rows: rows.where("k % 2 = 1").selectExpr("k", "k * 10 AS v")
    numbered, count = with_ordinal(df, "k", "n", rows_per_block=50, parse=odd)
    assert count == 1500
    assert sorted(map(tuple, numbered.collect())) == [(k, 10 * k, i) for i, k in enumerate(range(1, 3000, 2), 1)]


def test_ordinal_of_empty_input(spark):
    df = spark.createDataFrame([], "k bigint")
    numbered, count = with_ordinal(df, "k")
    assert count == 0 and numbered.count() == 0


def test_running_sums_match_window(spark):
    rng = random.Random(3)
    # One hot key holding most rows, as a skewed device would.
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randrange(30)}", w, rng.randrange(-5, 50)) for w in range(2000)]
    df = spark.createDataFrame(rows, "key string, w bigint, v bigint")
    got = running_sums(df, ["key"], "w", {"run": "v"}, block=64)
    want = df.withColumn("run", F.sum("v").over(Window.partitionBy("key").orderBy("w")))
    assert sorted(got.select("key", "w", "run").collect()) == sorted(want.select("key", "w", "run").collect())


def test_global_running_sums(spark):
    df = spark.createDataFrame([(w, w % 7) for w in range(500)], "w bigint, v bigint")
    got = {r["w"]: r["run"] for r in running_sums(df, [], "w", {"run": "v"}, block=16).collect()}
    acc = 0
    for w in range(500):
        acc += w % 7
        assert got[w] == acc


def test_next_in_key_matches_lead(spark):
    rng = random.Random(5)
    rows = sorted({(f"k{rng.randrange(5)}", rng.randrange(3000)) for _ in range(1500)})
    df = spark.createDataFrame(rows, "key string, w bigint")
    got = next_in_key(df, ["key"], "w", "nxt", 99999, block=32)
    want = df.withColumn("nxt", F.coalesce(F.lead("w").over(Window.partitionBy("key").orderBy("w")), F.lit(99999)))
    assert sorted(got.select("key", "w", "nxt").collect()) == sorted(want.select("key", "w", "nxt").collect())
