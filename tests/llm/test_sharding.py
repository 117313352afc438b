"""Shards hold every record once, in random order, and grow by taking records only."""

from __future__ import annotations

import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from flowscope.llm.sharding import read_shards, shard_of, write_shards
from tests.llm.conftest import DOCS, ODD_TEXTS


def written(spark, docs, shards, **how):
    path = tempfile.mkdtemp(prefix="run-") + "/shards"
    write_shards(docs, path, shards, **how)
    return read_shards(spark, path, DOCS, *map(F.col, docs.columns)).collect()


def test_all_records_are_written_to_gapless_slots(spark, make_docs):
    rows = [*enumerate(ODD_TEXTS), (None, "no id"), (None, "no id"), *((i, f"text {i}") for i in range(100, 900))]
    got = written(spark, make_docs(rows), 5, bucket_bytes=2000)
    key = lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    assert sorted(((r["doc_id"], r["text"]) for r in got), key=key) == sorted(rows, key=key)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append((r["slot"], r["doc_id"] or 0))
    assert set(slots) == set(range(5))
    for placed in slots.values():
        order = [i for _, i in sorted(placed)]
        assert sorted(s for s, _ in placed) == list(range(len(placed)))
        steps = sum(a < b for a, b in zip(order, order[1:])) / len(order)
        assert 0.35 < steps < 0.65  # neither in the order of ids nor against it


def test_one_more_shard_takes_records_only_into_itself(spark):
    moved = spark.range(20_000).select(shard_of(F.col("id"), 7).alias("a"), shard_of(F.col("id"), 8).alias("b"), shard_of(F.col("id"), 1).alias("one")).groupBy("a", "b", "one").count().collect()
    assert all(r["b"] in (r["a"], 7) and r["one"] == 0 for r in moved)
    new = sum(r["count"] for r in moved if r["b"] == 7)
    assert abs(new - 2500) < 250


def test_no_records(spark, make_docs):
    assert written(spark, make_docs([]), 3) == []


def test_extra_columns_are_no_trouble(spark, make_docs):
    docs = make_docs([(i, f"text {i}") for i in range(50)])
    extra = docs.select("*", *(F.lit("an extra column").alias(c) for c in ("shard", "slot", "bucket", "size")))
    path = tempfile.mkdtemp(prefix="run-") + "/shards"
    write_shards(extra, path, 3)
    got = read_shards(spark, path, DOCS, F.col("doc_id"), F.col("text")).collect()
    assert sorted(map(tuple, got)) == sorted(tuple(r)[:4] for r in written(spark, docs, 3))
