"""Nearest neighbours against a comparison with every vector."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from flowscope.llm import nearest as nn

VECTORS = "vec_id long, embedding array<float>, label int"


def all_pairs(rows, k):
    good = {i: np.array(v, float) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(good))
    x = np.array([good[i] for i in ids])
    out = {}
    for q in ids[ids % 20 == 0]:
        score = np.where(ids == q, -np.inf, (x * good[q]).sum(axis=1))
        best = np.lexsort((ids, -score))[: min(k, len(ids) - 1)]
        out[int(q)] = [(int(ids[i]), score[i]) for i in best]
    return out


def search(spark, rows, k):
    got = nn.nearest(spark.createDataFrame([(i, v, 0) for i, v in rows], VECTORS), F.col("vec_id") % 20 == 0, k).orderBy("query_id", "rank").collect()
    out = {}
    for r in got:
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_recall_on_clustered_and_on_random_vectors(spark, monkeypatch):
    monkeypatch.setattr(nn, "BLOCK", 25)
    draw = np.random.Generator(np.random.PCG64(2))
    centres = draw.normal(size=(30, 24))
    for x in (centres[draw.integers(0, 30, 1200)] + 0.3 * draw.normal(size=(1200, 24)), draw.normal(size=(1200, 24)) * draw.uniform(0.5, 2, (1200, 1))):
        rows = [(i, v.tolist()) for i, v in enumerate(x.astype(np.float32))]
        want, got = all_pairs(rows, 10), search(spark, rows, 10)
        assert set(got) == set(want)
        assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 10 for q in want]) >= 0.9


def test_odd_vectors_and_ties(spark):
    one = [1.0, 2.0, 3.0]
    rows = [(0, one), (20, one), (3, one), (3, one), (1, one), (2, [3.0, 2.0, 1.0]), (None, one), (40, None), (60, [0.0, 0.0, 0.0]), (5, [1.0, None, 1.0]), (6, [float("nan"), 1.0, 1.0]), (7, [float("inf"), 1.0, 1.0]), (80, [-1.0, 0.0, 0.0])]
    assert search(spark, rows, 20) == all_pairs(rows, 20)
    assert search(spark, rows, 2)[20] == [(0, 14.0), (1, 14.0)]
    assert search(spark, [], 5) == {} and search(spark, [(0, one)], 5) == {}


def test_each_dimension_is_searched_on_its_own(spark):
    draw = np.random.Generator(np.random.PCG64(4))
    short = [(i, draw.normal(size=4).astype(np.float32).tolist()) for i in range(100)]
    long = [(i, draw.normal(size=5).astype(np.float32).tolist()) for i in (100, 101, 102)]
    one = [(120, [1.0] * 6)]
    got, want = search(spark, short + long + one, 3), all_pairs(short, 3) | all_pairs(long, 3)
    assert set(got) == set(want) == {0, 20, 40, 60, 80, 100}
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / len(want[q]) for q in want]) >= 0.9


def test_extra_columns_change_nothing(spark):
    draw = np.random.Generator(np.random.PCG64(5))
    rows = [(i, draw.normal(size=4).tolist()) for i in range(60)]
    plain = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    extra = plain.select("*", *(F.lit("an extra column").alias(c) for c in ("asks", "query", "query_id", "rank", "score", "bucket", "block")))
    asked = F.col("vec_id") % 20 == 0
    assert sorted(nn.nearest(extra, asked, 5).collect()) == sorted(nn.nearest(plain, asked, 5).collect()) != []
