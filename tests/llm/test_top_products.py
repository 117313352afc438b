"""The tree search against all products, on clustered, scattered and odd vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowscope.llm import top_products as module
from flowscope.llm.top_products import Best, cover_tree, products, search, top_products


def by_all_products(rows, k, scale=1024, every=3):
    """query_id, rank, vec_id, score over integers of any size."""
    x = {i: [int(np.floor(float(c) * scale)) for c in v] for i, v in rows}
    out = []
    for q in (i for i in x if i % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(x[q], v)), i) for i, v in x.items() if i != q and len(v) == len(x[q]))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def clustered(n, centres, dimension, spread, seed):
    draw = np.random.default_rng(seed)
    middle = draw.standard_normal((centres, dimension))
    return middle[draw.integers(0, centres, n)] + spread * draw.standard_normal((n, dimension))


def test_balls_hold_their_vectors_and_centres_lie_apart():
    x = clustered(3000, 40, 6, 0.01, 1)
    waiting, seen = [cover_tree(x)], 0
    while waiting:
        ball = waiting.pop()
        assert np.linalg.norm(x[ball.rows] - ball.centre, axis=1).max() <= ball.radius + 1e-9
        if ball.parts:
            seen += 1
            assert sorted(np.concatenate([p.rows for p in ball.parts])) == sorted(ball.rows)
            centres = np.array([p.centre for p in ball.parts])
            apart = np.linalg.norm(centres[:, None] - centres, axis=2) + 9 * np.eye(len(centres))
            assert apart.min() > ball.radius / 2
        waiting += ball.parts
    assert seen > 10


def test_far_pairs_are_never_compared(monkeypatch):
    x = np.floor(1024 * clustered(4000, 50, 8, 0.01, 2))
    compared = []
    monkeypatch.setattr(module, "products", lambda a, b: compared.append(len(a) * len(b)) or products(a, b))
    ids = np.arange(len(x))
    best = Best(ids[::40], 10, np.full(100, -np.inf))
    search(x[::40], x, ids, best)
    for q, (scores, _) in zip(ids[::40], best.found):
        assert sorted(scores) == sorted(np.delete(x @ x[q], q))[-10:]
    assert sum(compared) < 0.05 * 100 * len(x)


@pytest.mark.parametrize("spread", [0.02, 3.0])
def test_equals_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(module, "BLOCK", 70)  # several blocks, and chunks of queries
    rows = [(i - 20, v.tolist()) for i, v in enumerate(clustered(400, 12, 5, spread, 4))]
    rows += [(500 + i, rows[0][1]) for i in range(150)]  # a third are copies of one vector
    rows += [(700, [1.0, 2.0]), (702, [2.0, 1.0]), (705, [-1.0, 0.5]), (708, [0.0] * 5), (711, [0.3] * 7), (714, [90000.0] * 5), (715, [80000.0, 1.0, 0.1, 0.0, 1.0])]
    odd = [(801, None), (804, [1.0, None, 1.0, 1.0, 1.0]), (807, [float("nan")] * 5), (810, [float("inf")] * 5), (813, [1e300] * 5), (None, [1.0] * 5), (702, [2.0, 1.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, rank int")
    got = top_products(table, F.col("vec_id") % 3 == 0, k=7, sample=100)
    assert sorted(map(tuple, got.collect())) == by_all_products(rows, 7)


def test_an_empty_table_gives_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_products(table, F.col("vec_id") % 100 == 0).collect() == []
