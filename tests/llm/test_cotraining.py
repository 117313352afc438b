"""The co-trained quality classifier on documents it has not seen."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from flowscope.llm.cotraining import COLUMNS, CoTraining, _view_rows, log_odds, score_quality, sure_documents, surest, text_view
from tests.llm.conftest import ODD_TEXTS


def test_the_second_view_learns_from_the_first():
    draw = np.random.Generator(np.random.PCG64(3))
    y = draw.integers(0, 2, 3000)
    strong = (y[:, None] * 2 - 1 + draw.normal(0, 0.4, (3000, 3))).astype(np.float32)
    weak = (0.15 * (y[:, None] * 2 - 1) + draw.normal(0, 1, (3000, 60))).astype(np.float32)
    label = np.where(np.arange(3000) < 60, y, -1)

    def right(rounds: int) -> float:
        views, free = [strong, weak], np.flatnonzero(label < 0)
        training = CoTraining([x[label >= 0] for x in views], label[label >= 0])
        training.fit()
        for _ in range(rounds):
            for v, x in enumerate(views):
                for sure_of, top in surest(log_odds(x[free], training.weights[v]), 290, 0.97):
                    training.teach(v, [x[free[top]] for x in views], np.full(len(top), sure_of))
            training.fit()
        return ((training.model().views(views)[1][1000:] > 0) == y[1000:]).mean()

    assert right(4) > right(0) + 0.05


def test_only_the_surest_of_all_other_documents_are_passed_on(spark, make_docs):
    texts = [f"{'good' if i % 2 else 'bad'} words {'x' * (i // 2)}" for i in range(60)]
    docs = make_docs([*enumerate(texts), (100, texts[59]), (101, None), (102, " ")]).repartition(5)
    x = _view_rows(*(docs.toPandas()[c] for c in COLUMNS))
    weights = [np.append(text_view("good") - text_view("bad"), 0).astype(np.float32) * 99, np.zeros(x[1].shape[1] + 1, np.float32)]
    found = sure_documents(docs, weights, np.array([1, 3]), 7, 0.9).toPandas()
    odds = {i: float(log_odds(text_view(t)[None], weights[0])[0]) for i, t in enumerate(texts) if i not in (1, 3)}
    assert set(found["teacher"]) == {0}  # the other view is sure of nothing
    for label, sign in ((1, 1), (0, -1)):
        strength = sorted(found[found["label"] == label]["strength"], reverse=True)
        assert np.allclose(strength, sorted((sign * o for o in odds.values()), reverse=True)[:7], rtol=1e-4)


def test_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(3)) == 0
    scored = score_quality(docs, labels.where(~held)).select("doc_id", "kept").join(labels.where(held), "doc_id").groupBy("quality", "kept").count().collect()
    right = sum(r["count"] for r in scored if r["kept"] == (r["quality"] == 1))
    assert right >= 0.97 * sum(r["count"] for r in scored)


def test_odd_rows(spark, make_docs):
    pick = random.Random(5)
    good = [" ".join(pick.choices(["plain", "words", "of", "the", "day"], k=50)) for _ in range(40)]
    rows = [*enumerate(ODD_TEXTS), *enumerate(good + [t.upper().replace(" ", "!! ") for t in good], 100), (None, good[0]), (100, good[0])]
    labels = spark.createDataFrame([*((100 + i, int(i < 40), None) for i in range(0, 80, 2)), (None, 1, 0), (5, None, 1), (102, 1, 0)], "doc_id long, quality int, toxic int")
    docs = make_docs(rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang"))).withColumn("source", F.lit(None).cast("string")).withColumn("score", F.lit("replaced"))
    got = score_quality(docs, labels).collect()
    assert len(got) == len(rows)
    kept = {r["doc_id"]: r["kept"] for r in got}
    assert all(kept[100 + i] == (i < 40) for i in range(80)) and kept[None]
    assert not any(kept[i] for i in range(4)) and all(r["score"] is None for r in got if r["doc_id"] in range(4))
    without = score_quality(docs, labels.limit(0)).collect()
    assert [r["doc_id"] for r in without if not r["kept"]] == [0, 1, 2, 3]
    assert score_quality(make_docs([]), labels).collect() == []
