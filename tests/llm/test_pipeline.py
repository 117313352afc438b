"""The whole preparation of a small corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from flowscope.session import cut_lineage
from tests.llm.conftest import ODD_TEXTS


def test_stages_keep_clean_documents_and_drop_copies(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [docs]
    for name, stage in corpus_pipeline.STAGES:
        left.append(cut_lineage(stage(spark, left[-1], folder), "stage"))
    assert all(df.columns == docs.columns for df in left[:-1])
    sizes = [df.count() for df in left[:-1]]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = lambda df: df.join(labels.where("quality = 1"), "doc_id").count()
    long_enough = docs.where(F.size(F.split("text", r"\s+")) >= 60)
    assert good(left[2].join(long_enough.select("doc_id"), "doc_id")) >= 0.98 * good(long_enough)
    assert left[4].groupBy("text").count().where("count > 1").isEmpty()
    assert left[5].select("doc_id").distinct().count() == sizes[-1]


def test_stages_take_odd_rows_and_empty_tables(spark, make_docs, tmp_path):
    own = [" ".join(f"word{(7 * i + k * k) % 997}" for k in range(80)) for i in range(12)]
    spark.createDataFrame([(100 + i, i % 2, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = [*enumerate(ODD_TEXTS), *enumerate(own, 100), (100, own[0]), (100, own[1] + " and more"), (None, own[2])]
    for docs in (make_docs(rows), make_docs([])):
        for _, stage in corpus_pipeline.STAGES[1:]:
            left = cut_lineage(stage(spark, docs, str(tmp_path)), "stage")
            if docs.isEmpty():
                assert left.isEmpty()
        assert corpus_pipeline.quality_classifier(spark, docs, str(tmp_path)).columns == docs.columns
    kept = corpus_pipeline.near_dedup(spark, make_docs(rows), str(tmp_path)).collect()
    assert sorted(r["text"] for r in kept if r["doc_id"] == 100) == sorted([own[0], own[1] + " and more"])
    assert [r["text"] for r in kept if r["doc_id"] is None] == [own[2]]
