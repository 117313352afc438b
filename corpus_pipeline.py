"""Prepare a corpus for training: drop poor documents, cut repeated passages,
keep one document of each group of near-copies, and pack the rest.

Each stage takes ``(spark, docs, folder)``, works on all that the stage before
it kept, and returns a table. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm import queries
from flowscope.llm.cotraining import score_quality
from flowscope.llm.line_dedup import remove_repeated_passages
from flowscope.llm.near_duplicates import near_duplicates
from flowscope.llm.packing import pack_documents
from flowscope.llm.quality_rules import apply_quality_rules
from flowscope.session import cut_lineage


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").where("doc_id IS NOT NULL").distinct(), "doc_id", "left_anti").select(docs.columns)


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the two-view classifier finds poor, and those without words."""
    return score_quality(docs, queries.labels(spark, folder)).where("kept").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the counting rules or read unlike trusted ones.
    Documents without an id stay."""
    return _without(docs, apply_quality_rules(docs, queries.trusted(spark, folder)).where("NOT kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has. A document of which nothing
    remains is dropped, and n_chars follows the text."""
    left = remove_repeated_passages(docs).where(r"removed_lines = 0 OR text RLIKE '\\S'")
    return left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies, once. Of
    rows with one id only equal texts are dropped; those without an id all stay."""
    left = _without(docs, near_duplicates(docs, n=5, percent=80).where("NOT kept"))
    return left.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"]).union(left.where("doc_id IS NULL"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048, with the tokens of each piece.
    Workers that still hold what earlier stages remember keep fewer words."""
    return pack_documents(docs, queries.tokenizer("byte_bpe_50k.json"), end_id=0, with_ids=True, remember=250_000)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written and read back."""
    docs = queries.documents(spark, folder)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
