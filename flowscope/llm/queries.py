"""Jobs over a folder of tables: documents, labels, pages and embeddings.

Each takes ``(spark, folder)`` and returns what its operator made, with texts,
ids and files condensed to counts and checksums, so that runs can be compared.
The tokenizers are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm.cotraining import score_quality
from flowscope.llm.fill_in_middle import fill_in_middle, restored
from flowscope.llm.lexicon import encode
from flowscope.llm.line_dedup import remove_repeated_passages
from flowscope.llm.main_text import main_text
from flowscope.llm.near_duplicates import near_duplicates
from flowscope.llm.nearest import nearest
from flowscope.llm.packing import pack_documents
from flowscope.llm.quality_rules import apply_quality_rules
from flowscope.llm.sharding import read_shards, shard_of, write_shards
from flowscope.llm.token_file import read_token_file, write_token_file
from flowscope.llm.top_products import top_products
from flowscope.session import scratch_path


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as a token file, read it back, and give each document's
    place, number of ids and checksum."""
    path = scratch_path(spark, "tokens")
    write_token_file(documents(spark, folder), path, tokenizer("word_bpe_49k.json"), end_id=2)
    ids = F.col("ids")
    return read_token_file(spark, path).select("doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into sequences of 2048 tokens."""
    return pack_documents(documents(spark, folder), tokenizer("byte_bpe_50k.json"), end_id=0)


def bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the corpus with the compiled lexicon, decode it again, and give
    checksums of both."""
    coded = encode(documents(spark, folder), tokenizer("word_bpe_49k.json"), decoded=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def trusted(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that people found good."""
    return labels(spark, folder).where("quality = 1")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the corpus by the counting rules and by likeness to trusted documents."""
    return apply_quality_rules(documents(spark, folder), trusted(spark, folder))


def shuffled_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Write the corpus as shuffled shards, read them back, and give each
    document's place, and its shard if there were one more."""
    path, docs = scratch_path(spark, "shards"), documents(spark, folder)
    write_shards(docs, path, shards)
    text = F.coalesce("text", F.lit(""))
    digests = [F.col("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), shard_of(F.col("doc_id"), shards + 1).alias("grown_shard")]
    placed = read_shards(spark, path, "doc_id long, text string", *digests)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the corpus by near-copies: 3-word shingles that overlap by 85 %."""
    return near_duplicates(documents(spark, folder), n=3, percent=85)


def quality_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Train the two-view quality classifier and score the whole corpus."""
    scored = score_quality(documents(spark, folder), labels(spark, folder))
    return scored.select("doc_id", "text_score", "meta_score", "score", "kept")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has."""
    return remove_repeated_passages(documents(spark, folder)).select("doc_id", "text", "removed_lines")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest inner products of every hundredth embedding, exactly."""
    return top_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def rearranged_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange half of the corpus for filling in the middle, and give checksums
    of the new texts and of those restored from them."""
    found = fill_in_middle(documents(spark, folder))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
