"""Write a corpus as shards in random order, by a two-pass external shuffle.

The first pass scatters the records by seeded hashes into buckets that fit in
memory; the second brings each bucket into a random order and writes it. A
record's shard follows from its key and the number of shards alone, and one
more shard takes records only into itself. Everything is done with Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard with the highest hash of key and shard number (the lowest, if
    several tie). A new shard wins only the keys for which its hash is higher."""
    draws = [F.struct(F.xxhash64(key, F.lit(s), F.lit(seed)).alias("hash"), F.lit(-s).alias("shard")) for s in range(shards)]
    return -(F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = 1 << 24) -> None:
    """Write ``docs`` (doc_id, text and any others) below ``path``, a folder for each shard.

    Buckets hold about ``bucket_bytes`` of text. Within a shard the records
    stand by bucket, in random order in each; ``place`` numbers them in their
    bucket. Rows with equal ids share a shard, null ids as well; equal rows are
    all written.
    """
    size = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    buckets = -(-size // (shards * bucket_bytes)) or 1
    record = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    scattered = docs.select(
        shard_of(F.col("doc_id"), shards, seed).alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(buckets)).alias("bucket"),
        record.alias("record"),
    )
    # ``shuffle`` is a Fisher-Yates shuffle of the array.
    drawn = scattered.groupBy("shard", "bucket").agg(F.shuffle(F.collect_list("record"), F.lit(seed)).alias("records"))
    placed = drawn.select("shard", "bucket", F.posexplode("records").alias("place", "record"))
    placed.write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: str, *columns: Column) -> DataFrame:
    """The written records: shard, slot (from 0 in each shard) and ``columns``.

    These are computed over the columns of ``schema`` where the files are read,
    so that only they are shuffled when slots are numbered.
    """
    rows = spark.read.schema(f"bucket long, place int, record struct<{schema}>, shard int").parquet(path)
    counts = rows.groupBy("shard", "bucket").count()
    # One row for each bucket, so the running sums stay small.
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    wanted = rows.select("shard", "bucket", "place", "record.*").select("shard", "bucket", "place", F.struct(*columns).alias("record"))
    return wanted.join(starts, ["shard", "bucket"]).select("shard", (F.col("start") + F.col("place")).alias("slot"), "record.*")
