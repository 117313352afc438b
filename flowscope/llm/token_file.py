"""A token file: the ids of a whole corpus in document order, with random access.

The file is a folder of two tables. ``segments`` holds runs of whole documents,
each with its ids as directly addressable codes (see ``codes``); ``parts`` says
how many ids stand before each written part. Both go through Spark's committer,
so a lost executor's work is written anew and never twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowscope.llm.codes import Codes, pack
from flowscope.llm.segments import encoder

SEGMENT = "part int, segment int, first_doc long, before long, n_tokens long, doc_ids array<long>, starts array<long>, codes binary"


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, segment_tokens: int = 1 << 20) -> None:
    """Tokenize ``docs`` (doc_id, text) and write the ids below ``path``.

    Documents stand in ascending doc_id order, null ids first; rows that share
    an id stand side by side. A null or empty text is written as its end id
    alone. A segment closes after ``segment_tokens`` ids, at a document's end.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words = TaskContext.get().partitionId(), encoder(tokenizer_file)
        end = np.uint32(end_id).tobytes()
        schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("first_doc", pa.int64()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())), ("codes", pa.binary())])
        before = number = size = 0
        ids, texts, starts = [], [], []

        def close() -> pa.RecordBatch:
            row = [part, number, ids[0], before, size, ids, starts, pack(np.frombuffer(b"".join(texts), dtype="<u4"))]
            return pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                encoded = words.encode(text.as_py()) + end
                ids.append(doc_id)
                starts.append(size)
                texts.append(encoded)
                size += len(encoded) // 4
                if size >= segment_tokens:
                    yield close()
                    before, number, size, ids, texts, starts = before + size, number + 1, 0, [], [], []
        if ids:
            yield close()

    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENT).write.parquet(f"{path}/segments")
    parts = spark.read.schema(SEGMENT).parquet(f"{path}/segments").groupBy("part").agg(F.min("first_doc").alias("first_doc"), F.sum("n_tokens").alias("n_tokens"))
    # One row for each written part, so this running sum stays small whatever the corpus holds.
    earlier = Window.orderBy(F.col("first_doc").asc_nulls_first(), "part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("part", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("part_start")).write.parquet(f"{path}/parts")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and
    its ids as little-endian unsigned 32-bit bytes."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = Codes(row["codes"])
                ids = codes.read(0, len(codes)).astype("<u4").tobytes()
                bounds = [*row["starts"], len(codes)]
                first = row["part_start"] + row["before"]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array([first + s for s in row["starts"]], pa.int64()),
                        "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    }
                )

    return _with_part_start(spark, path).mapInArrow(documents, "doc_id long, start long, ids binary")


def read_tokens(spark: SparkSession, path: str, first: int, count: int) -> list[int]:
    """``count`` ids of the corpus from position ``first`` on. Only the segments
    that hold them are read, and only these ids are decoded."""
    begin = F.col("part_start") + F.col("before")
    rows = _with_part_start(spark, path).where((begin < first + count) & (begin + F.col("n_tokens") > first)).select(begin.alias("begin"), "n_tokens", "codes").orderBy("begin")
    out: list[int] = []
    for row in rows.toLocalIterator():
        out += Codes(bytes(row["codes"])).read(max(0, first - row["begin"]), min(row["n_tokens"], first + count - row["begin"])).tolist()
    return out


def _with_part_start(spark: SparkSession, path: str) -> DataFrame:
    segments = spark.read.schema(SEGMENT).parquet(f"{path}/segments")
    parts = spark.read.schema("part int, part_start long").parquet(f"{path}/parts")
    return segments.join(F.broadcast(parts), "part")  # a row for each partition that wrote the file
