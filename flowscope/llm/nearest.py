"""Nearest neighbours by inner product: p-stable hashing with many probes.

Vectors get one more component that brings them all to the same length, so the
largest inner product is the smallest distance. A table projects them on a few
Gaussian directions and cuts each projection into cells; a bucket is one cell
in each direction. A query visits a table's buckets in the order of their
chance to hold a neighbour, until the chances add up to its goal. Each bucket
ranks its vectors for all visiting queries by their exact products, and the
best of all buckets and tables are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: About how many vectors, and how many queries, one task compares at a time.
BLOCK = 4096


@dataclass
class Tables:
    """Projections of each hash table, and what is known of neighbours.

    ``likeness`` is the typical share of its own squared length that a query
    has in common with its k-th neighbour; it sets how far probes must spread.
    """

    directions: np.ndarray  # tables x (dimension + 1) x projections
    length: float  # of the longest vector
    width: float
    likeness: float
    goal: float

    def places(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """tables x vectors x projections, in units of a random vector's spread."""
        spare = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, self.length**2 - (vectors**2).sum(axis=1)))
        scale = np.linalg.norm(vectors, axis=1) if query else self.length
        return np.einsum("nd,tdp->tnp", np.column_stack([vectors, spare]) / np.reshape(scale, (-1, 1)), self.directions)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """tables x vectors: the bucket of each vector."""
        return _code(np.clip(np.floor(self.places(vectors, False) / self.width) + self.reach, 0, 2 * self.reach - 1))

    @property
    def reach(self) -> int:
        return math.ceil(4 / self.width)

    def probes(self, vectors: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(table, query, its buckets in order) until their chances reach the goal."""
        edges = np.arange(-self.reach, self.reach + 1) * float(self.width)
        edges[0], edges[-1] = -np.inf, np.inf
        below = np.vectorize(lambda z: 0.5 * math.erfc(-z / math.sqrt(2)), otypes=[float])
        spread = math.sqrt(1 - self.likeness**2)
        for table, places in enumerate(self.places(vectors, True)):
            chance = np.diff(below((edges - self.likeness * places[:, :, None]) / spread), axis=2)
            for query, cells in enumerate(chance):
                joint = cells[0]
                for c in cells[1:]:
                    joint = np.multiply.outer(joint, c)
                order = np.argsort(-joint, axis=None, kind="stable")
                visited = 1 + np.searchsorted(np.cumsum(joint.ravel()[order]), self.goal)
                yield table, query, _code(np.stack(np.unravel_index(order[:visited], joint.shape), axis=-1))


def _code(cells: np.ndarray) -> np.ndarray:
    return (cells.astype(np.int64) * 64 ** np.arange(cells.shape[-1])).sum(axis=-1)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the rows that can be compared: the vector
    is not null, not zero, and all its components are finite."""
    e = F.col("embedding").cast("array<double>")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), e.alias("embedding")).where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())


def build_tables(vectors: DataFrame, k: int, tables: int = 2, projections: int = 4, width: float = 3.0, recall: float = 0.97, sample: int = 64) -> Tables | None:
    """Draw the projections, and measure ``likeness`` by comparing ``sample``
    vectors with all. The vectors must be of one dimension. None if there is
    nothing to search."""
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    size, longest, dimension = vectors.agg(F.count("*"), F.max(length), F.max(F.size("embedding"))).first()
    if not size:
        return None
    asked = [np.array(r["embedding"]) for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()]
    asked = np.array([a / np.linalg.norm(a) for a in asked])

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.empty((len(asked), 0))
        for batch in batches:
            top = -np.sort(-np.hstack([top, asked @ np.array(batch.column(0).to_pylist()).reshape(-1, dimension).T]), axis=1)[:, : k + 1]
        yield pa.RecordBatch.from_pydict({"query": pa.array(np.repeat(np.arange(len(asked)), top.shape[1]), pa.int32()), "score": pa.array(top.ravel())})

    # Each task returns the k + 1 best for each sampled vector, which is one of them itself.
    ranked = vectors.select("embedding").mapInArrow(best, "query int, score double").withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"))))
    farthest = ranked.where(F.col("rank") <= k + 1).groupBy("query").agg(F.min("score").alias("score")).agg(F.median("score")).first()[0]
    draw = np.random.Generator(np.random.PCG64(7)).standard_normal((tables, dimension + 1, min(projections, dimension + 1)))
    directions = np.linalg.qr(draw)[0] * math.sqrt(dimension + 1)  # Gaussian directions, at right angles within a table
    return Tables(directions, longest, width, float(np.clip(farthest / longest, 0, 0.999)), 1 - (1 - recall) ** (1 / tables))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, **settings: float) -> DataFrame:
    """The ``k`` nearest found for each query: query_id, rank, vec_id, score.

    Queries are the rows of ``vectors`` (vec_id, embedding) for which
    ``is_query`` holds; candidates are all rows but those with the query's own
    vec_id. Ties go to the smaller vec_id, and rows that repeat a vec_id count
    once. Vectors that are null or zero or hold null or non-finite components
    take no part. Vectors of different dimensions are never compared: each
    dimension is searched on its own, with its own tables.
    """
    rows = usable(vectors).dropDuplicates(["vec_id"])
    size = F.size("embedding")
    found = [_nearest_of_one_dimension(rows.where(size == r[0]), is_query, k, **settings) for r in rows.select(size).distinct().orderBy(size).collect()]
    return reduce(DataFrame.union, found) if found else rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")


def _nearest_of_one_dimension(rows: DataFrame, is_query: Column, k: int, **settings: float) -> DataFrame:
    tables = build_tables(rows, k, **settings)
    schema = "bucket long, block int, vec_id long, embedding array<double>, query boolean"
    dimension = tables.directions.shape[1] - 1

    def deal(sizes: dict[int, int] | None):
        """Rows by table and bucket. Without ``sizes``, only their buckets."""

        def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low in range(0, batch.num_rows, 256):
                    yield from one(batch.slice(low, 256))

        def one(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            ids, lists = np.array(batch.column(0).to_pylist(), np.int64), batch.column(1).to_pylist()
            x, asks = np.array(lists).reshape(-1, dimension), np.array(batch.column(2).to_pylist(), bool)
            if not len(x):
                return
            place = tables.buckets(x) + (np.arange(len(tables.directions))[:, None] << 40)
            if sizes is None:
                yield pa.RecordBatch.from_pydict({"bucket": pa.array(place.ravel())})
                return
            blocks, drawn = np.array([[-(-sizes[b] // BLOCK) for b in row] for row in place.tolist()]), np.abs(ids * 2654435761) // 65536
            # Each block of vectors meets each block of queries in a group of its own.
            at = [(place.ravel(), (drawn % blocks * query_blocks + q).ravel(), np.tile(np.arange(len(x)), len(place)), False) for q in range(query_blocks)]
            for table, i, buckets in tables.probes(x[asks]):
                found = [(b, s) for b in (buckets + (table << 40)).tolist() for s in range(-(-sizes.get(b, 0) // BLOCK))]
                if found:
                    b, s = np.array(found).T
                    i = np.flatnonzero(asks)[i]
                    at.append((b, s * query_blocks + drawn[i] % query_blocks, np.full(len(b), i), True))
            for bucket, block, i, query in at:
                flat = pa.ListArray.from_arrays(np.arange(len(i) + 1, dtype=np.int32) * dimension, pa.array(x[i].ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(block.astype(np.int32)), pa.array(ids[i]), flat, pa.array(np.full(len(i), query))], names=[c.split()[0] for c in schema.split(", ")])

        return rows

    marked = rows.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    query_blocks = max(1, -(-marked.where("asks").count() // BLOCK))
    # At most (2 * reach) ** projections buckets in each table, however many vectors there are.
    sizes = {r["bucket"]: r["count"] for r in marked.mapInArrow(deal(None), "bucket long").groupBy("bucket").count().collect()}

    def rank(group: pd.DataFrame) -> pd.DataFrame:
        held, asking = group[~group["query"]].sort_values("vec_id"), group[group["query"]]
        x, ids = np.array(held["embedding"].tolist()).reshape(-1, dimension), held["vec_id"].to_numpy()
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for query, vector in zip(asking["vec_id"], asking["embedding"], strict=True) if len(held) else ():
            score = (x * vector).sum(axis=1)  # row by row, so that equal vectors have equal scores
            score[ids == query] = -np.inf
            most = min(k, len(score))
            best = np.flatnonzero(score >= np.partition(score, -most)[-most])
            best = best[np.lexsort((ids[best], -score[best]))][:k]
            best = best[ids[best] != query]
            out.append((np.full(len(best), query), ids[best], score[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)), strict=True)))

    found = marked.mapInArrow(deal(sizes), schema).groupBy("bucket", "block").applyInPandas(rank, "query_id long, vec_id long, score double")
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return merged.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
