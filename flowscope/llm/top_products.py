"""Exact search for the largest inner products with a pair of cover trees.

One tree holds queries, the other the vectors they are asked about. A node is a
ball around one of its vectors, and its children are smaller balls whose centres
lie apart. No product between two balls exceeds the product of their centres by
more than their radii allow. Where that is below the worst k-th score of a query
node, the pair is dropped with everything below it; all other pairs are opened
until their vectors are compared. So the result is exact, however much is dropped.

The upper levels are shared by all tasks: centres drawn from a sample cut the
vectors into cells, and a query visits those cells that its bound does not rule
out. Below that, each block of a cell has its own trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.session import cut_lineage

#: Most vectors, and most queries, that one task compares at a time.
BLOCK = 4096
#: Balls of so few vectors are not divided.
LEAF = 32
#: Most cells below the shared levels, for vectors of one dimension.
CELLS = 256


@dataclass
class Ball:
    """Vectors within ``radius`` of ``centre``: row numbers, and smaller balls if it is divided."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    parts: list[Ball] = field(default_factory=list)


def cover_tree(x: np.ndarray, leaf: int = LEAF) -> Ball:
    """The rows of ``x`` as nested balls, each level with half the radius,
    down to balls of ``leaf`` vectors.

    The first centre of a level is that of the ball above, and the next ones are
    vectors that no earlier centre covers. A ball whose vectors lie so far from
    each other that every one would be its own centre stays undivided.
    """
    distance = lambda rows, centre: np.sqrt(((x[rows] - centre) ** 2).sum(axis=1))
    every = np.arange(len(x))
    away = distance(every, x[0])
    root = Ball(x[0], float(away.max()), every)
    waiting = [(root, away)]
    while waiting:
        ball, away = waiting.pop()
        if len(ball.rows) <= leaf or ball.radius == 0:
            continue
        parts, rest, centre = [], ball.rows, ball.centre
        while len(rest):
            near = away <= ball.radius / 2
            parts.append((Ball(centre, float(away[near].max()), rest[near]), away[near]))
            rest = rest[~near]
            if len(parts) >= 32 and len(ball.rows) - len(rest) < 1.5 * len(parts):
                break
            if len(rest):
                centre = x[rest[0]]
                away = distance(rest, centre)
        if not len(rest):
            ball.parts = [part for part, _ in parts]
            waiting += parts
    return root


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of whole-numbered vectors: exact in doubles up to 2^53, else as integers."""
    if len(a) and len(b) and (a**2).sum(axis=1).max() * (b**2).sum(axis=1).max() >= 2.0**104:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


class Best:
    """The ``k`` best so far for each query, ties to the smaller id, and what it must reach at least."""

    def __init__(self, ids: np.ndarray, k: int, least: np.ndarray):
        self.ids, self.k, self.least = ids, k, least.astype(float)
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ids]

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        for q, row in zip(queries.tolist(), scores):
            ok = (row >= self.least[q]) & (ids != self.ids[q])
            if not ok.any():
                continue
            score, found = np.append(self.found[q][0], row[ok]), np.append(self.found[q][1], ids[ok])
            if len(score) > self.k:
                ok = score >= np.partition(score, -self.k)[-self.k]
                score, found = score[ok], found[ok]
                best = np.lexsort((found, -score))[: self.k]
                score, found = score[best], found[best]
                self.least[q] = max(self.least[q], score[-1])
            self.found[q] = score, found


def search(queries: np.ndarray, x: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Bring ``best`` up to date with the rows of ``x``, named ``ids``.

    Going down the tree of queries, each ball passes on the balls of vectors
    that it can't rule out, opened to its own size. At the bottom they are
    visited by falling bound, until none can add to the result.
    """

    def bounds(asking: Ball, held: list[Ball]) -> np.ndarray:
        centres, radius = np.array([b.centre for b in held]), np.array([b.radius for b in held])
        middle = centres @ asking.centre
        reach = np.linalg.norm(asking.centre) * radius + (np.linalg.norm(centres, axis=1) + radius) * asking.radius
        return middle + reach + 1e-9 * (abs(middle) + reach) + 1  # results are whole numbers

    waiting = [(cover_tree(queries, 1), [cover_tree(x)])]
    while waiting:
        asking, held = waiting.pop()
        bound = bounds(asking, held)
        near = [(-b, i, ball) for i, (b, ball) in enumerate(zip(bound.tolist(), held)) if b > best.least[asking.rows].min()]
        if asking.parts:
            opened = [part for _, _, ball in near for part in (ball.parts if ball.parts and ball.radius >= asking.radius else [ball])]
            waiting += [(part, opened) for part in asking.parts if opened]
            continue
        heapify(near)
        number = len(held)
        while near and -near[0][0] > best.least[asking.rows].min():
            ball = heappop(near)[2]
            if ball.parts:
                for b, part in zip(bounds(asking, ball.parts).tolist(), ball.parts):
                    heappush(near, (-b, number := number + 1, part))
            else:
                best.add(asking.rows, ids[ball.rows], products(queries[asking.rows], x[ball.rows]))


@dataclass
class Cells:
    """The shared levels for vectors of one dimension: a sample, and the centres of its balls."""

    ids: np.ndarray
    sample: np.ndarray
    centres: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, sample: np.ndarray) -> Cells:
        level = [cover_tree(sample)]
        while any(b.parts for b in level):
            below = [part for b in level for part in (b.parts or [b])]
            if len(below) > CELLS:
                break
            level = below
        return cls(ids, sample, np.array([b.centre for b in level]))

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centre of each vector, and its distance."""
        apart = np.stack([((x - c) ** 2).sum(axis=1) for c in self.centres])
        return apart.argmin(axis=0), np.sqrt(apart.min(axis=0))

    def least(self, ids: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
        """The k-th score of each query within the sample, which its result can't fall below."""
        scores = products(x, self.sample).astype(float)
        scores[ids[:, None] == self.ids] = -np.inf
        return np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(x), -np.inf)


def whole_numbers(embedding: Column, scale: int) -> Column:
    """``scale`` times each component, rounded down, as doubles; null if a component
    is null or not finite, or if the vector is so long that a product with another
    one of its length doesn't fit a long."""
    scaled = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    exact = F.when(F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < 2.0**31)), scaled)
    return F.when(F.aggregate(exact, F.lit(0.0), lambda a, x: a + x * x) < 2.0**62, exact)


def _matrix(column: pd.Series | list[bytes], dimension: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<f8").reshape(len(column), dimension)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, sample: int = 4096) -> DataFrame:
    """The ``k`` largest inner products of each query: query_id, rank, vec_id, score.

    Vectors (vec_id, embedding) are first brought to whole numbers, ``scale``
    times as large. Queries are the rows for which ``is_query`` holds; candidates
    are all rows but those with the query's own vec_id. Ties go to the smaller
    vec_id. Of rows that repeat a vec_id the least vector counts. Rows without
    vec_id, and vectors that ``whole_numbers`` can't bring to numbers, take no
    part; vectors of different dimensions are never compared. ``sample`` bounds
    the vectors from which the shared levels are drawn; it does not change results.
    """
    numbers = whole_numbers(F.col("embedding"), scale)
    rows = vectors.select(F.col("vec_id").cast("long"), numbers.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
    rows = cut_lineage(rows.groupBy("vec_id").agg(F.min(F.struct("vector", "asks")).alias("r")).select("vec_id", "r.*", F.size("r.vector").alias("dimension")), "vectors")
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vec_id", "dimension", "vector").toPandas()
    cells = {int(d): Cells.of(g["vec_id"].to_numpy(), np.array(g["vector"].tolist(), float).reshape(len(g), int(d))) for d, g in drawn.groupby("dimension")}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, ([b] for b in batches)):
            for d in table["dimension"].unique().to_pylist():
                part = table.filter(pc.equal(table["dimension"], d))
                ids, asks = part["vec_id"].to_numpy(), part["asks"].to_numpy()
                x = part["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), d)
                # A dimension that the sample lacks is one cell without bounds.
                cell, away = cells[d].place(x) if d in cells else (np.zeros(len(ids), int), np.full(len(ids), np.inf))
                least = np.full(len(ids), -np.inf)
                if d in cells and asks.any():
                    least[asks] = cells[d].least(ids[asks], x[asks], k)
                yield pa.RecordBatch.from_pydict(
                    {"dimension": pa.array(np.full(len(ids), d, np.int32)), "cell": pa.array(cell.astype(np.int32)), "away": pa.array(away), "vec_id": pa.array(ids), "vector": pa.array([v.tobytes() for v in x], pa.binary()), "asks": pa.array(asks), "least": pa.array(least)}
                )

    schema = "dimension int, cell int, away double, vec_id long, vector binary, asks boolean, least double"
    placed = cut_lineage(rows.mapInArrow(place, schema), "cells")
    # At most CELLS rows for each dimension.
    known = placed.groupBy("dimension", "cell").agg(F.max("away").alias("radius"), F.count("*").alias("rows"), F.count_if("asks").alias("queries")).toPandas()
    held = {int(d): g for d, g in known.groupby("dimension")}
    blocks = {(int(r.dimension), int(r.cell)): -(-int(r.rows) // BLOCK) for r in known.itertuples()}
    chunks = {d: -(-int(g["queries"].sum()) // BLOCK) for d, g in held.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector to its block, once for every chunk of queries; each query to all blocks of the cells it must visit."""
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                out = []
                for d, cell, _, vec_id, vector, asks, least in zip(*(c.to_pylist() for c in batch.slice(low, 256).columns), strict=True):
                    mixed = vec_id * 2654435761 >> 16
                    out += [(d, cell, mixed % blocks[d, cell], chunk, vec_id, vector, None) for chunk in range(chunks[d])]
                    if asks:
                        there = held[d]["cell"].to_numpy()
                        if d in cells:
                            x, centres, radius = np.frombuffer(vector, "<f8"), cells[d].centres[there], held[d]["radius"].to_numpy()
                            there = there[centres @ x + np.linalg.norm(x) * radius * (1 + 1e-9) + 1 > least]
                        out += [(d, c, block, mixed % chunks[d], vec_id, vector, least) for c in there.tolist() for block in range(blocks[d, c])]
                types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.float64()]
                names = ["dimension", "cell", "block", "chunk", "vec_id", "vector", "least"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, types, strict=True)], names=names)

    def compare(group: pa.Table) -> pa.Table:
        asking, told = group.filter(group["least"].is_valid()), group.filter(group["least"].is_null())
        out = Best(asking["vec_id"].to_numpy(), k, asking["least"].to_numpy())
        if len(asking) and len(told):
            d = group["dimension"][0].as_py()
            search(_matrix(asking["vector"].to_pylist(), d), _matrix(told["vector"].to_pylist(), d), told["vec_id"].to_numpy(), out)
        counts = [len(ids) for _, ids in out.found]
        scores, ids = (np.concatenate([np.empty(0, np.int64), *c]).astype(np.int64) for c in (zip(*out.found) if out.found else ((), ())))
        return pa.table({"query_id": np.repeat(out.ids, counts).astype(np.int64), "vec_id": ids, "score": scores})

    dealt = placed.mapInArrow(deal, "dimension int, cell int, block long, chunk long, vec_id long, vector binary, least double")
    found = dealt.groupBy("dimension", "cell", "block", "chunk").applyInArrow(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
