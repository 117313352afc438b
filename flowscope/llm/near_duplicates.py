"""Near-duplicate documents: circulant MinHash, banding, and exact checks.

A signature needs two permutations only. The first scatters a text's word
shingles over a fixed range; the second is shifted by one place for each
coordinate, so all coordinates of a shingle stand side by side in memory.
Documents whose signatures agree in a band are candidates. Candidates that hang
together form a cluster, each text is sent to its cluster once, and links are
confirmed there on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.llm.graph import connected_components
from flowscope.session import cut_lineage

COORDINATES = 320
RANGE = 1 << 20
#: Most texts, and most shingles, that one task compares with each other.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 2_000_000
PIVOTS = 32


class WordHashes(dict):
    """64-bit hashes of words; it remembers the first 200,000."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < 200_000:
            self[word] = value
        return value


@lru_cache(maxsize=1)
def _hashes() -> WordHashes:
    return WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct ``n``-word shingles, A to Z in lower case.

    Words are the runs between ASCII blanks. Fewer than ``n`` words are one
    shingle; without words the set is empty.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(_hashes().__getitem__, words), np.uint64, len(words))
    k = min(n, len(words))
    out = np.full(len(words) - k + 1, k, np.uint64)
    for i in range(k):
        out = mix(out) + h[i : len(h) - k + 1 + i]
    return np.unique(mix(out))


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.Generator(np.random.PCG64(20))
    scatter, ranks = (draw.permutation(RANGE).astype(np.uint32) for _ in range(2))
    return scatter, np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:COORDINATES]]), COORDINATES)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Coordinate k is the least rank of the scattered shingles, moved on by k places."""
    scatter, ranks = _permutations()
    at = scatter[(shingles % np.uint64(RANGE)).astype(np.int64)]
    return np.min([ranks[at[i : i + 512]].min(axis=0) for i in range(0, len(at), 512)], axis=0)


def rows_per_band(percent: int) -> int:
    """The longest band with which a pair just similar enough is missed at most once in 100,000."""
    return max(r for r in range(1, 17) if r == 1 or math.log1p(-((percent / 100) ** r)) * (COORDINATES // r) <= math.log(1e-5))


def bands(shingles: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` coordinates and its number."""
    cut = signature(shingles)[: COORDINATES // rows * rows].reshape(-1, rows).astype(np.uint64)
    out = np.arange(len(cut), dtype=np.uint64)
    for i in range(rows):
        out = mix(out) + cut[:, i]
    return mix(out).view(np.int64)


def sketches(docs: DataFrame, n: int, rows: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the shingle set and its bands; null without words."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), n) for t in batch.column(1)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    "bands": pa.array([bands(s, rows) if len(s) else None for s in sets], pa.list_(pa.int64())),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, bands array<long>")


class SetBlock:
    """The shingle sets of a few texts, with for each shingle the texts that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.codes = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[np.argsort(codes, kind="stable")]
        self.ends = np.cumsum(np.bincount(codes))

    def similar(self, i: int, percent: int) -> np.ndarray:
        """The texts whose overlap with text ``i`` is at least ``percent`` of their union."""
        codes = self.codes[i]
        begins = np.where(codes > 0, self.ends[codes - 1], 0)
        counts = self.ends[codes] - begins
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        common = np.bincount(self.holders[np.repeat(begins, counts) + steps], minlength=len(self.sizes))
        return np.flatnonzero(100 * common >= percent * (self.sizes + self.sizes[i] - common))


def linked(sets: list[np.ndarray], groups: np.ndarray, percent: int, ask: np.ndarray | None = None) -> np.ndarray:
    """``groups`` of the texts, joined wherever two texts are similar enough.

    A text is asked for its partners until all outside the largest group have
    been: no link can then be left between two groups. ``ask`` names the texts
    to ask instead.
    """
    block, groups = SetBlock(sets), groups.copy()
    waiting = np.ones(len(sets), bool) if ask is None else ask.copy()
    while waiting.any():
        rest = waiting
        if ask is None:
            names, counts = np.unique(groups, return_counts=True)
            if counts.max() > 1:
                rest = waiting & (groups != names[counts.argmax()])
            if not rest.any():
                break
        i = int(np.flatnonzero(rest)[0])
        waiting[i] = False
        met = np.unique(groups[np.append(block.similar(i, percent), i)])
        groups[np.isin(groups, met)] = met[0]
    return groups


def _confirm(n: int, percent: int):
    """For a block of texts: edges that tie each to the smallest text it hangs together with."""

    def edges(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["doc_id"].to_numpy()
        groups = rows["component"].to_numpy() if "component" in rows else ids
        ask = rows["asks"].to_numpy() if "asks" in rows else None
        return pd.DataFrame({"a": ids, "b": linked([shingle_set(t, n) for t in rows["text"]], groups, percent, ask)})

    return edges


def _blocked(members: DataFrame, everywhere: Column) -> DataFrame:
    """Deal a cluster's texts into its blocks, some of them into every block."""
    own = F.array(F.pmod(F.xxhash64("doc_id", F.lit("block")), F.col("blocks")))
    return members.withColumn("block", F.explode(F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(own)))


def _confirmed_components(docs: DataFrame, clusters: DataFrame, n: int, percent: int) -> DataFrame:
    """node, component over the links between similar texts of the same cluster.

    A cluster beyond one block's size is dealt into several, and a few of its
    texts go to every block, which ties most of the cluster together. Whatever
    then stands outside its largest part is compared with all of it, block by
    block.
    """
    size = clusters.groupBy("cluster").agg(F.count("*").alias("docs"), F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("long").alias("blocks"))
    # Clusters grow with the corpus, so they are never broadcast, not even where they would still fit.
    texts = docs.select(F.col("doc_id").cast("long"), "text").hint("merge")
    members = cut_lineage(clusters.join(size, "cluster").join(texts, "doc_id"), "members")
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit("pivot")), F.col("docs")) < PIVOTS)
    first = _blocked(members, pivot).select("cluster", "block", "doc_id", "text")
    edges = cut_lineage(first.groupBy("cluster", "block").applyInPandas(_confirm(n, percent), "a long, b long"), "links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    parts = large.join(connected_components(edges).withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    main = parts.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.sum("count").alias("all"), F.max("count").alias("most"))
    chunks = F.ceil((F.col("all") - F.col("most")) / BLOCK_DOCS).cast("long")
    parts = cut_lineage(parts.join(main, "cluster").where("all > most").withColumn("chunks", chunks).withColumn("outside", F.col("component") != F.col("main")), "parts")
    # Each group holds one block of the cluster and one chunk of the texts outside its main part.
    chunk = F.pmod(F.xxhash64("doc_id", F.lit("chunk")), F.col("chunks"))
    asked = _blocked(parts.where("outside"), F.lit(True)).withColumn("chunk", chunk).withColumn("asks", F.lit(True))
    told = _blocked(parts, F.lit(False)).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).withColumn("asks", F.lit(False))
    columns = ["cluster", "block", "chunk", "doc_id", "text", "component", "asks"]
    more = asked.select(columns).union(told.select(columns)).groupBy("cluster", "block", "chunk").applyInPandas(_confirm(n, percent), "a long, b long")
    return connected_components(edges.union(more).union(parts.select("doc_id", "component")))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) by near-copies: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of ``n``-word shingles share at
    least ``percent`` % of their union. component_id is the smallest doc_id that
    can be reached over links, and that document is kept. Texts without words
    are linked with nothing. Rows with a null doc_id belong to no component and
    are kept; rows that repeat a doc_id share its component.
    """
    found = cut_lineage(sketches(docs, n, rows_per_band(percent)), "sketches")
    # Equal sets are one text from here on; its smallest doc_id stands for all.
    classes = cut_lineage(found.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "classes")
    distinct = found.join(classes.select(F.col("first").alias("doc_id"), "digest"), ["doc_id", "digest"])
    banded = cut_lineage(distinct.select("doc_id", F.explode("bands").alias("band")), "bands")
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last").select("band", "a")
    candidates = connected_components(banded.join(shared, "band").select("a", F.col("doc_id").alias("b")))
    clusters = distinct.select("doc_id", "n_shingles").distinct().join(candidates.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "doc_id")
    components = _confirmed_components(docs, cut_lineage(clusters, "clusters"), n, percent)

    tied = classes.join(components.withColumnRenamed("node", "first"), "first", "left").where("copies > 1 OR component <> first").select("digest", F.coalesce("component", "first").alias("component_id"))
    out = found.select("doc_id", "n_shingles", "digest").join(tied, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
