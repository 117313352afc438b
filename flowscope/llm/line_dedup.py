"""Remove passages that an earlier document, or an earlier place, already has.

A passage is a run of whole lines. Each shortest run of at least ``least_words``
words is a window, and its smallest line hash is its fingerprint: wherever two
texts share a run that long, they share a window and so a fingerprint. A
fingerprint is stored once for all windows around it that select it, and one
that stands in a single place is dropped at once. From every place of the others
the match is extended over the lines before and after until it is long enough,
and the runs found are compared with the earliest place that has them. Together
the matched ones cover a shared run to both of its ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.session import cut_lineage

FINGERPRINT = {"fingerprint": pa.int64(), "line": pa.int32(), "place": pa.int32(), "lines": pa.list_(pa.int32()), "words": pa.list_(pa.int32()), "hashes": pa.list_(pa.int64())}
RUN = {"first": pa.int32(), "last": pa.int32(), "content": pa.int64()}
SOURCE = {"doc_id": pa.int64(), "text_hash": pa.int64()}
SOURCE_COLUMNS = "doc_id long, text_hash long"


def shortest_runs(words: list[int], least_words: int) -> list[tuple[int, int]]:
    """(first, last) of the shortest runs of at least ``least_words`` words that
    start or end at each line, by the number of words of each line."""
    runs, low, total = set(), 0, 0
    for high, n in enumerate(words):
        total += n
        while total >= least_words:  # each start's shortest run ends at the first line that fills it
            runs.add((low, high))
            total -= words[low]
            low += 1
        if low and total + words[low - 1] >= least_words:
            runs.add((low - 1, high))
    return sorted(runs)


def selected(hashes: list[int], low: int, high: int) -> int:
    """The place of the window's smallest hash, the first of equal ones."""
    return min(range(low, high + 1), key=hashes.__getitem__)


def fingerprints(text: str, least_words: int) -> list[tuple[int, int, int, list[int], list[int], list[int]]]:
    """The window minima of a text: hash, line, and its place among the lines of all
    windows that select it, given by number, words and hash. Lines without words
    don't count."""
    found = [(i, len(line.split()), xxhash.xxh3_64_intdigest(line.strip()) - (1 << 63)) for i, line in enumerate(text.split("\n")) if line.strip()]
    if not found:
        return []
    lines, words, hashes = map(list, zip(*found))
    reach: dict[int, tuple[int, int]] = {}
    for low, high in shortest_runs(words, least_words):
        least = selected(hashes, low, high)
        a, b = reach.get(least, (low, high))
        reach[least] = min(a, low), max(b, high)
    return [(hashes[i], lines[i], i - a, lines[a : b + 1], words[a : b + 1], hashes[a : b + 1]) for i, (a, b) in reach.items()]


def extended(place: int, lines: list[int], words: list[int], hashes: list[int], least_words: int) -> list[tuple[int, int, int]]:
    """(first line, last line, hash of all lines) for the runs around a fingerprint that
    select it, each extended before and after it until it has ``least_words`` words."""
    runs = [(low, high) for low, high in shortest_runs(words, least_words) if low <= place <= high and selected(hashes, low, high) == place]
    return [(lines[low], lines[high], xxhash.xxh3_64_intdigest(repr(hashes[low : high + 1])) - (1 << 63)) for low, high in runs]


def _slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, so that a worker holds few rows as Python objects."""
    return (batch.slice(low, rows) for batch in batches for low in range(0, batch.num_rows, rows))


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [[]] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values(), strict=True)], names=[*columns])


def _repeated(rows: DataFrame, key: str, place: list[str], heavy: int = 1000) -> DataFrame:
    """``rows`` whose ``key`` stands in several places, with the ``earliest`` of them.

    Keys with over a ``heavy``-th of all rows are fewer than ``heavy``, so they are
    sent to the rows; only rows of the other keys are brought together by key.
    """
    places = rows.groupBy(key).agg(F.min(F.struct(*place)).alias("earliest"), F.max(F.struct(*place)).alias("_latest"), F.count("*").alias("_rows"))
    places = cut_lineage(places.where("earliest <> _latest").select(key, "earliest", "_rows"), "places")
    often = F.col("_rows") > rows.count() / heavy
    hot, others = F.broadcast(places.where(often).drop("_rows")), places.where(~often).drop("_rows")
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(others, key))


def remove_repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` (doc_id, text and any others) without later copies of passages,
    and removed_lines, how many lines each text lost.

    Of a run of lines with at least ``least_words`` words that several places
    share, the one with the smallest doc_id stays, and in one text the first;
    shorter repeats stay everywhere. A null doc_id comes before all others.
    Rows equal in doc_id and text count as one document and stay alike. A null
    text stays null, and a text that only repeats others becomes empty. A
    column of ``docs`` named removed_lines is replaced.
    """

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            ids, hashes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            yield _batch([(i, h, *f) for i, h, t in zip(ids, hashes, batch.column(2), strict=True) for f in fingerprints(t.as_py(), least_words)], SOURCE | FINGERPRINT)

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            places = zip(*(column.to_pylist() for column in batch.columns), strict=True)
            yield _batch([(i, h, *run) for i, h, *around in places for run in extended(*around, least_words)], SOURCE | RUN)

    doc_id, text_hash = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    texts = docs.where("text IS NOT NULL").select(doc_id, text_hash, "text")
    found = texts.mapInArrow(select, f"{SOURCE_COLUMNS}, fingerprint long, line int, place int, lines array<int>, words array<int>, hashes array<long>")
    shared = _repeated(cut_lineage(found, "fingerprints"), "fingerprint", ["doc_id", "text_hash", "line"])
    around = shared.select("doc_id", "text_hash", "place", "lines", "words", "hashes")
    matches = cut_lineage(around.mapInArrow(extend, f"{SOURCE_COLUMNS}, first int, last int, content long"), "matches")
    repeated = _repeated(matches, "content", ["doc_id", "text_hash", "first", "last"])
    elsewhere = ~(F.col("doc_id").eqNullSafe(F.col("earliest.doc_id")) & (F.col("text_hash") == F.col("earliest.text_hash")))
    later = repeated.where(elsewhere | (F.col("first") > F.col("earliest.last")))
    runs = later.groupBy("doc_id", "text_hash").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("cut"))

    kept_columns = [c for c in docs.columns if c != "removed_lines"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept_columns)).alias("doc"), doc_id, text_hash)
    matched = rows.join(runs, rows["doc_id"].eqNullSafe(runs["doc_id"]) & (rows["text_hash"] == runs["text_hash"]), "left")
    lines = F.split("doc.text", "\n")
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("cut"))
    text = F.when(F.col("cut").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n"))
    removed = F.coalesce(F.size("cut"), F.lit(0)).alias("removed_lines")
    return matched.select(*(text.alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in kept_columns), removed)
