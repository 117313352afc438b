"""Best-fit packing: put documents of any length into few sequences of one length."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.segments import encoder
from flowscope.session import cut_lineage

PIECE = "number long, doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenBins:
    """Open bins by what they can still take, in a segment tree over 0 to ``size``.

    A node counts the bins below it, so the tightest bin that fits is found by
    one walk up and one walk down, in time logarithmic in ``size``.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: dict[int, list[int]] = defaultdict(list)

    def _add(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) with the least room of at least ``length``."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.bins[room].pop()


def best_fit_decreasing(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """(bin, offset in it) for each length, the longest placed first."""
    bins, opened, out = OpenBins(size), 0, [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, number = bins.take_tightest(lengths[i]) or (size, opened)
        opened += number == opened
        out[i] = number, size - room
        bins.put(room - lengths[i], number)
    return out


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, size: int, with_ids: bool = False, remember: int = 500_000) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), end each with ``end_id``, and cut those
    longer than ``size`` into pieces of ``size``; the first piece takes the rest.

    A null or empty text is its end id alone. ``number`` tells pieces apart.
    ``with_ids`` adds the piece's ids as little-endian unsigned 32-bit bytes.
    ``remember`` bounds the words whose ids a worker keeps; fewer take more time.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, numbers = encoder(tokenizer_file, remember), count(TaskContext.get().partitionId() << 40)
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                rows = batch.slice(low, 1024)
                found = []
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
                    ids = words.encode(text) + end
                    n = len(ids) // 4
                    bounds = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                    for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        part = ids[4 * a : 4 * b]
                        found.append((next(numbers), doc_id, piece, a, b - a, zlib.crc32(part), *([part] if with_ids else [])))
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["number", "doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                columns = list(zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names[: len(columns)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE + (", ids binary" if with_ids else ""))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048, with_ids: bool = False, group: int = 1 << 15, remember: int = 500_000) -> DataFrame:
    """Place every piece of every document: ``token_pieces`` plus sequence_id and offset.

    Pieces are dealt at random into groups of about ``group``, and each group is
    packed by best fit decreasing. A group leaves at most a few sequences part
    empty, so the total stays close to that of one packing over all pieces.
    Repeated rows are packed each on its own.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_file, end_id, size, with_ids, remember), "pieces")
    groups = -(-pieces.count() // group) or 1
    columns = [c.split()[0] for c in PIECE.split(", ")]

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        placed = best_fit_decreasing(rows["length"].tolist(), size)
        first = int(rows["bucket"].iloc[0]) << 32
        return rows.drop(columns="bucket").assign(sequence_id=[first + b for b, _ in placed], offset=[o for _, o in placed])

    dealt = pieces.select(*columns, F.pmod(F.xxhash64("number"), F.lit(groups)).alias("bucket"))
    packed = dealt.groupBy("bucket").applyInPandas(place, PIECE + ", sequence_id long, offset long")
    if with_ids:
        packed = packed.join(pieces.select("number", "ids"), "number")
    return packed.drop("number")
