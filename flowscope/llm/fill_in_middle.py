"""Fill-in-the-middle: reorder texts so that a model learns to complete a gap.

A text may be cut behind each of its units, which are words or characters. The
offsets of these places form a compressed set: stretches of 2^16 bytes each have
a container of the kind that stores theirs in the least room (a sorted array, a
bitmap, or runs), and running counts tell which container holds the k-th place.
So a cut after any number of units is one search and one select in a container.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that one container covers.
SPAN = 1 << 16
#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


class ArrayContainer:
    """Few places: their offsets in order."""

    def __init__(self, marks: np.ndarray):
        self.places = np.flatnonzero(marks).astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.places[k])


class BitmapContainer:
    """Many scattered places: one bit for each byte of text."""

    def __init__(self, marks: np.ndarray):
        self.words = np.packbits(np.pad(marks, (0, -len(marks) % 64)), bitorder="little").view("<u8")

    def select(self, k: int) -> int:
        upto = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        word = int(np.searchsorted(upto, k, side="right"))
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[k - (int(upto[word - 1]) if word else 0)])


class RunContainer:
    """Neighbouring places: where each run begins, and how many places end with it."""

    def __init__(self, marks: np.ndarray):
        steps = np.flatnonzero(np.diff(np.pad(marks, 1).astype(np.int8)))
        self.first, ends = steps[::2], steps[1::2]
        self.upto = np.cumsum(ends - self.first)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.upto, k, side="right"))
        return int(self.first[run]) + k - (int(self.upto[run - 1]) if run else 0)


def _container(marks: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    runs = np.count_nonzero(marks[1:] > marks[:-1]) + int(marks[0])
    sizes = {ArrayContainer: 2 * np.count_nonzero(marks), BitmapContainer: SPAN // 8, RunContainer: 4 * runs}
    return min(sizes, key=sizes.__getitem__)(marks)


class CutPlaces:
    """The places of a text behind which it may be cut, from a mark for each byte."""

    def __init__(self, marks: np.ndarray):
        parts = [marks[low : low + SPAN] for low in range(0, len(marks), SPAN)]
        self.containers = [_container(p) for p in parts]
        self.before = np.cumsum([0, *map(np.count_nonzero, parts)])

    def __len__(self) -> int:
        return int(self.before[-1])

    def offset(self, units: int) -> int:
        """The byte offset behind the first ``units`` units."""
        if units == 0:
            return 0
        i = int(np.searchsorted(self.before, units - 1, side="right")) - 1
        return SPAN * i + self.containers[i].select(units - 1 - int(self.before[i])) + 1


def unit_ends(data: np.ndarray, unit: str) -> np.ndarray:
    """A mark for each byte of a UTF-8 text that ends a unit: a ``character``, or
    a ``word`` with the ASCII blanks before it. Blanks at the end are one word."""
    after = np.append(data[1:], 0)[: len(data)]
    if unit == "character":
        return (after & 0xC0) != 0x80
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    ends = ~blank & np.append(blank[1:], True)
    ends[-1:] = True
    return ends


def rearranged(text: bytes, key: bytes, percent: int, suffix_first: int, unit: str, marks: tuple[str, str, str] = MARKS) -> tuple[int, str, int | None, int | None, bytes]:
    """(units, form, characters of the prefix, of the middle, the new text).

    The first four words of the SHA-256 of ``key`` draw both cuts, whether the
    text is rearranged, and its form.
    """
    data = np.frombuffer(text, np.uint8)
    places = CutPlaces(unit_ends(data, unit))
    cut_a, cut_b, chance, order = np.frombuffer(sha256(key).digest()[:16], ">u4").tolist()
    before_prefix, before_suffix, before_middle = (m.encode() for m in marks)
    if not text or chance % 100 >= percent or any(m.encode() in text for m in marks):
        return len(places), "plain", None, None, text
    a, b = (places.offset(n) for n in sorted((cut_a % (len(places) + 1), cut_b % (len(places) + 1))))
    characters = [int(np.count_nonzero((part & 0xC0) != 0x80)) for part in (data[:a], data[a:b])]
    prefix, suffix = before_prefix + text[:a], before_suffix + text[b:]
    form, parts = ("spm", (suffix, prefix)) if order % 100 < suffix_first else ("psm", (prefix, suffix))
    return len(places), form, *characters, b"".join((*parts, before_middle, text[a:b]))


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first: int = 80, unit: str = "word", seed: int = 42) -> DataFrame:
    """Rearrange about ``percent`` % of ``docs`` (doc_id, text): doc_id, n, form,
    prefix_chars, middle_chars, output.

    ``n`` counts the text's units. Of the rearranged texts, ``suffix_first`` %
    have the form ``spm`` (suffix, prefix, middle) and the others ``psm``; the
    rest is ``plain``, and so are texts that are empty or hold one of ``MARKS``.
    ``seed`` and doc_id draw everything, so a row comes out alike in any table;
    a null doc_id is drawn as an empty one. A null text counts as empty. Rows
    that repeat a doc_id are rearranged each on its own.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                rows = [(i, *rearranged(t or b"", f"{seed}:{'' if i is None else i}".encode(), percent, suffix_first, unit)) for i, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(rearrange, schema)
    return found.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in MARKS))
    prefix, suffix = (F.when(form == "psm", F.get(parts, F.lit(i))).otherwise(F.get(parts, F.lit(3 - i))) for i in (1, 2))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.get(parts, F.lit(3)), suffix))
