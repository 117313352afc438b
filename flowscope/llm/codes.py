"""Directly addressable codes: compact integers with random access to each one.

Every value is cut into 8-bit chunks, lowest first. Level 0 holds the first
chunk of all values, level 1 the second chunk of those that need one, and so
on. A bitmap per level marks the values that go on, and a directory of running
counts turns "which of them is mine" (the rank) into one lookup and a count
over at most ``BLOCK`` bits. So any value is read without decoding others.

Layout, little-endian: the number of levels (u32), then for each level its
length (u32), its chunks, its bitmap and its directory (u32 each).
"""

from __future__ import annotations

import numpy as np

BLOCK = 512


def _sizes(n: int) -> tuple[int, int, int]:
    return n, (n + 7) // 8, 4 * (n // BLOCK + 1)


def pack(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers."""
    rest, levels = np.asarray(values, dtype=np.uint32), []
    while len(rest) or not levels:
        more = rest > 0xFF
        ones = np.concatenate(([0], np.cumsum(more)))[:: BLOCK].astype("<u4")
        levels += [np.uint32(len(rest)).tobytes(), rest.astype(np.uint8).tobytes(), np.packbits(more, bitorder="little").tobytes(), ones.tobytes()]
        rest = rest[more] >> 8
    return np.uint32(len(levels) // 4).tobytes() + b"".join(levels)


class Codes:
    """Read access to packed values, straight from the buffer."""

    def __init__(self, buffer: bytes):
        self.levels, at = [], 4
        for _ in range(int.from_bytes(buffer[:4], "little")):
            n = int.from_bytes(buffer[at : at + 4], "little")
            at += 4
            parts = []
            for size, kind in zip(_sizes(n), (np.uint8, np.uint8, "<u4"), strict=True):
                parts.append(np.frombuffer(buffer, dtype=kind, count=size // np.dtype(kind).itemsize, offset=at))
                at += size
            self.levels.append(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def _rank(self, level: int, i: int) -> int:
        """How many of the level's first ``i`` values go on."""
        _, bits, ones = self.levels[level]
        begin = i // BLOCK * BLOCK
        return int(ones[i // BLOCK]) + int(np.unpackbits(bits[begin // 8 : (i + 7) // 8], count=i - begin, bitorder="little").sum())

    def __getitem__(self, i: int) -> int:
        return int(self.read(i, i + 1)[0])

    def read(self, begin: int, end: int) -> np.ndarray:
        """The values from ``begin`` up to ``end``; nothing before them is decoded."""
        out = np.zeros(end - begin, dtype=np.uint32)
        where = np.arange(end - begin)
        for level, (chunks, bits, _) in enumerate(self.levels):
            if begin == end:
                break
            out[where] |= chunks[begin:end].astype(np.uint32) << np.uint32(8 * level)
            first = begin // 8
            more = np.unpackbits(bits[first : (end + 7) // 8], bitorder="little")[begin - 8 * first : end - 8 * first].astype(bool)
            begin = self._rank(level, begin)
            end = begin + int(more.sum())
            where = where[more]
        return out
