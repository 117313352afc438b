"""Tokenize whole texts quickly: every distinct word goes through the tokenizer once.

Byte-level and word-level BPE tokenizers never join characters across the step
from a non-blank character to a blank one. A text is therefore cut at exactly
those steps, each piece (a blank and the word behind it) is encoded by the
``tokenizers`` library the first time it is seen, and a text's ids are the ids
of its pieces, one after another.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

#: Unicode White_Space, what the tokenizers' split patterns mean by ``\s``.
BLANK = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BLANK_BEFORE_CUT = re.compile(f"[{BLANK}][ \n]|\0")
_PIECES = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
#: Latin letters, without the one whose lower case ends in a combining dot.
LETTER = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
#: A letter or digit, then ASCII punctuation: no token spans this step either.
_MARK_BEHIND_WORD = re.compile(rf"(?<=[0-9{LETTER}])(?=[!-/:-@\[-^`{{-~])")
_PLAIN_WORD = re.compile(rf"[ \n]?[{LETTER}]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    itself if it is printable, else the next free one from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class SegmentEncoder(dict):
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    The dictionary maps a piece to its ids. It stops growing at ``remember``
    pieces: frequent words come early, and pieces beyond it are encoded anew.
    A new piece such as " word," is put together from " word" and ",". Plain
    words go to the tokenizer's BPE model, all else through its whole pipeline.
    """

    def __init__(self, tokenizer_file: str, remember: int = 500_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.by_word = self.model.end_of_word_suffix is not None
        names = byte_characters()
        letters = "".join(map(chr, range(0xC0, 0x250)))
        # Some letters' lower case lies far from them.
        self.in_bytes = {ord(c): "".join(names[b] for b in c.encode()) for c in {*" \n", *letters, *letters.lower()}}
        self.remember = remember

    def __missing__(self, piece: str) -> bytes:
        if _PLAIN_WORD.fullmatch(piece) and (self.by_word or piece[0] != "\n"):
            word = (piece.strip().lower() if self.by_word else piece).translate(self.in_bytes)
            out = array("I", [t.id for t in self.model.tokenize(word)]).tobytes()
        elif "<|" not in piece and (cut := _MARK_BEHIND_WORD.search(piece)):
            out = self[piece[: cut.start()]] + self[piece[cut.start() :]]
        else:
            out = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(self) < self.remember:
            self[piece] = out
        return out

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for a null or empty one."""
        if not text:
            return b""
        if _BLANK_BEFORE_CUT.search(text):
            pieces = _PIECES.findall(text)
        else:
            pieces = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        return b"".join(map(self.__getitem__, pieces))


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str, remember: int = 500_000) -> SegmentEncoder:
    """This process's encoder for a tokenizer; it keeps what it has seen from task to task."""
    return SegmentEncoder(tokenizer_file, remember)
