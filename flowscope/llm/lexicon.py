"""Word-level BPE with a compiled lexicon of frequent words.

The most frequent words of the corpus are encoded once and compiled into a
minimal acyclic transducer: words share both their beginnings and their
endings, and the numbers on the path of a word add up to its place in a table
of token ids. Executors map the compiled file into memory and look up all words
of a block together. Words outside the lexicon are merged by the BPE rules, so
the ids are those of the tokenizer whatever the lexicon holds.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.llm.segments import BLANK, byte_characters

_SEPARATORS = re.compile("[\x1c-\x1f]")  # blank to str.split, but not to a tokenizer


class WordBpe:
    """The rules of a word-level BPE tokenizer file: normal form C, lower case,
    blanks dropped, words split by its pattern, then merges by rank. The ids of
    up to ``remember`` parts of words are kept."""

    def __init__(self, tokenizer_file: str, remember: int = 0):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, end, names = model["vocab"], model["end_of_word_suffix"], byte_characters()
        #: Two neighbouring symbols as one number, to the merge's rank and the new symbol as another.
        self.step = {vocab[a] << 20 | vocab[b]: i << 20 | vocab[a + b] for i, (a, b) in enumerate(model["merges"])}
        self.inner, self.last = [vocab[c] for c in names], [vocab[c + end] for c in names]
        self.merged: dict[str, bytes] = {}
        self.remember = remember
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"[^\s", f"[^{BLANK}"))
        self.names = np.array([t for t, _ in sorted((vocab | self.special).items(), key=lambda x: x[1])], dtype=object)

    def words(self, text: str | None) -> list[str]:
        """The normalised words of a text, blanks dropped; special tokens stand alone."""
        if not text:
            return []
        if "<|" in text and len(parts := self.split_special.split(text)) > 1:
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.words(part))]
        # A capital sigma is lowered without regard to its place in the word. A tag that only lower case made special is kept apart.
        text = normalize("NFC", text).replace("Σ", "σ").lower().replace("<|", "<\0|")
        return re.split(f"[{BLANK}]+", text.strip(BLANK_CHARACTERS)) if _SEPARATORS.search(text) else text.split()

    def merge(self, word: str) -> bytes:
        """The ids of one normalised word, as little-endian unsigned 32-bit bytes."""
        if word in self.special:
            return array("I", [self.special[word]]).tobytes()
        if word.isalpha() and max(word) < "\u0250":  # letters stay together
            return self._merge_part(word)
        return b"".join(map(self._merge_part, self.pattern.findall(word.replace("<\0|", "<|"))))

    def _merge_part(self, part: str) -> bytes:
        if (known := self.merged.get(part)) is not None:
            return known
        data, step, none = part.encode(), self.step.get, 1 << 60
        ids = [*map(self.inner.__getitem__, data[:-1]), self.last[data[-1]]]
        steps = [step(a << 20 | b, none) for a, b in zip(ids, ids[1:])]
        while steps and (best := min(steps)) < none:
            i = steps.index(best)
            ids[i : i + 2] = [best & 0xFFFFF]
            del steps[i]
            if i:  # only pairs with the new symbol have changed
                steps[i - 1] = step(ids[i - 1] << 20 | ids[i], none)
            if i < len(steps):
                steps[i] = step(ids[i] << 20 | ids[i + 1], none)
        out = array("I", ids).tobytes()
        if len(self.merged) < self.remember:
            self.merged[part] = out
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The names of tokens with one blank between them, special ones included."""
        return " ".join(self.names[ids])


BLANK_CHARACTERS = "".join(c for c in map(chr, range(0x3001)) if re.match(f"[{BLANK}]", c))


def compile_lexicon(words: dict[str, bytes]) -> np.ndarray:
    """The minimal acyclic transducer of ``words`` (word to ids), as one array.

    States are numbered so that equal endings are one state. An arc is a state
    and a byte, its target, and how many words pass by before those behind it.
    """
    entries = sorted((w.encode(), ids) for w, ids in words.items())
    known: dict[tuple, int] = {}
    states: list[tuple] = []  # (accepts a word, ((byte, state), ...))
    behind: list[int] = []  # words accepted from each state on

    def freeze(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(states)
            states.append(key)
            behind.append(key[0] + sum(behind[s] for _, s in key[1]))
        return known[key]

    path, last = [[False, []]], b""
    for word in chain((w for w, _ in entries), [b""]):
        shared = len(os.path.commonprefix([word, last]))
        for i in range(len(last), shared, -1):  # what no later word can change
            path[i - 1][1].append((last[i - 1], freeze(path.pop())))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] |= bool(word)
        last = word
    root = freeze(path[0])

    arcs = []
    for state, (accepts, out) in enumerate(states):
        passed = int(accepts)
        for byte, target in out:
            arcs.append((state << 8 | byte, target, passed))
            passed += behind[target]
    ends = np.cumsum([0, *(len(ids) // 4 for _, ids in entries)])
    columns = [*np.array(arcs, dtype=np.uint32).reshape(-1, 3).T, [accepts for accepts, _ in states], ends, np.frombuffer(b"".join(ids for _, ids in entries), "<u4")]
    return np.concatenate([[root, *map(len, columns)], *columns]).astype("<u4")


class Lexicon:
    """Look up many words at once in a compiled lexicon."""

    def __init__(self, data: np.ndarray):
        self.root, bounds = int(data[0]), np.cumsum([7, *data[1:7].astype(np.int64)])
        self.arc, self.target, self.passed, self.accepts, self.ends, self.ids = (data[a:b] for a, b in zip(bounds, bounds[1:]))
        self.ids = memoryview(self.ids).cast("B") if len(self.ids) else b""

    def find(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word, or None where the lexicon lacks it."""
        if not words or not len(self.arc):
            return [None] * len(words)
        coded = [w.encode() for w in words]
        text = np.frombuffer(b"".join(coded), np.uint8)
        left = np.array([len(c) for c in coded])
        at = np.cumsum(left) - left
        state, place = np.full(len(words), self.root, np.int64), np.zeros(len(words), np.int64)
        alive, found = np.arange(len(words)), np.full(len(words), -1, np.int64)
        while len(alive):
            done = left[alive] == 0
            ends = alive[done]
            ends = ends[self.accepts[state[ends]] == 1]
            found[ends] = place[ends]
            alive = alive[~done]
            key = (state[alive] << 8 | text[at[alive]]).astype(np.uint32)
            arc = np.minimum(np.searchsorted(self.arc, key), len(self.arc) - 1)
            on = self.arc[arc] == key
            alive, arc = alive[on], arc[on]
            state[alive], place[alive] = self.target[arc], place[alive] + self.passed[arc]
            at[alive] += 1
            left[alive] -= 1
        ends = 4 * self.ends.astype(np.int64)
        return [None if p < 0 else bytes(self.ids[a:b]) for p, a, b in zip(found.tolist(), ends[found].tolist(), ends[found + 1].tolist(), strict=True)]


def frequent_words(docs: DataFrame, size: int, sample: int | None = None) -> list[str]:
    """The ``size`` most frequent blank-separated words of all documents, in lower case.
    With ``sample``, of about so many documents, those with the lowest hashes of doc_id."""
    drawn = docs
    if sample is not None:
        share = min(1.0, sample / max(1, docs.count()))
        drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
    word = F.explode(F.split(F.lower("text"), r"[\t-\r ]+")).alias("word")
    top = drawn.select(word).where("word <> ''").groupBy("word").count().orderBy(F.desc("count"), "word").limit(size)
    return [r["word"] for r in top.collect()]


@lru_cache(maxsize=1)
def _rules(tokenizer_file: str, remember: int = 0) -> WordBpe:
    """This process's rules, with the merged words that it remembers."""
    return WordBpe(tokenizer_file, remember)


@lru_cache(maxsize=1)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(np.memmap(SparkFiles.get(name), dtype="<u4", mode="r"))


def encode(docs: DataFrame, tokenizer_file: str, decoded: bool = False, lexicon_words: int = 1 << 16, sample: int | None = None, remember: int = 300_000) -> DataFrame:
    """Token ids of each text of ``docs`` (doc_id, text): doc_id, ids array<int>,
    and, if asked for, ``decoded``, the text that the ids stand for.

    The lexicon holds at most ``lexicon_words`` words, the most frequent ones of the
    corpus, or of about ``sample`` documents if that is set. The driver compiles it and Spark sends it to every executor,
    new ones included. ``remember`` bounds the merged words that a worker keeps.
    None of these changes the ids. A null or empty text, or one of blanks, has
    no ids; repeated rows are encoded each on its own.
    """
    rules = WordBpe(tokenizer_file)
    frequent = {w: rules.merge(w) for text in frequent_words(docs, lexicon_words, sample) for w in rules.words(text)}
    name = f"lexicon-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), name)
    compile_lexicon(frequent).tofile(path)
    docs.sparkSession.sparkContext.addFile(path)

    def batch_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = _rules(tokenizer_file, remember)
        lexicon = _lexicon(name)
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                rows = batch.slice(low, 512)
                texts = [rules.words(t) for t in rows.column(1).to_pylist()]
                distinct = list(set(chain.from_iterable(texts)))
                known = dict(zip(distinct, lexicon.find(distinct), strict=True))
                known |= {w: rules.merge(w) for w, ids in known.items() if ids is None}
                coded = [b"".join(map(known.__getitem__, words)) for words in texts]
                ends = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
                columns = [rows.column(0), pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(coded), "<i4")))]
                if decoded:
                    columns.append(pa.array([rules.decode(np.frombuffer(c, "<i4")) for c in coded], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"][: len(columns)])

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batch_ids, schema)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of a column of token ids. No ids give an empty text, null gives null."""

    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return column.map(_rules(tokenizer_file).decode, na_action="ignore")

    return texts(ids)
