"""Segment-wise tokenizing, directly addressable codes and the token file."""

from __future__ import annotations

import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowscope.llm.codes import Codes, pack
from flowscope.llm.segments import LETTER, SegmentEncoder
from flowscope.llm.token_file import read_token_file, read_tokens, write_token_file
from tests.llm.conftest import ODD_TEXTS

SCRAPS = ["a", "The", " ", "  ", "\n", "\n\n", " \n", "\t", "é", "́", "1", "23", "!", "..", "'s", "'re", "\xa0", "<|endoftext|>", "日本", "\x1c", "\r\n", "\U0001f642", "Σ", "İ", "\x85", "_", "क़", "\x00"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_segments_give_the_tokenizers_own_ids(tokenizer_file, name):
    whole, words, pick = Tokenizer.from_file(tokenizer_file(name)), SegmentEncoder(tokenizer_file(name), remember=500), random.Random(3)
    for text in ODD_TEXTS[1:] + ["".join(pick.choices(SCRAPS, k=pick.randint(1, 12))) for _ in range(4000)]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_letter_keeps_its_tokens(tokenizer_file, name):
    whole, words = Tokenizer.from_file(tokenizer_file(name)), SegmentEncoder(tokenizer_file(name))
    for letter in re.findall(f"[{LETTER}]", "".join(map(chr, range(0x3000)))):
        for text in (letter, f" {letter}no", f"a{letter}", f"x {letter}{letter.lower()}, y"):
            assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("values", [[], [0], [255, 256, 2**32 - 1], list(range(0, 70_000, 7)), [5] * 513])
def test_codes_give_back_every_value(values):
    codes = Codes(pack(np.array(values, dtype=np.uint32)))
    assert codes.read(0, len(values)).tolist() == values
    assert [codes[i] for i in range(0, len(values), 97)] == values[::97]
    assert codes.read(len(values) // 3, len(values) // 2).tolist() == values[len(values) // 3 : len(values) // 2]


def test_token_file_round_trip(spark, make_docs, tokenizer_file):
    rows = [(100 - i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (50, "Same id"), (50, "same ID again")]
    path, name = tempfile.mkdtemp(prefix="run-") + "/tokens", tokenizer_file("word_bpe_49k.json")
    write_token_file(make_docs(rows).withColumn("codes", F.lit("an extra column")), path, name, end_id=2, segment_tokens=40)
    whole = Tokenizer.from_file(name)
    want = [(i, [*whole.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))]
    got = sorted(read_token_file(spark, path).collect(), key=lambda r: r["start"])
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got] == want
    flat = [t for _, ids in want for t in ids]
    assert [r["start"] for r in got] == np.cumsum([0, *(len(ids) for _, ids in want)])[:-1].tolist()
    assert read_tokens(spark, path, 7, 90) == flat[7:97]
    assert read_tokens(spark, path, len(flat) - 3, 10) == flat[-3:]


def test_token_file_of_no_documents(spark, make_docs, tokenizer_file):
    path = tempfile.mkdtemp(prefix="run-") + "/tokens"
    write_token_file(make_docs([]), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert read_token_file(spark, path).collect() == []
    assert read_tokens(spark, path, 0, 5) == []
