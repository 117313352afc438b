"""Cut places against plain lists, and rearranged texts against a regular expression."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowscope.llm.fill_in_middle import MARKS, SPAN, ArrayContainer, BitmapContainer, CutPlaces, RunContainer, fill_in_middle, restored
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def test_select_finds_every_place_in_every_kind_of_container():
    draw = np.random.default_rng(3)
    sparse, dense, runs = draw.random(SPAN) < 0.01, draw.random(SPAN) < 0.3, np.arange(SPAN) % 5000 > 99
    for tail in (sparse[:77], dense[:70], runs[:300], np.ones(1, bool)):
        marks = np.concatenate([sparse, np.zeros(SPAN, bool), dense, runs, tail])
        places = CutPlaces(marks)
        assert [type(c) for c in places.containers[:4]] == [ArrayContainer, ArrayContainer, BitmapContainer, RunContainer]
        want = np.flatnonzero(marks) + 1
        assert len(places) == len(want)
        asked = [*range(1, len(want), 997), len(want)]
        assert [places.offset(k) for k in [0, *asked]] == [0, *(want[k - 1] for k in asked)]


def by_definition(doc_id, text, unit):
    """The same by slicing lists of units."""
    text = text or ""
    units = WORD.findall(text) if unit == "word" else list(text)
    h = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in MARKS) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 80 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return doc_id, len(units), out[0], len(p), len(m), out[1], text


@pytest.mark.parametrize("unit", ["word", "character"])
def test_texts_are_cut_as_defined_and_restored(spark, unit):
    texts = [*ODD_TEXTS, "has a <P> mark", "ends <", "P> and > < S>", " \n lead", "trail \t", "é ü x 日本 語 " * 9000]
    rows = [(i, t) for i, t in enumerate(texts * 12)] + [(None, "no id"), (7, "id again"), (7, "id again")]
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id int, text string, output string")
    found = fill_in_middle(docs, unit=unit).withColumn("restored", restored(F.col("output"), F.col("form")))
    key = lambda r: tuple((x is None, x or 0) if not isinstance(x, str) else (False, x) for x in r)
    want = sorted((by_definition(i, t, unit) for i, t in rows), key=key)
    assert sorted(map(tuple, found.collect()), key=key) == want
    assert {w[2] for w in want} == {"plain", "psm", "spm"}


def test_an_empty_table_stays_empty(make_docs):
    assert fill_in_middle(make_docs([])).collect() == []
