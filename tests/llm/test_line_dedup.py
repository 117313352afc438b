"""Removed passages against a search of all runs of lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from flowscope.llm.line_dedup import _repeated, fingerprints, remove_repeated_passages, shortest_runs
from tests.llm.conftest import ODD_TEXTS


def without_repeats(rows, least):
    """Look for every run of lines, longest texts included, at every earlier place."""
    split = {i: [(k, x.strip()) for k, x in enumerate(t.split("\n")) if x.split()] for i, t in rows}
    words = lambda run: sum(len(x.split()) for _, x in run)
    seen, cut = {}, {i: set() for i in split}
    for i in sorted(split):
        for a in range(len(split[i])):
            for b in range(a + 1, len(split[i]) + 1):
                run = split[i][a:b]
                if words(run) >= least:
                    seen.setdefault(tuple(x for _, x in run), (i, run[0][0], run[-1][0]))
    for i, lines in split.items():
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = lines[a:b]
                if words(run) >= least:
                    j, _, last = seen[tuple(x for _, x in run)]
                    if j != i or run[0][0] > last:
                        cut[i] |= set(range(run[0][0], run[-1][0] + 1))
    return {i: "\n".join(x for k, x in enumerate(t.split("\n")) if k not in cut[i]) for i, t in rows}


def test_removes_what_a_full_search_finds(make_docs):
    pick = random.Random(12)
    lines = [" ".join(f"l{k}w{i}" for i in range(pick.randint(1, 9))) for k in range(40)]
    passage = "\n".join(lines[:6])
    texts = []
    for k in range(60):
        own = [f"own line {k} {i}" for i in range(pick.randint(0, 4))] + pick.choices(lines, k=pick.randint(0, 5))
        pick.shuffle(own)
        own.insert(pick.randint(0, len(own)), passage if k % 3 == 0 else "")
        texts.append("\n".join(own))
    rows = [*enumerate(texts)]
    got = remove_repeated_passages(make_docs(rows), least_words=12).collect()
    want = without_repeats(rows, 12)
    assert {r["doc_id"]: r["text"] for r in got} == want
    assert sum(passage in t for t in want.values()) == 1


def test_odd_rows(make_docs):
    long_line = " ".join(f"w{i}" for i in range(60))
    rows = [*enumerate(ODD_TEXTS), (50, long_line), (50, long_line), (51, f"new\n {long_line}\n\ntail"), (52, long_line), (None, f"first\n{long_line}"), (53, f"{long_line}\n{long_line}\nend")]
    docs = make_docs(rows).withColumn("removed_lines", F.lit("replaced")).withColumn("cut", F.lit("an extra column"))
    got = remove_repeated_passages(docs).collect()
    assert len(got) == len(rows) and set(got[0].asDict()) == set(docs.columns)
    text = {r["doc_id"]: r["text"] for r in got}
    assert [text[i] for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert (text[None], text[50], text[51], text[52], text[53]) == (f"first\n{long_line}", "", "new\n\ntail", "", "end")
    assert remove_repeated_passages(make_docs([])).collect() == []


def test_windows_share_fingerprints():
    pick = random.Random(3)
    lines = [" ".join(f"w{pick.randrange(900)}" for _ in range(pick.randint(3, 12))) for _ in range(400)]
    found = fingerprints("\n".join(lines), 50)
    assert len(found) < len(shortest_runs([len(x.split()) for x in lines], 50)) / 2
    passage = {f[0] for f in fingerprints("\n".join(lines[100:120]), 50)}
    assert passage and passage <= {f[0] for f in found}
    assert fingerprints("", 50) == fingerprints(" \n\t", 1) == []


def test_frequent_keys_find_their_earliest_place_too(spark):
    rows = [(i, 0 if i % 3 else i // 6) for i in range(3000)] + [(i, None) for i in range(9)]
    got = _repeated(spark.createDataFrame(rows, "at int, key int"), "key", ["at"], heavy=10).collect()
    places = {}
    for at, key in rows:
        places.setdefault(key, []).append(at)
    assert sorted((r["at"], r["key"], r["earliest"]["at"]) for r in got) == sorted((at, k, min(places[k])) for at, k in rows if k is not None and len(places[k]) > 1)
