"""Best-fit packing against a plain best fit, and the pieces it places."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowscope.llm.packing import best_fit_decreasing, pack_documents
from tests.llm.conftest import ODD_TEXTS


def test_every_item_goes_to_the_tightest_open_bin():
    pick = random.Random(5)
    for size in (1, 7, 64, 100):
        lengths = [pick.randint(1, size) for _ in range(300)]
        room = {}
        placed = best_fit_decreasing(lengths, size)
        for i in sorted(range(300), key=lambda i: -lengths[i]):
            number, offset = placed[i]
            fits = [r for r in room.values() if r >= lengths[i]]
            assert size - offset == (min(fits) if fits else size)
            assert room.get(number, size) == size - offset
            room[number] = size - offset - lengths[i]


def test_pieces_cover_documents_and_fill_sequences_without_gaps(make_docs, tokenizer_file):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id")] * 2
    name = tokenizer_file("byte_bpe_50k.json")
    got = pack_documents(make_docs(rows).withColumn("piece", F.lit("an extra column")), name, end_id=0, size=128, with_ids=True, group=50).collect()
    whole, ids, sequences = Tokenizer.from_file(name), defaultdict(list), defaultdict(list)
    for r in sorted(got, key=lambda r: r["piece"]):
        assert r["length"] == 128 or r["piece"] == 0
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in rows[:-2]:
        assert ids[doc_id] == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
    assert len(ids[None]) == 2 * (len(whole.encode("no id").ids) + 1)
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 128


def test_no_documents_need_no_sequence(make_docs, tokenizer_file):
    assert pack_documents(make_docs([]), tokenizer_file("byte_bpe_50k.json"), end_id=0).collect() == []
