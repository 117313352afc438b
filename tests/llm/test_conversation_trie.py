"""The trie against one built turn by turn in plain Python."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from flowscope.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def by_turns(rows, more=()):
    """Every node of the trie over (conv_id, turn, role, text), by definition."""
    told = defaultdict(list, {c: [] for c in more})
    for c, _, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        told[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c in sorted(told):
        for d in range(len(told[c]) + 1):
            members[tuple(told[c][:d])].append(c)
    below = defaultdict(list)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    out = []
    for node, convs in members.items():
        under = below[node]
        saved = sum((len(members[u]) - 1) * len(u[-1][1].encode()) for u in under if u)
        leaves = sum(len(below[u]) == 1 for u in under)
        ends = ",".join(str(c) for c in convs if len(told[c]) == len(node))
        children = sum(len(u) == len(node) + 1 for u in under)
        parent = members[node[:-1]][0] if node else None
        out.append((convs[0], len(node), parent, len(convs), children, leaves, saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def invented(seed):
    """Made-up conversations: shared beginnings of all lengths, a very common one,
    copies of whole conversations, and one that is much longer than the others."""
    draw = Random(seed)
    rows, told = [], [[("user", "hello")] * 3]
    for c in range(120):
        base = draw.choice(told)
        turns = base[: draw.randrange(len(base) + 1)] + [(draw.choice(["user", "assistant"]), draw.choice(["yes", "nö", "", "why?"])) for _ in range(draw.randrange(12))]
        turns = turns if c % 4 else [("user", "hi"), *turns]
        told.append(turns)
        rows += [(3 * c - 20, 10 * t, *said) for t, said in enumerate(turns)]
    rows += [(999, t, "user", f"line {t % 3}") for t in range(300)]
    return rows


@pytest.mark.parametrize("size", [1, 4, 8])
def test_every_node_is_as_defined(spark, size):
    rows = invented(size)
    rows += [(5000, None, None, None), (5000, 1, "user", None), (5001, None, "", ""), (5001, 7, "user", ""), (5002, 1, "a", "b"), (5002, 1, "a", "b"), (None, 1, "a", "b")]
    silent = [-7777, 8000, 999]
    table = spark.createDataFrame([(*r, "other") for r in rows], TURNS)
    got = prefix_trie(table, spark.createDataFrame([(i,) for i in [*silent, None]], "conv_id long"), size)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == by_turns(rows, silent)


def test_tables_without_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty).collect() == []
    root = prefix_trie(empty, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert [tuple(r) for r in root] == by_turns([], [2, 4])
