"""Quality rules against counts made one word at a time."""

from __future__ import annotations

import math
import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowscope.llm import quality_rules
from flowscope.llm.quality_rules import COUNTS, apply_quality_rules, split_trusted, text_counts
from flowscope.session import cut_lineage
from tests.llm.conftest import ODD_TEXTS


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_a_plain_count(make_docs):
    pick = random.Random(2)
    texts = [*ODD_TEXTS, "a b c a b c a b c", "x\nx\n x\n\n\nx", *("".join(pick.choices(["a", "b", "c", "é", "#", " ", " ", " ", "\n", "\x0b", "\xa0"], k=pick.randint(1, 80))) for _ in range(300))]
    got = text_counts(make_docs([*enumerate(texts)]).withColumn("words", F.lit("an extra column"))).collect()
    assert {r["doc_id"]: tuple(r[c] for c in COUNTS) for r in got} == {i: counted(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("n", [1, 2])
def test_texts_unlike_the_trusted_ones_are_rejected(spark, make_docs, n):
    pick = random.Random(6)
    plain = [" ".join(pick.choices([f"word{i}" for i in range(12)], k=80)) for _ in range(60)]
    marked = [" ".join(f"{w}%%%" for w in t.split()) for t in plain[:20]]
    rows = [*enumerate(plain + marked), (None, plain[0]), (200, None), (201, "too short"), (3, plain[3])]
    trusted = spark.createDataFrame([(i,) for i in [*range(0, 60, 2), None]], "doc_id long")
    got = apply_quality_rules(make_docs(rows), trusted, n=n, buckets=1 << 10).collect()
    assert len(got) == len(rows)
    kept = [r["doc_id"] for r in got if r["kept"]]
    assert sorted(kept, key=lambda i: -1 if i is None else i) == [None, 0, 1, 2, 3, 3, *range(4, 60)]
    assert all(r["base_failed"] for r in got if (r["doc_id"] or 0) >= 200)


def test_verdicts_hold_for_few_and_many_trusted_words(spark, make_docs):
    pick, lowest = random.Random(3), []
    for size in (40, 800):
        plain = [" ".join(pick.choices([f"word{i}" for i in range(40)], k=100)) for _ in range(size)]
        strange = [" ".join(f"other{k}" for k in pick.choices(range(40), k=100)) for _ in range(size // 20)]
        trusted = spark.range(0, size, 2).withColumnRenamed("id", "doc_id")
        got = {r["doc_id"]: r for r in apply_quality_rules(make_docs([*enumerate(plain + strange)]), trusted).collect()}
        assert all(not got[i]["kept"] for i in range(size, size + len(strange)))
        assert sum(got[i]["kept"] for i in range(size)) >= 0.98 * size
        lowest.append(min(r["log_ratio"] for r in got.values()))
    assert lowest[0] == pytest.approx(lowest[1])


def test_documents_are_dealt_out_as_numbers(spark, make_docs, monkeypatch):
    """Words take more room than the texts they come from."""
    plans = []

    def written(df, label):
        plans.append(df._jdf.queryExecution().executedPlan())
        return cut_lineage(df, label)

    monkeypatch.setattr(quality_rules, "cut_lineage", written)
    trusted = spark.range(1).selectExpr("id doc_id")
    quality_rules.gram_weights(make_docs([(0, "a b a"), (1, "b c")]), trusted, 1, 1 << 10)
    below = plans[0].toString().split("SortMergeJoin [doc_id")[1]
    dealt = re.search(r"Exchange hashpartitioning\(doc_id[^\n]*\n[^\n]*Project \[([^\n]*)", below)
    assert "numbers#" in dealt[1] and not re.search(r", words#\d+\]?$|, text#\d+", dealt[1])


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long")
    assert apply_quality_rules(make_docs([]), none).collect() == []
    assert [r["kept"] for r in apply_quality_rules(make_docs([(1, " ".join(map(str, range(60))))]), none).collect()] == [True]


def test_scores_match_ratios_of_plain_word_counts(spark, make_docs):
    pick, buckets = random.Random(8), 1 << 40  # so many that no two words share one
    texts = {i: " ".join(f"w{int(pick.paretovariate(0.6))}" for _ in range(pick.choice([0, 20, 60, 150]))) for i in range(150)}
    texts |= {i: " ".join(f"other{k}" for k in range(i, i + 70)) for i in (150, 151)}
    trusted = spark.range(0, 150, 2).withColumnRenamed("id", "doc_id")
    held = {r["doc_id"]: r["held"] for r in split_trusted(trusted, 1000).collect()}
    corpus = Counter(w for t in texts.values() for w in t.split())
    target = Counter(w for i, t in texts.items() if held.get(i) is False for w in t.split())
    share = lambda w: (corpus[w] + 1) / (corpus.total() + buckets)
    weight = {w: math.log(0.9 * target[w] / target.total() / share(w) + 0.1) for w in corpus}
    ratio = {i: statistics.fmean([weight[w] for w in t.split()] or [0]) for i, t in texts.items()}
    failed = {i: counted(t)[0] < 50 or 2 * counted(t)[4] > counted(t)[0] for i, t in texts.items()}
    known = [ratio[i] for i in texts if held.get(i) and not failed[i]]
    least = statistics.fmean(known) - 3 * statistics.stdev(known)
    got = {r["doc_id"]: r for r in apply_quality_rules(make_docs([*texts.items()]), trusted, buckets=buckets).collect()}
    assert {i: r["log_ratio"] for i, r in got.items()} == pytest.approx(ratio)
    assert {i: r["kept"] for i, r in got.items()} == {i: not failed[i] and ratio[i] >= least for i in texts}
    assert not got[150]["kept"] and not got[150]["base_failed"]


def test_every_trusted_document_counts(spark):
    """More of them than any one task or table limit would take."""
    split = split_trusted(spark.range(70_000).withColumnRenamed("id", "doc_id"))
    assert split.count() == 70_000
    assert 0.19 < split.where("held").count() / 70_000 < 0.21
