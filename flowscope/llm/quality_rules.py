"""Quality rules: plain counts, then how much a text reads like trusted ones.

The score is the log-likelihood ratio of a document's word n-grams between two
multinomials, one over trusted documents and one over the whole corpus, divided
by the number of n-grams. N-grams are hashed into a fixed number of buckets, so
the two distributions are small tables however large the corpus is. A fifth of
the trusted documents is held back; their scores show how low a good text may
score. Everything is done with Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.functions.once import evaluated_once
from flowscope.session import cut_lineage

BLANKS = " \t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _words(text: Column) -> Column:
    """The runs of characters between ASCII blanks."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\t-\r ]+"))


def _grams(words: Column, n: int) -> Column:
    """A hash of each run of ``n`` words, in order."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - n), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(n))))
    return F.when(F.size(words) >= n, hashes).otherwise(F.array().cast("array<bigint>"))


def _with_words(docs: DataFrame) -> DataFrame:
    text = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return evaluated_once(text, _words(F.col("text")), "words")


def text_counts(docs: DataFrame) -> DataFrame:
    """``COUNTS`` for each row of ``docs`` (doc_id, text), with its words.

    n_dup_lines counts lines with a word that equal an earlier line, and
    n_repeat_words the words that stand in some 3-word window found twice or
    more in the text. A null text counts as an empty one: all are 0.
    """
    df = _with_words(docs)
    # Windows in order of their hash: equal ones are neighbours.
    placed = F.transform(_grams(F.col("words"), 3), lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    df = evaluated_once(df, F.sort_array(placed), "windows")
    windows = F.col("windows")
    twice = F.filter(windows, lambda x, k: (F.get(windows, k - 1)["h"] == x["h"]) | (F.get(windows, k + 1)["h"] == x["h"]))
    df = evaluated_once(df, F.sort_array(F.transform(twice, lambda x: x["i"])), "starts")
    starts = F.col("starts")
    # A window adds the words that the repeated window before it didn't cover.
    repeated = F.aggregate(F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(s - F.get(starts, k - 1), F.lit(3)))), F.lit(0), lambda a, b: a + b)
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    df = evaluated_once(df, lines, "lines")
    counts = [F.size("words"), F.length(F.array_join("words", "")), F.regexp_count("text", F.lit("[#*$%&|<>]")), F.size("lines") - F.size(F.array_distinct("lines")), repeated]
    return df.select("doc_id", "words", *(c.cast("long").alias(name) for c, name in zip(counts, COUNTS, strict=True)))


def split_trusted(trusted: DataFrame, most: int | None = None) -> DataFrame:
    """doc_id of every trusted document, and whether it is held back from fitting, as
    one in five is. With ``most``, only so many, those with the lowest hashes."""
    chosen = trusted.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct()
    if most is not None:
        chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return chosen.withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(5)) == 0)


def gram_weights(docs: DataFrame, fitted: DataFrame, n: int, buckets: int, mixed: float = 0.1) -> DataFrame:
    """The log ratio of each bucket's share among ``fitted`` documents (doc_id) and among all.

    Every document counts towards the corpus. The target is a mixture with
    ``mixed`` parts of the corpus, so the lowest weight is log(``mixed``)
    however many words the fitted documents have. Documents are dealt out by
    doc_id as bucket numbers, which take less room than their words.
    """
    number = "int" if buckets <= 1 << 31 else "long"
    numbers = F.transform(_grams(F.col("words"), n), lambda h: F.pmod(h, F.lit(buckets)).cast(number))
    numbered = _with_words(docs).select("doc_id", numbers.alias("numbers"))
    marked = numbered.join(fitted.select("doc_id", F.lit(1).alias("target")).hint("merge"), "doc_id", "left")
    grams = marked.select("target", F.explode("numbers").alias("number")).groupBy(F.col("number").cast("long").alias("bucket"))
    counts = cut_lineage(grams.agg(F.count("*").alias("corpus"), F.count("target").alias("target")), "grams")
    total = counts.agg(F.sum("corpus").alias("all_corpus"), F.sum("target").alias("all_target"))
    share = (F.col("corpus") + 1) / (F.col("all_corpus") + buckets)
    target = F.when(F.col("all_target") > 0, F.col("target") / F.col("all_target")).otherwise(share)
    return counts.join(F.broadcast(total)).select("bucket", F.log((1 - mixed) * target / share + mixed).alias("weight"))


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, n: int = 1, buckets: int = 1 << 16, deviations: float = 3.0, trusted_docs: int | None = None) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text): its counts, base_failed,
    log_ratio and kept.

    A document fails the base rules with under 50 words, or if more than half of
    its words are repeated. Of the others, those are kept whose log ratio is at
    most ``deviations`` standard deviations below the mean of the trusted
    documents held back from fitting. With fewer than two of these, all are kept.
    A text without n-grams has ratio 0; repeated rows are judged each on its own.
    All trusted documents count, unless ``trusted_docs`` sets a limit.
    """
    chosen = cut_lineage(split_trusted(trusted, trusted_docs), "trusted")
    weights = gram_weights(docs, chosen.where("NOT held"), n, buckets)
    grams = text_counts(docs).withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", *COUNTS, F.explode_outer(_grams(F.col("words"), n)).alias("gram"))
    scored = grams.withColumn("bucket", F.pmod("gram", F.lit(buckets))).join(F.broadcast(weights), "bucket", "left")  # one row for each bucket
    judged = scored.groupBy("row", "doc_id", *COUNTS).agg(F.coalesce(F.avg("weight"), F.lit(0.0)).alias("log_ratio"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = cut_lineage(judged.drop("row").withColumn("base_failed", failed), "judged")
    held = judged.where("NOT base_failed").join(chosen.where("held"), "doc_id", "left_semi")
    least = held.agg((F.avg("log_ratio") - deviations * F.stddev("log_ratio")).alias("least"))
    passed = F.col("least").isNull() | (F.col("log_ratio") >= F.col("least") - 1e-9)  # equal texts may differ in the last digits
    return judged.join(F.broadcast(least)).withColumn("kept", ~F.col("base_failed") & passed).drop("least")
