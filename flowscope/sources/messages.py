"""The message feed: ``(seq BIGINT, value STRING)`` rows, one framed flow each.

A message is ``#`` followed by the eleven flow fields, comma-separated and
never quoted. This module classifies each message, types the accepted ones and
numbers them in arrival order, all as DataFrame expressions that run on the
executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions.integers import feed_int_text, feed_long, int32_range
from flowscope.functions.once import evaluated_once
from flowscope.operators.ordinal import with_ordinal
from flowscope.schema import FLOW_FIELDS, INT_COLUMNS, MESSAGES, REASONS

# Positions (0-based) of the seven integer fields in a message.
_INT_POSITIONS = [i for i, (name, _) in enumerate(FLOW_FIELDS) if name in INT_COLUMNS]


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored feed table with columns ``seq`` and ``value``."""
    return spark.read.parquet(path).select("seq", "value")


def _fields(value: Column) -> Column:
    body = F.ltrim(value, F.lit("#"))
    return F.split(body, ",", -1)


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def classify(messages: DataFrame) -> DataFrame:
    """Add ``reason``, the first failed check: unframed, malformed, out_of_range, else ok.

    unframed: the value does not start with ``#``. malformed: after stripping
    every leading ``#`` and splitting on commas there are fewer than eleven
    fields, or one of the seven integer fields is not an integer text.
    out_of_range: one of those integers lies outside INT. Fields after the
    eleventh are ignored and text fields are never checked. Keeps ``_parts``
    (the split fields) for parsing. Filters on ``reason`` don't repeat the checks.
    """
    staged = evaluated_once(messages, _fields(F.col("value")), "_parts")
    p = F.col("_parts")
    all_int_text = F.lit(True)
    in_range = F.lit(True)
    for i in _INT_POSITIONS:
        all_int_text = all_int_text & feed_int_text(_field(p, i))
        in_range = in_range & int32_range(feed_long(_field(p, i)))
    reason = (
        F.when(~F.col("value").startswith("#"), F.lit(REASONS[0]))
        .when((F.size(p) < 11) | ~all_int_text, F.lit(REASONS[1]))
        .when(~in_range, F.lit(REASONS[2]))
        .otherwise(F.lit(REASONS[3]))
    )
    return evaluated_once(staged, reason, "reason")


def classify_messages(messages: DataFrame) -> DataFrame:
    """``(seq, reason)`` for every message of the feed."""
    return classify(messages).select("seq", "reason")


def typed_fields(parts: Column) -> list[Column]:
    """The eleven typed flow columns from the split fields of an accepted message.

    Integer fields take their value (white space, sign and leading zeros
    allowed); text fields keep their exact text, the empty string included.
    """
    out = []
    for i, (name, dtype) in enumerate(FLOW_FIELDS):
        f = _field(parts, i)
        out.append((feed_long(f).cast("int") if name in INT_COLUMNS else f).alias(name))
    return out


def accepted_rows(messages: DataFrame) -> DataFrame:
    """Typed flows of the messages classified ok, with their ``seq`` (not numbered)."""
    ok = classify(messages).where(F.col("reason") == REASONS[3])
    return ok.select("seq", *typed_fields(F.col("_parts")))


def accepted_flows(messages: DataFrame, rows_per_block: int = 1 << 20, columns: Sequence[str] | None = None) -> tuple[DataFrame, int]:
    """Accepted flows numbered ``n`` = 1..N by ``seq`` with no gaps; returns ``(flows, N)``.

    Numbering sorts and writes the rows, so name the flow ``columns`` that are needed if not all are.
    """
    names = [name for name, _ in FLOW_FIELDS] if columns is None else list(columns)
    flows, count = with_ordinal(messages, "seq", "n", rows_per_block, parse=lambda rows: accepted_rows(rows).select("seq", *names))
    return flows.select("seq", "n", *names), count


def reject_quarantine(messages: DataFrame) -> DataFrame:
    """Every rejected message with its value exactly as received and its reason."""
    return classify(messages).where(F.col("reason") != REASONS[3]).select("seq", "value", "reason")


def reject_summary(messages: DataFrame) -> DataFrame:
    """Message counts per reason: always four rows, zero where none."""
    spark = messages.sparkSession
    reasons = spark.createDataFrame([(r,) for r in REASONS], "reason string")
    counts = classify(messages).groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
    return (
        reasons.join(F.broadcast(counts), "reason", "left")
        .select("reason", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"))
    )


__all__ = [
    "MESSAGES",
    "accepted_flows",
    "accepted_rows",
    "classify",
    "classify_messages",
    "read_messages",
    "reject_quarantine",
    "reject_summary",
    "typed_fields",
]
