"""Integer text rules, as JVM-side column expressions.

Two dialects exist. A feed message allows outer white space (space, tab, CR,
LF), an optional ``+`` or ``-`` and ASCII digits. A CSV field allows only an
optional ``-`` and ASCII digits. Spark's own casts are looser on both counts
(they accept ``+`` in CSV, and the CSV reader accepts non-ASCII digits), so the
text is checked by pattern first and cast only when it matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2_147_483_648
INT32_MAX = 2_147_483_647

# Optional outer white space, optional sign, ASCII digits; \z is the absolute end.
FEED_INT_PATTERN = r"^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*\z"
# Optional minus sign and ASCII digits, nothing else.
CSV_INT_PATTERN = r"^-?[0-9]+\z"


def feed_int_text(c: Column) -> Column:
    """True when a feed field is an integer text of any size."""
    return F.coalesce(c.rlike(FEED_INT_PATTERN), F.lit(False))


def feed_long(c: Column) -> Column:
    """The value of a feed integer text as BIGINT, null when it does not fit."""
    return F.trim(c, F.lit(" \t\r\n")).try_cast("bigint")


def int32_range(c: Column) -> Column:
    """True when a BIGINT column lies in the INT range; false for null."""
    return F.coalesce(c.between(INT32_MIN, INT32_MAX), F.lit(False))


def csv_int(c: Column) -> Column:
    """A CSV field as INT: null unless it is ``-?[0-9]+`` and within INT."""
    value = c.try_cast("bigint")
    ok = c.rlike(CSV_INT_PATTERN) & value.between(INT32_MIN, INT32_MAX)
    return F.when(ok, value.cast("int"))
