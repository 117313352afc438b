"""Evaluate an expensive column once per row.

When a later filter tests many fields of a parsed value, Catalyst pushes the
filter below the projection and substitutes the parsing expression into
every reference, so a message would be split once per field test. The output
of a generator is never substituted that way, so exploding a one-element
array yields the parsed value as a plain column, computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluated_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """``df`` with ``name`` = ``expr``, computed once per row however often it is read."""
    return df.select("*", F.explode(F.array(expr)).alias(name))
