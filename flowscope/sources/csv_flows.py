"""Headerless CSV flow files with the fixed eleven-field schema.

Spark's CSV reader splits the lines (nothing is quoted); every field is read as
text and the integer fields are then typed by this library's stricter rule, so
``+5``, `` 5`` or non-ASCII digits become null while the row stays. Missing
trailing fields and empty fields are null; fields after the eleventh are
ignored; blank lines, those of white space included, give no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions.integers import csv_int
from flowscope.functions.once import evaluated_once
from flowscope.operators.ordinal import number_blocks
from flowscope.schema import FLOW_COLUMNS, FLOW_TEXT, INT_COLUMNS

# Reader options: permissive, no header, no quoting or escaping.
CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "header": "false",
    "quote": "\u0000",
    "escape": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def type_fields(text_rows: DataFrame) -> DataFrame:
    """Type the eleven text fields: integers by the strict CSV rule, text kept exactly."""
    cols = [c for c in text_rows.columns if c not in FLOW_COLUMNS]
    typed = [csv_int(F.col(c)).alias(c) if c in INT_COLUMNS else F.col(c) for c in FLOW_COLUMNS]
    return text_rows.select(*cols, *typed)


def is_blank(line: Column) -> Column:
    """Whether Spark's CSV reader passes over a line: it has nothing but blanks and control characters."""
    return ~line.rlike(r"[^\x00-\x20]")


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse a column of CSV lines in place, keeping the other columns (e.g. ``line_no``)."""
    ddl = ", ".join(f"{f.name} STRING" for f in FLOW_TEXT.fields)
    keep = [c for c in lines.columns if c != line_col]
    kept = lines.where(~is_blank(F.col(line_col))).select(*keep, line_col)
    parsed = evaluated_once(kept, F.from_csv(F.col(line_col), ddl, CSV_OPTIONS), "_r")
    return type_fields(parsed.select(*keep, "_r.*"))


def read_flow_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless CSV flow files as typed flows, bad fields as nulls."""
    reader = spark.read.schema(FLOW_TEXT).options(**CSV_OPTIONS)
    return type_fields(reader.csv(path))


def read_flow_csv_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """Typed flows plus ``_file`` and ``_pos`` columns that sort rows in file order.

    Files sort by path; within a file, by split offset and then by read order.
    """
    reader = spark.read.schema(FLOW_TEXT).options(**CSV_OPTIONS)
    raw = reader.csv(path).select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    return type_fields(raw)


def read_lines_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` for every line of the files below ``path``, blank ones included.

    Files sort by path. Each split of a file is numbered by its own task.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_pos")
    )
    return number_blocks(lines, ["_file", "_block"], ["_pos"], "line_no").select("line_no", "line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table of ``(line_no, line)`` rows."""
    return spark.read.parquet(path).select("line_no", "line")
