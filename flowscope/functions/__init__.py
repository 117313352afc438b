"""Column expressions shared by the sources and operators."""

from flowscope.functions.integers import (
    csv_int,
    feed_int_text,
    feed_long,
    int32_range,
)

from flowscope.functions.once import evaluated_once

__all__ = ["csv_int", "evaluated_once", "feed_int_text", "feed_long", "int32_range"]
