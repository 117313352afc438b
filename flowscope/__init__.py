"""flowscope: network-flow analytics on Spark.

Parses and validates flow records from CSV files, typed tables or a message
feed, totals the packets of each source device, and answers three questions of
those totals -- heavy hitters, top-k and outliers -- over a whole table, count-
based sliding windows, the running history, event-time windows, systematic and
reservoir samples, and as bounded-memory approximations. Every function takes
and returns Spark DataFrames; the caller owns the SparkSession.
"""

__all__ = ["cli", "functions", "operators", "plans", "schema", "session", "sources", "streaming"]
