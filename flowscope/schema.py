"""The flow record and the shapes of every answer."""

from __future__ import annotations

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# The eleven fields of a flow record, in file order, with their Spark types.
FLOW_FIELDS = [
    ("Time", IntegerType()),
    ("Duration", IntegerType()),
    ("SrcDevice", StringType()),
    ("DstDevice", StringType()),
    ("Protocol", IntegerType()),
    ("SrcPort", StringType()),
    ("DstPort", StringType()),
    ("SrcPackets", IntegerType()),
    ("DstPackets", IntegerType()),
    ("SrcBytes", IntegerType()),
    ("DstBytes", IntegerType()),
]

FLOW_COLUMNS = [name for name, _ in FLOW_FIELDS]
INT_COLUMNS = [name for name, t in FLOW_FIELDS if isinstance(t, IntegerType)]

FLOW = StructType([StructField(name, t, True) for name, t in FLOW_FIELDS])

# Every field read as text, so integer rules can be applied by this library.
FLOW_TEXT = StructType([StructField(name, StringType(), True) for name, _ in FLOW_FIELDS])

MESSAGES = StructType([StructField("seq", LongType(), False), StructField("value", StringType(), False)])

# Validation outcomes of a feed message, in the order they are tested.
REASONS = ["unframed", "malformed", "out_of_range", "ok"]

DEVICE = "SrcDevice"
PACKETS = "TotalPackets"
BYTES = "TotalBytes"
