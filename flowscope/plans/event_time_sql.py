"""DuckDB SQL stating the expected answers of the event-time window queries, used by the tests.

A flow at second ``t`` lies in the ten windows starting at ``10*floor(t/10) - 90``
through ``10*floor(t/10)``; totals are a plain group-by over that expansion.
"""

_TOTALS = """
WITH placed AS (
  SELECT unnest(range(CAST(floor("Time" / 10) AS BIGINT) * 10 - 90, CAST(floor("Time" / 10) AS BIGINT) * 10 + 10, 10)) AS window_start, *
  FROM netflow WHERE SrcDevice IS NOT NULL
), et AS (
  SELECT CAST(window_start AS INTEGER) AS window_start, SrcDevice,
    CAST(sum(SrcPackets) AS BIGINT) + CAST(sum(DstPackets) AS BIGINT) AS TotalPackets
  FROM placed GROUP BY window_start, SrcDevice
)
"""

EVENT_TIME_TOTALS_SQL = _TOTALS + "SELECT * FROM et"

EVENT_TIME_HEAVY_HITTERS_SQL = _TOTALS + """
SELECT window_start, SrcDevice, TotalPackets FROM (
  SELECT *, sum(TotalPackets) OVER (PARTITION BY window_start) AS g FROM et)
WHERE TotalPackets >= CAST(0.1 AS DOUBLE) * g"""

EVENT_TIME_TOP_K_SQL = _TOTALS + """
SELECT window_start, CAST(r AS INTEGER) AS rank, SrcDevice, TotalPackets FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY TotalPackets DESC NULLS LAST, SrcDevice) AS r FROM et)
WHERE r <= 3"""

EVENT_TIME_TRAFFIC_STATS_SQL = _TOTALS + """
SELECT window_start, CAST(sum(TotalPackets) AS BIGINT) AS total_packets, count(TotalPackets) AS devices,
  sum(TotalPackets) / count(TotalPackets) AS mean_packets, stddev_pop(TotalPackets) AS stddev_packets
FROM et WHERE TotalPackets IS NOT NULL GROUP BY window_start"""

EVENT_TIME_OUTLIERS_SQL = _TOTALS + """
SELECT window_start, SrcDevice, TotalPackets FROM (
  SELECT *, avg(TotalPackets) OVER (PARTITION BY window_start) AS m,
    stddev_pop(TotalPackets) OVER (PARTITION BY window_start) AS sd FROM et)
WHERE TotalPackets >= m + CAST(2.0 AS DOUBLE) * sd"""


def _feed_windows() -> str:
    from flowscope.sources.feed_sql import ACCEPTED_PREFIX

    return ACCEPTED_PREFIX + """
, placed AS (
  SELECT unnest(range(CAST(floor("Time" / 10) AS BIGINT) * 10 - 90, CAST(floor("Time" / 10) AS BIGINT) * 10 + 10, 10)) AS window_start, *
  FROM accepted)
SELECT CAST(window_start AS INTEGER) AS window_start, SrcDevice,
  CAST(sum(SrcPackets) AS BIGINT) + CAST(sum(DstPackets) AS BIGINT) AS TotalPackets
FROM placed GROUP BY window_start, SrcDevice"""


# Event-time totals over every accepted feed row: what a stream read in one
# micro-batch returns, as nothing is late yet.
STREAM_EVENT_TIME_TOTALS_SQL = _feed_windows()
