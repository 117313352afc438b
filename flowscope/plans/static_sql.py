"""DuckDB SQL stating the expected answers of the whole-table queries, used by the tests.

Each statement reads a view named after its table (``netflow`` or
``flow_lines``). Sums are cast to BIGINT, shares and thresholds are doubles.
"""

# Device totals over a view `f` of flows; `{src}`/`{dst}` name the counters.
_TOTALS = """
totals AS (
  SELECT SrcDevice, CAST(sum({src}) AS BIGINT) + CAST(sum({dst}) AS BIGINT) AS {out}
  FROM f WHERE SrcDevice IS NOT NULL GROUP BY SrcDevice
)"""


def _with_totals(flows: str, src: str = "SrcPackets", dst: str = "DstPackets", out: str = "TotalPackets") -> str:
    return f"WITH f AS ({flows}), " + _TOTALS.format(src=src, dst=dst, out=out)


def heavy_hitters_sql(flows: str, share: float, out: str = "TotalPackets", src: str = "SrcPackets", dst: str = "DstPackets") -> str:
    return _with_totals(flows, src, dst, out) + f"""
SELECT SrcDevice, {out} FROM totals
WHERE {out} >= CAST({share!r} AS DOUBLE) * (SELECT sum({out}) FROM totals)"""


def top_k_sql(flows: str, k: int, out: str = "TotalPackets", src: str = "SrcPackets", dst: str = "DstPackets") -> str:
    return _with_totals(flows, src, dst, out) + f"""
SELECT CAST(row_number() OVER (ORDER BY {out} DESC NULLS LAST, SrcDevice) AS INTEGER) AS rank, SrcDevice, {out}
FROM totals ORDER BY {out} DESC NULLS LAST, SrcDevice LIMIT {k}"""


def outliers_sql(flows: str, sigmas: float, inclusive: bool, out: str = "TotalPackets", src: str = "SrcPackets", dst: str = "DstPackets") -> str:
    op = ">=" if inclusive else ">"
    return _with_totals(flows, src, dst, out) + f"""
, s AS (SELECT avg({out}) AS m, stddev_pop({out}) AS sd FROM totals WHERE {out} IS NOT NULL)
SELECT SrcDevice, {out} FROM totals, s
WHERE {out} {op} s.m + CAST({sigmas!r} AS DOUBLE) * s.sd"""


def report_sql(flows: str, share: float, k: int, sigmas: float, inclusive: bool) -> str:
    return f"""
SELECT 'heavy_hitters' AS query, CAST(NULL AS INTEGER) AS rank, * FROM ({heavy_hitters_sql(flows, share)})
UNION ALL SELECT 'top_k', * FROM ({top_k_sql(flows, k)})
UNION ALL SELECT 'outliers', CAST(NULL AS INTEGER), * FROM ({outliers_sql(flows, sigmas, inclusive)})"""


NETFLOW = "SELECT * FROM netflow"

DEVICE_TOTALS_SQL = _with_totals(NETFLOW) + " SELECT * FROM totals"

TRAFFIC_STATS_SQL = _with_totals(NETFLOW) + """
SELECT CAST(sum(TotalPackets) AS BIGINT) AS total_packets, count(TotalPackets) AS devices,
  sum(TotalPackets) / count(TotalPackets) AS mean_packets, stddev_pop(TotalPackets) AS stddev_packets
FROM totals WHERE TotalPackets IS NOT NULL HAVING count(TotalPackets) > 0"""

HEAVY_HITTERS_SQL = heavy_hitters_sql(NETFLOW, 0.1)
TOP_K_SQL = top_k_sql(NETFLOW, 3)
OUTLIERS_SQL = outliers_sql(NETFLOW, 20.0, False)
OUTLIERS_INCLUSIVE_SQL = outliers_sql(NETFLOW, 2.0, True)
BANDWIDTH_HEAVY_HITTERS_SQL = heavy_hitters_sql(NETFLOW, 0.1, "TotalBytes", "SrcBytes", "DstBytes")
BANDWIDTH_TOP_K_SQL = top_k_sql(NETFLOW, 3, "TotalBytes", "SrcBytes", "DstBytes")
BANDWIDTH_OUTLIERS_SQL = outliers_sql(NETFLOW, 20.0, False, "TotalBytes", "SrcBytes", "DstBytes")
NETFLOW_REPORT_SQL = report_sql(NETFLOW, 0.1, 3, 20.0, False)
BANDWIDTH_REPORT_SQL = f"""
SELECT 'heavy_hitters' AS query, CAST(NULL AS INTEGER) AS rank, * FROM ({BANDWIDTH_HEAVY_HITTERS_SQL})
UNION ALL SELECT 'top_k', * FROM ({BANDWIDTH_TOP_K_SQL})
UNION ALL SELECT 'outliers', CAST(NULL AS INTEGER), * FROM ({BANDWIDTH_OUTLIERS_SQL})"""

FLAGGED_DEVICE_BREAKDOWN_SQL = f"""
WITH flagged AS (SELECT DISTINCT SrcDevice FROM ({NETFLOW_REPORT_SQL})),
pairs AS (
  SELECT SrcDevice, DstDevice, count(*) AS flows,
    CAST(sum(coalesce(SrcPackets, 0)::BIGINT + coalesce(DstPackets, 0)) AS BIGINT) AS packets,
    CAST(sum(coalesce(SrcBytes, 0)::BIGINT + coalesce(DstBytes, 0)) AS BIGINT) AS bytes
  FROM netflow JOIN flagged USING (SrcDevice) GROUP BY SrcDevice, DstDevice)
SELECT *, packets / nullif(sum(packets) OVER (PARTITION BY SrcDevice), 0) AS share FROM pairs"""

DEVICE_DAY_OUTLIERS_SQL = """
WITH days AS (
  SELECT SrcDevice, CAST(floor("Time" / 86400) AS INTEGER) AS day, CAST(sum(SrcPackets) AS BIGINT) + CAST(sum(DstPackets) AS BIGINT) AS TotalPackets
  FROM netflow WHERE SrcDevice IS NOT NULL GROUP BY 1, 2),
known AS (
  SELECT *, avg(TotalPackets) OVER (PARTITION BY SrcDevice) AS mean_packets, stddev_pop(TotalPackets) OVER (PARTITION BY SrcDevice) AS stddev_packets
  FROM days WHERE TotalPackets IS NOT NULL)
SELECT * FROM known WHERE TotalPackets > mean_packets + 2 * stddev_packets"""

NEW_CONTACT_ALERTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT SrcDevice, DstDevice, CAST(floor("Time" / 86400) AS INTEGER) AS day
  FROM netflow WHERE SrcDevice IS NOT NULL AND DstDevice IS NOT NULL),
marked AS (SELECT *, day = min(day) OVER (PARTITION BY SrcDevice, DstDevice) AS new FROM pairs),
days AS (SELECT SrcDevice, day, count(*) AS destinations, count_if(new) AS new_destinations FROM marked GROUP BY SrcDevice, day),
known AS (
  SELECT *, avg(new_destinations) OVER (PARTITION BY day) AS mean_new, stddev_pop(new_destinations) OVER (PARTITION BY day) AS stddev_new,
    min(day) OVER () AS start FROM days)
SELECT * EXCLUDE (start) FROM known WHERE day > start AND stddev_new > 0 AND new_destinations > mean_new + 2 * stddev_new"""

# CSV lines typed by the strict rule: `-?[0-9]+` within INT, empty text null.
_CSV_INT = "CASE WHEN regexp_full_match(coalesce(p[{i}], ''), '-?[0-9]+') AND TRY_CAST(p[{i}] AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(p[{i}] AS INTEGER) END"
_CSV_STR = "nullif(p[{i}], '')"

LOAD_CSV_FLOWS_SQL = f"""
SELECT line_no,
  {_CSV_INT.format(i=1)} AS "Time", {_CSV_INT.format(i=2)} AS Duration,
  {_CSV_STR.format(i=3)} AS SrcDevice, {_CSV_STR.format(i=4)} AS DstDevice,
  {_CSV_INT.format(i=5)} AS Protocol, {_CSV_STR.format(i=6)} AS SrcPort, {_CSV_STR.format(i=7)} AS DstPort,
  {_CSV_INT.format(i=8)} AS SrcPackets, {_CSV_INT.format(i=9)} AS DstPackets,
  {_CSV_INT.format(i=10)} AS SrcBytes, {_CSV_INT.format(i=11)} AS DstBytes
FROM (SELECT line_no, string_split(line, ',') AS p FROM flow_lines WHERE regexp_matches(line, '[^\\x00-\\x20]'))"""

STATIC_REPORT_SQL = report_sql(
    f"SELECT * FROM ({LOAD_CSV_FLOWS_SQL}) ORDER BY line_no LIMIT 25000000", 0.1, 3, 20.0, False
)


def feed_totals_sql() -> str:
    """Device totals over all accepted rows of the feed."""
    from flowscope.sources.feed_sql import ACCEPTED_FLOWS_SQL

    return _with_totals(f"SELECT * FROM ({ACCEPTED_FLOWS_SQL})") + " SELECT * FROM totals"


def feed_running_report_sql() -> str:
    """The report over all accepted rows, inclusive outliers at 2 sigmas."""
    from flowscope.sources.feed_sql import ACCEPTED_FLOWS_SQL

    return report_sql(f"SELECT * FROM ({ACCEPTED_FLOWS_SQL})", 0.1, 3, 2.0, True)
