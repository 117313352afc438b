"""DuckDB SQL stating the expected answers of the monitor's scopes, used by the tests.

Windows are plain range joins of ticks with accepted rows, independent of the
pane and threshold-tree code: tick ``w`` joins rows ``n`` in
``[10*w + 1, 10*w + 100]`` (sliding) or ``[1, 10*w + 100]`` (cumulative).
"""

from flowscope.sources.feed_sql import ACCEPTED_PREFIX

_TICK_TOTALS = """
, params AS (SELECT count(*) AS N FROM accepted)
, ticks AS (SELECT unnest(range(0, CASE WHEN N >= 100 THEN (N - 100) // 10 + 1 ELSE 0 END)) AS w FROM params)
, sw AS (
  SELECT w, SrcDevice, CAST(sum(SrcPackets) AS BIGINT) + CAST(sum(DstPackets) AS BIGINT) AS TotalPackets
  FROM ticks JOIN accepted ON n BETWEEN 10 * w + 1 AND 10 * w + 100 GROUP BY w, SrcDevice)
, cw AS (
  SELECT w, SrcDevice, CAST(sum(SrcPackets) AS BIGINT) + CAST(sum(DstPackets) AS BIGINT) AS TotalPackets
  FROM ticks JOIN accepted ON n <= 10 * w + 100 GROUP BY w, SrcDevice)
"""
_WINDOWS = ACCEPTED_PREFIX + _TICK_TOTALS


def _stats(t: str) -> str:
    return f"""SELECT w, CAST(sum(TotalPackets) AS BIGINT) AS total_packets, count(*) AS devices,
  sum(TotalPackets) / count(*) AS mean_packets, stddev_pop(TotalPackets) AS stddev_packets
FROM {t} GROUP BY w"""


def _hh(t: str, all_when_zero: bool = False) -> str:
    zero = " OR g = 0" if all_when_zero else ""
    return f"""SELECT w, SrcDevice, TotalPackets FROM (
  SELECT *, sum(TotalPackets) OVER (PARTITION BY w) AS g FROM {t}) WHERE TotalPackets >= CAST(0.1 AS DOUBLE) * g{zero}"""


def _top(t: str) -> str:
    return f"""SELECT w, CAST(r AS INTEGER) AS rank, SrcDevice, TotalPackets FROM (
  SELECT *, row_number() OVER (PARTITION BY w ORDER BY TotalPackets DESC, SrcDevice) AS r FROM {t}) WHERE r <= 3"""


def _out(t: str) -> str:
    return f"""SELECT w, SrcDevice, TotalPackets FROM (
  SELECT *, avg(TotalPackets) OVER (PARTITION BY w) AS m, stddev_pop(TotalPackets) OVER (PARTITION BY w) AS sd FROM {t})
WHERE TotalPackets >= m + CAST(2.0 AS DOUBLE) * sd"""


SLIDING_TOTALS_SQL = _WINDOWS + "SELECT * FROM sw"
SLIDING_TRAFFIC_STATS_SQL = _WINDOWS + _stats("sw")
SLIDING_HEAVY_HITTERS_SQL = _WINDOWS + _hh("sw", True)
SLIDING_TOP_K_SQL = _WINDOWS + _top("sw")
SLIDING_BANDWIDTH_TOP_K_SQL = ACCEPTED_PREFIX + (_TICK_TOTALS + _top("sw")).replace("Packets", "Bytes")
SLIDING_OUTLIERS_SQL = _WINDOWS + _out("sw")

CUMULATIVE_TOTALS_SQL = (
    _WINDOWS
    + """
SELECT c.w, c.SrcDevice, c.TotalPackets FROM cw c
WHERE EXISTS (SELECT 1 FROM accepted a WHERE a.SrcDevice = c.SrcDevice
  AND a.n <= 10 * c.w + 100 AND a.n > CASE WHEN c.w = 0 THEN 0 ELSE 10 * c.w + 90 END)"""
)
CUMULATIVE_TRAFFIC_STATS_SQL = _WINDOWS + _stats("cw")
CUMULATIVE_HEAVY_HITTERS_SQL = _WINDOWS + _hh("cw")
CUMULATIVE_TOP_K_SQL = _WINDOWS + _top("cw")
CUMULATIVE_OUTLIERS_SQL = _WINDOWS + _out("cw")

MONITOR_REPORT_SQL = (
    _WINDOWS
    + f"""
SELECT w, 'sliding' AS scope, 'heavy_hitters' AS query, CAST(NULL AS INTEGER) AS rank, SrcDevice, TotalPackets FROM ({_hh("sw", True)})
UNION ALL SELECT w, 'sliding', 'top_k', rank, SrcDevice, TotalPackets FROM ({_top("sw")})
UNION ALL SELECT w, 'sliding', 'outliers', NULL, SrcDevice, TotalPackets FROM ({_out("sw")})
UNION ALL SELECT w, 'cumulative', 'heavy_hitters', NULL, SrcDevice, TotalPackets FROM ({_hh("cw")})
UNION ALL SELECT w, 'cumulative', 'top_k', rank, SrcDevice, TotalPackets FROM ({_top("cw")})
UNION ALL SELECT w, 'cumulative', 'outliers', NULL, SrcDevice, TotalPackets FROM ({_out("cw")})"""
)

# Each alert is a run of ticks: within one, w less its number among the device's rows stays the same.
MONITOR_ALERT_LOG_SQL = f"""
WITH report AS ({MONITOR_REPORT_SQL}),
runs AS (SELECT *, w - row_number() OVER (PARTITION BY scope, query, SrcDevice ORDER BY w) AS run FROM report)
SELECT scope, query, SrcDevice, min(w) AS first_w, max(w) AS last_w, max(TotalPackets) AS peak_packets,
  arg_max(w, TotalPackets * 1000000::HUGEINT - w) AS peak_w
FROM runs GROUP BY scope, query, SrcDevice, run"""

MONITOR_SETTINGS_SWEEP_SQL = ACCEPTED_PREFIX + """
, params AS (SELECT T, CASE WHEN N >= T THEN (N - T) // 10 + 1 ELSE 0 END AS ticks
  FROM (SELECT count(*) AS N FROM accepted), (VALUES (100), (300), (500)) AS sizes(T))
, windows AS (SELECT T, unnest(range(0, ticks)) AS w FROM params)
, totals AS (
  SELECT T, w, SrcDevice, CAST(sum(SrcPackets) AS BIGINT) + CAST(sum(DstPackets) AS BIGINT) AS p
  FROM windows JOIN accepted ON n BETWEEN 10 * w + 1 AND 10 * w + T GROUP BY T, w, SrcDevice)
, known AS (
  SELECT *, sum(p) OVER (PARTITION BY T, w) AS g, avg(p) OVER (PARTITION BY T, w) AS m,
    stddev_pop(p) OVER (PARTITION BY T, w) AS sd,
    row_number() OVER (PARTITION BY T, w ORDER BY p DESC, SrcDevice) AS place
  FROM totals)
, settings AS (
  SELECT 'heavy_hitters' AS query, i / 10 AS setting FROM range(0, 11) AS r(i)
  UNION ALL SELECT 'top_k', i FROM range(1, 6) AS r(i)
  UNION ALL SELECT 'outliers', i FROM range(0, 11) AS r(i))
, answers AS (
  SELECT T, query, setting, w, SrcDevice FROM known JOIN settings ON CASE query
    WHEN 'heavy_hitters' THEN p >= setting * g OR g = 0
    WHEN 'top_k' THEN place <= setting
    ELSE p >= m + setting * sd END)
SELECT CAST(T AS INTEGER) AS window_size, query, CAST(setting AS DOUBLE) AS setting, count(SrcDevice) AS answers,
  count(DISTINCT SrcDevice) AS devices, any_value(ticks) - count(DISTINCT w) AS quiet_ticks
FROM params CROSS JOIN settings LEFT JOIN answers USING (T, query, setting)
GROUP BY T, query, setting"""
