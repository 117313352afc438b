"""DuckDB SQL stating the expected answers of the systematic-sample answers, used by the tests."""

from flowscope.plans.static_sql import heavy_hitters_sql, outliers_sql, report_sql, top_k_sql
from flowscope.sources.feed_sql import ACCEPTED_FLOWS_SQL, ACCEPTED_PREFIX, SYSTEMATIC_SAMPLE_SQL

_SAMPLE = f"SELECT * FROM ({SYSTEMATIC_SAMPLE_SQL})"
_ALL = f"SELECT * FROM ({ACCEPTED_FLOWS_SQL})"

SYSTEMATIC_HEAVY_HITTERS_SQL = heavy_hitters_sql(_SAMPLE, 0.01)
SYSTEMATIC_TOP_K_SQL = top_k_sql(_SAMPLE, 5)
SYSTEMATIC_OUTLIERS_SQL = outliers_sql(_SAMPLE, 1.0, False)


def accuracy_sql(sample_flows: str) -> str:
    """Exact against sampled device sets per query, over the given sample rows."""
    return f"""
WITH e AS (SELECT DISTINCT query, SrcDevice FROM ({report_sql(_ALL, 0.01, 5, 1.0, False)})),
s AS (SELECT DISTINCT query, SrcDevice FROM ({report_sql(sample_flows, 0.01, 5, 1.0, False)})),
q AS (SELECT * FROM (VALUES ('heavy_hitters'), ('top_k'), ('outliers')) t(query)),
c AS (SELECT q.query,
  (SELECT count(*) FROM e WHERE e.query = q.query) AS exact_devices,
  (SELECT count(*) FROM s WHERE s.query = q.query) AS sample_devices,
  (SELECT count(*) FROM e JOIN s USING (query, SrcDevice) WHERE e.query = q.query) AS common_devices
  FROM q)
SELECT query, CAST(exact_devices AS BIGINT) AS exact_devices, CAST(sample_devices AS BIGINT) AS sample_devices,
  CAST(common_devices AS BIGINT) AS common_devices,
  CASE WHEN sample_devices > 0 THEN common_devices / sample_devices END AS precision,
  CASE WHEN exact_devices > 0 THEN common_devices / exact_devices END AS recall
FROM c"""


SYSTEMATIC_SAMPLE_ACCURACY_SQL = accuracy_sql(_SAMPLE)

SYSTEMATIC_SHED_REPORT_SQL = report_sql(_SAMPLE, 0.01, 5, 1.0, False)

# Tick by tick, the systematic sample's answers against the monitor's. Both read the accepted rows with their ordinal n.
_SCOPES = ACCEPTED_PREFIX + """
, positions AS (SELECT seq, row_number() OVER (ORDER BY seq) AS m FROM flow_messages)
, scoped AS (
  SELECT 'exact' AS scope, n, SrcDevice, SrcPackets, DstPackets FROM accepted
  UNION ALL SELECT 'sample', n, SrcDevice, SrcPackets, DstPackets FROM accepted JOIN positions USING (seq) WHERE m % 2 = 0)
, ticks AS (SELECT unnest(range(0, CASE WHEN N >= 100 THEN (N - 100) // 10 + 1 ELSE 0 END)) AS w FROM (SELECT count(*) AS N FROM accepted))
, known AS (
  SELECT *, sum(p) OVER s AS g, avg(p) OVER s AS mean, stddev_pop(p) OVER s AS sd, row_number() OVER (PARTITION BY scope, w ORDER BY p DESC, SrcDevice) AS place
  FROM (SELECT scope, w, SrcDevice, sum(SrcPackets) + sum(DstPackets) AS p FROM ticks JOIN scoped ON n BETWEEN 10 * w + 1 AND 10 * w + 100 GROUP BY ALL)
  WINDOW s AS (PARTITION BY scope, w))
, answers AS (
  SELECT scope, w, SrcDevice, 'heavy_hitters' AS query FROM known WHERE p >= CAST(0.1 AS DOUBLE) * g OR g = 0
  UNION ALL SELECT scope, w, SrcDevice, 'top_k' FROM known WHERE place <= 3
  UNION ALL SELECT scope, w, SrcDevice, 'outliers' FROM known WHERE p >= mean + 2 * sd)
"""
MONITOR_SYSTEMATIC_ACCURACY_SQL = _SCOPES + """
SELECT w, 'systematic' AS sample, query, count(e) AS exact_devices, count(s) AS sample_devices, count(e + s) AS common_devices,
  count(e + s) / nullif(count(s), 0) AS precision, count(e + s) / nullif(count(e), 0) AS recall
FROM ticks CROSS JOIN (VALUES ('heavy_hitters'), ('top_k'), ('outliers')) AS q(query)
LEFT JOIN (SELECT w, query, SrcDevice, any_value(1) FILTER (scope = 'exact') AS e, any_value(1) FILTER (scope = 'sample') AS s
  FROM answers GROUP BY ALL) USING (w, query)
GROUP BY w, query"""
