"""DuckDB SQL stating the expected answers of the feed queries, used by the tests.

Each statement reads the stored feed as a view named ``flow_messages`` and
states, independently of the DataFrame code, what the query returns.
"""

# Shared prefix: split every message and decide its reason.
_CLASSIFIED = r"""
WITH split AS (
  SELECT seq, value, string_split(regexp_replace(value, '^#+', ''), ',') AS p
  FROM flow_messages
), checked AS (
  SELECT seq, value, p,
    len(p) >= 11
      AND regexp_full_match(p[1], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
      AND regexp_full_match(p[2], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
      AND regexp_full_match(p[5], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
      AND regexp_full_match(p[8], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
      AND regexp_full_match(p[9], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
      AND regexp_full_match(p[10], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
      AND regexp_full_match(p[11], '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*') AS ints_ok
  FROM split
), valued AS (
  SELECT *,
    CASE WHEN ints_ok THEN [
      TRY_CAST(trim(p[1], ' ' || chr(9) || chr(13) || chr(10)) AS HUGEINT),
      TRY_CAST(trim(p[2], ' ' || chr(9) || chr(13) || chr(10)) AS HUGEINT),
      TRY_CAST(trim(p[5], ' ' || chr(9) || chr(13) || chr(10)) AS HUGEINT),
      TRY_CAST(trim(p[8], ' ' || chr(9) || chr(13) || chr(10)) AS HUGEINT),
      TRY_CAST(trim(p[9], ' ' || chr(9) || chr(13) || chr(10)) AS HUGEINT),
      TRY_CAST(trim(p[10], ' ' || chr(9) || chr(13) || chr(10)) AS HUGEINT),
      TRY_CAST(trim(p[11], ' ' || chr(9) || chr(13) || chr(10)) AS HUGEINT)] END AS v
  FROM checked
), classified AS (
  SELECT seq, value, p, v,
    CASE
      WHEN NOT starts_with(value, '#') THEN 'unframed'
      WHEN NOT coalesce(ints_ok, false) THEN 'malformed'
      WHEN NOT list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND x BETWEEN -2147483648 AND 2147483647))
        THEN 'out_of_range'
      ELSE 'ok'
    END AS reason
  FROM valued
)
"""

CLASSIFY_MESSAGES_SQL = _CLASSIFIED + "SELECT seq, reason FROM classified"

REJECT_QUARANTINE_SQL = _CLASSIFIED + "SELECT seq, value, reason FROM classified WHERE reason <> 'ok'"

REJECT_SUMMARY_SQL = (
    _CLASSIFIED
    + """
SELECT r.reason, CAST(count(c.seq) AS BIGINT) AS messages
FROM (VALUES ('unframed'), ('malformed'), ('out_of_range'), ('ok')) AS r(reason)
LEFT JOIN classified c ON c.reason = r.reason
GROUP BY r.reason
"""
)

# Accepted flows typed and numbered, as a reusable prefix ending in view `accepted`.
ACCEPTED_PREFIX = (
    _CLASSIFIED
    + """
, accepted AS (
  SELECT seq,
    CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS n,
    CAST(v[1] AS INTEGER) AS "Time", CAST(v[2] AS INTEGER) AS Duration,
    p[3] AS SrcDevice, p[4] AS DstDevice, CAST(v[3] AS INTEGER) AS Protocol,
    p[6] AS SrcPort, p[7] AS DstPort,
    CAST(v[4] AS INTEGER) AS SrcPackets, CAST(v[5] AS INTEGER) AS DstPackets,
    CAST(v[6] AS INTEGER) AS SrcBytes, CAST(v[7] AS INTEGER) AS DstBytes
  FROM classified WHERE reason = 'ok'
)
"""
)

ACCEPTED_FLOWS_SQL = ACCEPTED_PREFIX + "SELECT * FROM accepted"

# Every second message by position among all messages, accepted ones typed.
SYSTEMATIC_SAMPLE_SQL = (
    _CLASSIFIED
    + """
, positioned AS (SELECT *, CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS m FROM classified)
SELECT seq, m,
  CAST(v[1] AS INTEGER) AS "Time", CAST(v[2] AS INTEGER) AS Duration,
  p[3] AS SrcDevice, p[4] AS DstDevice, CAST(v[3] AS INTEGER) AS Protocol,
  p[6] AS SrcPort, p[7] AS DstPort,
  CAST(v[4] AS INTEGER) AS SrcPackets, CAST(v[5] AS INTEGER) AS DstPackets,
  CAST(v[6] AS INTEGER) AS SrcBytes, CAST(v[7] AS INTEGER) AS DstBytes
FROM positioned WHERE m % 2 = 0 AND reason = 'ok'"""
)

FEED_HEALTH_REPORT_SQL = (
    _CLASSIFIED
    + """
, timed AS (SELECT seq, value, CASE WHEN reason = 'ok' THEN CAST(v[1] AS BIGINT) END AS t FROM classified)
, clocked AS (SELECT *, max(t) OVER (ORDER BY seq) AS clock, row_number() OVER (PARTITION BY value ORDER BY seq) > 1 AS again FROM timed)
SELECT CAST(floor(clock / 3600) AS INTEGER) AS hour, count(*) AS messages, count(*) - count(t) AS rejected, count_if(again) AS repeated,
  count_if(clock - t > 3600) AS late, quantile_disc(clock - t, 0.99) AS p99_delay, max(clock - t) AS max_delay
FROM clocked GROUP BY hour"""
)
