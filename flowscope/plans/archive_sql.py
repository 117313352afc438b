"""DuckDB SQL stating what the flow archive keeps, used by the tests."""

from flowscope.schema import FLOW_COLUMNS, INT_COLUMNS
from flowscope.sources.feed_sql import ACCEPTED_FLOWS_SQL

_FIELDS = ", ".join(f'"{c}"' for c in FLOW_COLUMNS)
_LINES = ACCEPTED_FLOWS_SQL.replace("FROM flow_messages", "FROM (SELECT line_no AS seq, '#' || line AS value FROM flow_lines)")
_COMPLETE = " AND ".join(f'"{c}" IS NOT NULL' for c in INT_COLUMNS)


def _filed(source: str, flows: str) -> str:
    return f"""SELECT '{source}' AS source, CAST(floor("Time" / 86400) AS INTEGER) AS day, {_FIELDS} FROM ({flows})"""


FLOW_ARCHIVE_SQL = " UNION ALL ".join(
    [_filed("netflow", f"SELECT * FROM netflow WHERE {_COMPLETE}"), _filed("flow_lines", _LINES), _filed("flow_messages", ACCEPTED_FLOWS_SQL)]
)
