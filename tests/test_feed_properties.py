"""Generated messages: the Spark classification agrees with a plain statement of the rule."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowscope.sources import messages as m

INT_TEXT = re.compile(r"[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*")
INT_FIELDS = (0, 1, 4, 7, 8, 9, 10)


def expected_reason(value: str) -> str:
    if not value.startswith("#"):
        return "unframed"
    parts = value.lstrip("#").split(",")
    if len(parts) < 11 or not all(INT_TEXT.fullmatch(parts[i]) for i in INT_FIELDS):
        return "malformed"
    if not all(-(2**31) <= int(parts[i].strip(" \t\r\n")) < 2**31 for i in INT_FIELDS):
        return "out_of_range"
    return "ok"


# Made-up field texts for the test, mixing valid integers with near misses.
FIELD = st.one_of(
    st.integers(min_value=-(2**40), max_value=2**40).map(str),
    st.sampled_from(["", " 7", "7 ", "\t+7", "-0", "007", "5.0", "1e3", "1_000", "0x10", "NaN", "12 3", "٣٤", "５", "x", "a#b"]),
    st.text(alphabet="09+- \t#xé", max_size=4),
)
MESSAGE = st.tuples(
    st.sampled_from(["#", "##", "", " #"]),
    st.lists(FIELD, min_size=0, max_size=13),
    st.sampled_from(["", "\r\n", "#2,1"]),
).map(lambda t: t[0] + ",".join(t[1]) + t[2])


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(MESSAGE, min_size=300, max_size=300))
def test_classification_matches_rule(spark, values):
    feed = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq bigint, value string")
    got = dict(m.classify_messages(feed).collect())
    for i, v in enumerate(values):
        assert got[i] == expected_reason(v), repr(v)


CSV_INT = re.compile(r"-?[0-9]+")
CSV_INT_FIELDS = {0, 1, 4, 7, 8, 9, 10}


def expected_row(line: str) -> list:
    parts = line.split(",")[:11]
    parts += [None] * (11 - len(parts))
    row = []
    for i, p in enumerate(parts):
        if i in CSV_INT_FIELDS:
            ok = p is not None and CSV_INT.fullmatch(p) and -(2**31) <= int(p) < 2**31
            row.append(int(p) if ok else None)
        else:
            row.append(p if p else None)
    return row


# Made-up CSV field texts for the test: integers, near misses and odd text.
CSV_FIELD = st.one_of(
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.sampled_from(["", " 5", "5 ", "+5", "-0", "007", "5.0", "1e3", "٣", "５", "SrcDevice", " gw ", "é"]),
    st.text(alphabet="09- \tx#é", max_size=4),
)
LINE = st.lists(CSV_FIELD, min_size=1, max_size=13).map(",".join)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINE, min_size=300, max_size=300))
def test_csv_typing_matches_rule(spark, lines):
    from flowscope.schema import FLOW_COLUMNS
    from flowscope.sources.csv_flows import parse_lines

    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no bigint, line string")
    got = {r["line_no"]: [r[c] for c in FLOW_COLUMNS] for r in parse_lines(df).collect()}
    for i, line in enumerate(lines):
        if line == "":
            assert i not in got
        else:
            assert got[i] == expected_row(line), repr(line)
