"""CSV flow lines: strict typing, file order and the row cap."""

from __future__ import annotations

import pytest

from flowscope.plans import static, static_sql
from flowscope.sources.csv_flows import parse_lines, read_flow_csv
from tests.conftest import assert_same_rows, duck_rows

# Made-up CSV lines for the test, one per parsing edge case.
LINES = [
    (1, "1,1,a,d,6,p,q,5,7,3000000000,1"),
    (2, "1,1,a,d,6,p,q,3000000000,7,1,1"),
    (3, "1,1,a,d,6,p,q, 5,7,1,1"),
    (4, "1,1,a,d,6,p,q,5"),
    (5, "1,1,a,d,6,p,q,5,7,1,1,9"),
    (6, "1,1,,d,6,p,q,5,7,1,1"),
    (7, "Time,Duration,SrcDevice,DstDevice,Protocol,SrcPort,DstPort,SrcPackets,DstPackets,SrcBytes,DstBytes"),
    (8, ""),
    (9, "1,1,a,d,6,p,q,+5,٣,1,1"),
    (10, "-0007,1, a ,d,6,p,q,5,7,1,1"),
    (11, " \t "),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = spark.createDataFrame(LINES, "line_no bigint, line string")
    return {r["line_no"]: r for r in parse_lines(lines).collect()}


def test_blank_lines_give_no_row(parsed):
    assert not {8, 11} & set(parsed) and len(parsed) == 9


def test_bad_fields_become_null(parsed):
    assert parsed[1]["SrcBytes"] is None and parsed[1]["SrcPackets"] == 5
    assert parsed[2]["SrcPackets"] is None
    assert parsed[3]["SrcPackets"] is None
    assert parsed[4]["DstPackets"] is None and parsed[4]["DstBytes"] is None
    assert parsed[5]["DstBytes"] == 1
    assert parsed[6]["SrcDevice"] is None
    assert parsed[7]["SrcDevice"] == "SrcDevice" and parsed[7]["Time"] is None
    assert parsed[9]["SrcPackets"] is None and parsed[9]["DstPackets"] is None
    assert parsed[10]["Time"] == -7 and parsed[10]["SrcDevice"] == " a "


def test_lines_match_sql(spark, small):
    lines = spark.read.parquet(f"{small}/flow_lines.parquet")
    assert_same_rows(static.load_csv_lines(lines).collect(), duck_rows(small, static_sql.LOAD_CSV_FLOWS_SQL))


def test_files_and_tables_give_the_same_rows(spark, tmp_path):
    # Two files of one line each follow; files sort by name.
    for name, lines in (("a", [x for _, x in LINES]), ("b", ["2,2,z,d,6,p,q,5,7,1,1"])):
        (tmp_path / f"{name}.csv").write_text("".join(f"{x}\n" for x in lines), encoding="utf-8")
    got = static.load_csv_flows_job(spark, str(tmp_path / "*.csv"), str(tmp_path / "out"))
    table = spark.createDataFrame([*LINES, (12, "2,2,z,d,6,p,q,5,7,1,1")], "line_no bigint, line string")
    want = static.load_csv_lines(table).collect()
    assert_same_rows(got.collect(), want)
    assert_same_rows(read_flow_csv(spark, str(tmp_path / "*.csv")).collect(), [r[1:] for r in want])


def test_cap_keeps_first_rows_in_line_order(spark, small):
    lines = spark.read.parquet(f"{small}/flow_lines.parquet")
    capped = static.first_rows(static.load_csv_lines(lines), "line_no", 250)
    got = sorted(r["line_no"] for r in capped.collect())
    want = sorted(r[0] for r in duck_rows(small, "SELECT line_no FROM flow_lines WHERE line <> '' ORDER BY line_no LIMIT 250"))
    assert got == want


def test_csv_file_job_caps_in_file_order(spark, small, tmp_path):
    lines = spark.read.parquet(f"{small}/flow_lines.parquet")
    landing = str(tmp_path / "landing")
    lines.repartitionByRange(3, "line_no").sortWithinPartitions("line_no").select("line").write.text(landing)
    got = static.static_report_job(spark, landing, str(tmp_path / "report"), cap=300)
    flows = f"SELECT * FROM ({static_sql.LOAD_CSV_FLOWS_SQL}) ORDER BY line_no LIMIT 300"
    assert_same_rows(got.collect(), duck_rows(small, static_sql.report_sql(flows, 0.1, 3, 20.0, False)))
    written = spark.read.parquet(str(tmp_path / "report"))
    assert set(r["query"] for r in written.select("query").distinct().collect()) <= {"heavy_hitters", "top_k", "outliers"}
