"""The command-line jobs write what the batch functions compute."""

from __future__ import annotations

from flowscope import cli
from flowscope.operators.sampling import systematic_sample
from flowscope.plans.shedding import sample_answers
from flowscope.plans.static import static_answers
from flowscope.sources.messages import read_messages
from tests.conftest import assert_same_rows


def test_netflow_report_job(spark, small, tmp_path):
    out = str(tmp_path / "report")
    cli.run(spark, ["netflow-report", f"{small}/netflow.parquet", out])
    got = spark.read.parquet(out).select("query", "rank", "SrcDevice", "TotalPackets")
    assert_same_rows(got.collect(), static_answers(spark.read.parquet(f"{small}/netflow.parquet")).collect())


def test_systematic_shed_job(spark, small, tmp_path):
    feed = read_messages(spark, f"{small}/flow_messages.parquet")
    landing = str(tmp_path / "feed")
    # Land the feed in three files, one after another, as a collector would.
    for lo, hi in [(0, 50_000), (50_000, 100_000), (100_000, None)]:
        part = feed.where(feed.seq >= lo) if hi is None else feed.where((feed.seq >= lo) & (feed.seq < hi))
        part.coalesce(1).write.mode("append").parquet(landing)
    out = str(tmp_path / "shed")
    cli.run(spark, ["systematic-shed", landing, out, str(tmp_path / "ck"), "--every", "3"])
    got = spark.read.parquet(f"{out}/answers").select("query", "rank", "SrcDevice", "TotalPackets")
    assert_same_rows(got.collect(), sample_answers(systematic_sample(feed, 3)).collect())
