"""Streaming jobs against their batch counterparts, over a feed split into files,
with a stop and restart from the checkpoint part-way through."""

from __future__ import annotations

import pytest
from flowscope.plans.monitor import monitor_of
from flowscope.sources.messages import accepted_flows, read_messages, reject_quarantine
from flowscope.streaming import jobs
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def landing(spark, small, tmp_path_factory):
    """The small feed split into five files in seq order, landed in two rounds."""
    root = tmp_path_factory.mktemp("feed")
    feed = read_messages(spark, f"{small}/flow_messages.parquet")
    staged = str(root / "staged")
    feed.repartitionByRange(5, "seq").sortWithinPartitions("seq").write.parquet(staged)
    files = sorted(f for f in spark.read.parquet(staged).inputFiles())
    return root, files


def _feed_stream(spark, folder):
    return spark.readStream.schema("seq bigint, value string").option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def _two_rounds(spark, job, landing, name):
    root, files = landing
    folder = str(root / f"in_{name}")
    ckpt = str(root / f"ck_{name}")
    for i, f in enumerate(files[:2]):
        spark.read.parquet(f).coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    job.run(_feed_stream(spark, folder), ckpt)
    for i, f in enumerate(files[2:], start=2):
        spark.read.parquet(f).coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    job.run(_feed_stream(spark, folder), ckpt)
    return job


def test_ingest_numbers_across_batches(spark, small, landing, tmp_path):
    job = _two_rounds(spark, jobs.IngestJob(str(tmp_path / "ingest")), landing, "ingest")
    assert job.last_batch(spark) >= 2
    feed = read_messages(spark, f"{small}/flow_messages.parquet")
    assert_same_rows(job.table(spark, "accepted").collect(), accepted_flows(feed)[0].collect())
    assert_same_rows(job.table(spark, "quarantine").collect(), reject_quarantine(feed).collect())


def test_sliding_windows_close_once(spark, small, landing, tmp_path):
    job = _two_rounds(spark, jobs.SlidingJob(str(tmp_path / "sliding")), landing, "sliding")
    mon = monitor_of(spark, small)
    got = job.table(spark, "windows")
    assert got.groupBy("w", "SrcDevice").count().where("count > 1").count() == 0
    assert_same_rows(got.collect(), mon.sliding_totals().collect())


def test_live_monitor_equals_batch_report(spark, small, landing, tmp_path):
    job = _two_rounds(spark, jobs.MonitorJob(str(tmp_path / "monitor")), landing, "monitor")
    assert_same_rows(job.table(spark, "report").collect(), monitor_of(spark, small).report().collect())
    feed = read_messages(spark, f"{small}/flow_messages.parquet")
    assert_same_rows(job.table(spark, "quarantine").collect(), reject_quarantine(feed).collect())


def test_reservoir_state_is_bounded_and_matches_batch(spark, small, landing, tmp_path):
    from flowscope.operators.sampling import reservoir_sample

    job = _two_rounds(spark, jobs.ReservoirJob(str(tmp_path / "reservoir"), 200, 3), landing, "reservoir")
    feed = read_messages(spark, f"{small}/flow_messages.parquet")
    flows, _ = accepted_flows(feed)
    got = job.latest(spark, "reservoir")
    assert got.count() == 200
    assert sorted(r["seq"] for r in got.collect()) == sorted(r["seq"] for r in reservoir_sample(flows, 200, 3).collect())


def test_running_totals_and_systematic_sample(spark, small, landing, tmp_path):
    from flowscope.operators.sampling import systematic_sample
    from flowscope.operators.totals import device_totals

    feed = read_messages(spark, f"{small}/flow_messages.parquet")
    totals = _two_rounds(spark, jobs.TotalsJob(str(tmp_path / "totals")), landing, "totals")
    assert_same_rows(totals.latest(spark, "totals").collect(), device_totals(accepted_flows(feed)[0]).collect())
    sample = _two_rounds(spark, jobs.SystematicJob(str(tmp_path / "systematic"), 2), landing, "systematic")
    assert_same_rows(sample.table(spark, "sample").collect(), systematic_sample(feed, 2).collect())


def test_out_of_order_files_are_refused(spark, small, tmp_path):
    feed = read_messages(spark, f"{small}/flow_messages.parquet")
    folder = str(tmp_path / "feed")
    feed.where("seq >= 70000").coalesce(1).write.mode("append").parquet(folder)
    feed.where("seq < 70000").coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema("seq bigint, value string").option("maxFilesPerTrigger", 1).parquet(folder)
    with pytest.raises(Exception, match="out of order"):
        jobs.IngestJob(str(tmp_path / "out")).run(stream, str(tmp_path / "ck"))


def _land(spark, folder, values):
    spark.createDataFrame([(v, f"#{v},1,a,b,6,p,q,1,0,1,1" if v % 5 else f"#{v}") for v in values], "seq bigint, value string").coalesce(1).write.mode("append").parquet(folder)


def test_late_files_wait_for_their_place(spark, tmp_path):
    # Files of ten messages each, every fifth one malformed; up to two later files land before one.
    folder, ckpt = str(tmp_path / "feed"), str(tmp_path / "ck")
    stream = lambda: spark.readStream.schema("seq bigint, value string").option("maxFilesPerTrigger", 1).parquet(folder)
    for i in (2, 0, 1, 5):
        _land(spark, folder, range(10 * i, 10 * i + 10))
    job = jobs.IngestJob(str(tmp_path / "out"))
    job.run(stream(), ckpt, hold_back=2)
    early = {r["seq"]: r["n"] for r in job.table(spark, "accepted").collect()}
    assert max(early) == 19  # the third file may still be followed by two earlier ones
    for i in (4, 3, 0):  # the last one is far too late
        _land(spark, folder, range(10 * i, 10 * i + 10))
    job = jobs.IngestJob(str(tmp_path / "out"))
    job.run(stream(), ckpt, hold_back=2)
    job.close(spark)
    job.close(spark)
    found = {r["seq"]: r["n"] for r in job.table(spark, "accepted").collect()}
    assert found == {v: i for i, v in enumerate((v for v in range(60) if v % 5), 1)}
    assert early.items() <= found.items()
    assert sorted(r["seq"] for r in job.table(spark, "quarantine").collect()) == list(range(0, 60, 5))
    assert sorted(r["seq"] for r in job.table(spark, "too_late").collect()) == list(range(10))


def test_only_messages_that_still_wait_are_kept(spark, tmp_path):
    folder = str(tmp_path / "feed")
    for i in range(6):
        _land(spark, folder, range(10 * i, 10 * i + 10))
    job = jobs.IngestJob(str(tmp_path / "out"))
    job.run(spark.readStream.schema("seq bigint, value string").parquet(folder), str(tmp_path / "ck"), hold_back=2)
    assert job.table(spark, "accepted").agg({"seq": "max"}).first()[0] == 39
    assert sorted(r["seq"] for r in job.table(spark, "arrived").collect()) == list(range(40, 60))


def test_state_does_not_pile_up(spark, tmp_path):
    job = jobs.TotalsJob(str(tmp_path / "out"))
    for b in range(20):
        batch = spark.createDataFrame([(10 * b + i, f"#{b},1,dev{i},b,6,p,q,1,0,1,1") for i in range(1, 8)], "seq bigint, value string")
        job(batch, b)
    assert len(list((tmp_path / "out" / "totals").iterdir())) == 2
    assert sorted(tuple(r) for r in job.latest(spark, "totals").collect()) == [(f"dev{i}", 20) for i in range(1, 8)]
    job(batch, 19)  # Spark may repeat the last batch
    assert sorted(tuple(r) for r in job.latest(spark, "totals").collect()) == [(f"dev{i}", 20) for i in range(1, 8)]


def test_event_time_stream_counts_every_row_within_the_hour(spark, tmp_path):
    from flowscope.streaming.jobs import latest_window_totals, stream_event_time_totals

    # Made-up feed: the second file carries one row within the hour and one far too late.
    first = [(1, "#10000,1,a,b,6,p,q,5,0,1,1"), (2, "#9990,1,c,b,6,p,q,7,0,1,1")]
    second = [(3, "#9000,1,a,b,6,p,q,11,0,1,1"), (4, "#100,1,z,b,6,p,q,13,0,1,1")]
    landing = str(tmp_path / "feed")
    for rows in (first, second):
        spark.createDataFrame(rows, "seq bigint, value string").coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema("seq bigint, value string").option("maxFilesPerTrigger", 1).parquet(landing)
    out = str(tmp_path / "out")
    stream_event_time_totals(stream, out, str(tmp_path / "ck"))
    got = {(r["window_start"], r["SrcDevice"]): r["TotalPackets"] for r in latest_window_totals(spark, out).collect()}
    for start in range(8910, 9010, 10):
        assert got[(start, "a")] == 11
    assert got[(10000, "a")] == 5 and got[(9990, "c")] == 7
    late = [v for (start, dev), v in got.items() if dev == "z"]
    assert all(v == 13 for v in late)


def test_event_time_stream_adds_up_over_batches(spark, tmp_path):
    """Made-up feed in four files: rows of one window arrive in several of them. No
    window is held in memory between batches, only what rows may still come late for."""
    from random import Random

    from flowscope.operators.panes import event_time_totals
    from flowscope.streaming.jobs import latest_window_totals, stream_event_time_totals

    draw, rows = Random(3), []
    for i in range(400):
        rows.append((i, 20 * i - draw.randrange(300), f"d{draw.randrange(4)}", draw.randrange(50), 1))
    landing = str(tmp_path / "feed")
    for low in range(0, 400, 100):
        part = [(i, f"#{t},1,{d},b,6,p,q,{s},{r},1,1") for i, t, d, s, r in rows[low : low + 100] if t >= 0]
        spark.createDataFrame(part, "seq bigint, value string").coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema("seq bigint, value string").option("maxFilesPerTrigger", 1).parquet(landing)
    out = str(tmp_path / "out")
    stream_event_time_totals(stream, out, str(tmp_path / "ck"))
    flows = spark.createDataFrame([r[1:] for r in rows if r[1] >= 0], "Time int, SrcDevice string, SrcPackets int, DstPackets int")
    assert {tuple(r) for r in latest_window_totals(spark, out).collect()} == {tuple(r) for r in event_time_totals(flows).collect()}
    assert not (tmp_path / "ck" / "state").exists()
    assert spark.read.parquet(f"{out}/open/batch_id=3").agg({"Time": "min"}).first()[0] > 4000


def test_csv_folder_stream_equals_batch_typing(spark, small, tmp_path):
    from flowscope.plans.static import load_csv_lines
    from flowscope.schema import FLOW_COLUMNS
    from flowscope.streaming.jobs import stream_csv_flows

    lines = spark.read.parquet(f"{small}/flow_lines.parquet")
    landing = str(tmp_path / "landing")
    for lo, hi in [(0, 30_000), (30_000, 60_000), (60_000, 10**12)]:
        part = lines.where((lines.line_no >= lo) & (lines.line_no < hi)).orderBy("line_no")
        part.coalesce(1).select("line").write.mode("append").text(landing)
    out = str(tmp_path / "flows")
    stream_csv_flows(spark, landing, out, str(tmp_path / "ck"))
    stream_csv_flows(spark, landing, out, str(tmp_path / "ck"))
    got = spark.read.parquet(out).select(*FLOW_COLUMNS)
    assert_same_rows(got.collect(), load_csv_lines(lines).select(*FLOW_COLUMNS).collect())
