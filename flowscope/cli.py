"""Command-line entry points: ``spark-submit --py-files flowscope.zip flowscope/cli.py <job> ...``.

Each job takes its input, output and (for streams) checkpoint paths and the
query parameters, and runs on the session ``spark-submit`` provides.

    static-report   CSV flow files -> heavy hitters, top-k, outliers (capped rows)
    netflow-report  typed flow table -> the same, over all rows
    load-csv        CSV flow files -> typed flow table
    archive         typed flow table, CSV lines and stored feed -> one history by day + quarantine
    stream-csv      CSV files landing in a folder -> typed flow table (stream)
    ingest          message feed (stream) -> accepted flows + quarantine
    live-monitor    message feed (stream) -> sliding and cumulative answers per tick
    systematic-shed message feed (stream) -> every n-th message, answers at end of input
    reservoir-shed  message feed (stream) -> reservoir, answers at end of input
    running-report  message feed (stream) -> running totals and answers per micro-batch
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from flowscope.plans import static
from flowscope.plans.archive import archive_flows
from flowscope.plans.shedding import sample_answers
from flowscope.sources import read_netflow
from flowscope.sources.csv_flows import read_lines
from flowscope.sources.messages import read_messages
from flowscope.sources.sinks import write_report
from flowscope.streaming import jobs
from flowscope.streaming.engine import read_feed_stream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="flowscope")
    sub = p.add_subparsers(dest="job", required=True)

    def add(name, stream=False, answers=None, late=False):
        s = sub.add_parser(name)
        s.add_argument("input")
        s.add_argument("output")
        if stream:
            s.add_argument("checkpoint")
        if late:
            s.add_argument("--hold-back", type=int, default=0, help="files that may land before an earlier one")
            s.add_argument("--close", action="store_true", help="the feed has ended: take what is held back")
        if answers:
            share, k, sigmas = answers
            s.add_argument("--share", type=float, default=share)
            s.add_argument("--k", type=int, default=k)
            s.add_argument("--sigmas", type=float, default=sigmas)
        return s

    add("static-report", answers=(0.1, 3, 20.0)).add_argument("--rows", type=int, default=static.STATIC_ROW_CAP)
    add("netflow-report", answers=(0.1, 3, 20.0))
    add("load-csv")
    add("stream-csv", stream=True)
    archive = add("archive")
    archive.add_argument("--lines", required=True)
    archive.add_argument("--messages", required=True)
    add("ingest", stream=True, late=True)
    live = add("live-monitor", stream=True, answers=(0.1, 3, 2.0), late=True)
    live.add_argument("--size", type=int, default=100)
    live.add_argument("--slide", type=int, default=10)
    add("systematic-shed", stream=True, answers=(0.01, 5, 1.0)).add_argument("--every", type=int, default=2)
    res = add("reservoir-shed", stream=True, answers=(0.01, 5, 1.0))
    res.add_argument("--size", type=int, default=10_000)
    res.add_argument("--seed", type=int, default=42)
    add("running-report", stream=True, answers=(0.1, 3, 2.0))
    return p


def run(spark: SparkSession, argv: list[str] | None = None) -> None:
    a = _parser().parse_args(argv)
    if a.job == "static-report":
        static.static_report_job(spark, a.input, a.output, a.share, a.k, a.sigmas, a.rows)
    elif a.job == "netflow-report":
        static.netflow_report_job(spark, a.input, a.output, a.share, a.k, a.sigmas)
    elif a.job == "load-csv":
        static.load_csv_flows_job(spark, a.input, a.output)
    elif a.job == "archive":
        archive_flows(read_netflow(spark, a.input), read_lines(spark, a.lines), read_messages(spark, a.messages), a.output)
    elif a.job == "stream-csv":
        jobs.stream_csv_flows(spark, a.input, a.output, a.checkpoint)
    else:
        feed = read_feed_stream(spark, a.input)
        if a.job in ("ingest", "live-monitor"):
            job = jobs.IngestJob(a.output) if a.job == "ingest" else jobs.MonitorJob(a.output, a.size, a.slide, a.share, a.k, a.sigmas)
            job.run(feed, a.checkpoint, a.hold_back)
            if a.close:
                job.close(spark)
        elif a.job == "running-report":
            jobs.TotalsJob(a.output, (a.share, a.k, a.sigmas)).run(feed, a.checkpoint)
        elif a.job == "systematic-shed":
            job = jobs.SystematicJob(a.output, a.every)
            job.run(feed, a.checkpoint)
            write_report(sample_answers(job.table(spark, "sample"), a.share, a.k, a.sigmas), f"{a.output}/answers")
        elif a.job == "reservoir-shed":
            job = jobs.ReservoirJob(a.output, a.size, a.seed)
            job.run(feed, a.checkpoint)
            write_report(sample_answers(job.latest(spark, "reservoir"), a.share, a.k, a.sigmas), f"{a.output}/answers")


def main() -> None:
    spark = SparkSession.builder.appName("flowscope").getOrCreate()
    run(spark)


if __name__ == "__main__":
    main()
