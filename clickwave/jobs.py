"""Standalone jobs with input and output paths as parameters.

    python -m clickwave.jobs hot-items   --input CSV_DIR --output OUT [--quarantine Q] [--strict]
    python -m clickwave.jobs parse-behavior --input CSV_DIR --output OUT [--quarantine Q] [--strict]
    python -m clickwave.jobs word-count  --input TEXT_DIR --output OUT
    python -m clickwave.jobs ingest-clicks --input CLICK_DIR --output OUT --rejects R --checkpoint CK [--format json]
    python -m clickwave.jobs click-journal --input CLICK_DIR --output OUT --checkpoint CK
    python -m clickwave.jobs clean-clicks --web CLICK_DIR --app CLICK_DIR --output OUT
    python -m clickwave.jobs sessions | next-pages --web CLICK_DIR --app CLICK_DIR --output OUT
    python -m clickwave.jobs item-funnel | bought-together --input CSV_DIR --output OUT [--quarantine Q]

Inputs are folders of files as they arrive (CSV lines, text documents, click
files).  Outputs are parquet tables.  Checkpoints and intermediate data go
under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.operators import purchases, ranking, running, visits
from clickwave.session import use_utc
from clickwave.sources import behavior
from clickwave.sources.sinks import load_new_clicks
from clickwave.sources.tables import CLICKS_SCHEMA
from clickwave.sources.text import read_numbered_lines, read_text_lines
from clickwave.streaming import jobs as stream_jobs


def hot_items_job(spark: SparkSession, input_dir: str, output: str, quarantine: str | None = None, strict: bool = False, n: int = 5) -> None:
    """Read behaviour CSV files as lines, quarantine lines that no window can count,
    with file and line number, and write the hourly top-``n`` items of every 5 minutes."""
    use_utc(spark)
    lines = read_numbered_lines(spark, input_dir)
    if quarantine and not strict:
        behavior.lines_without_window(lines).write.mode("errorifexists").parquet(quarantine)
    if not strict:  # only the error of strict mode names a line
        lines = read_text_lines(spark, input_dir).withColumn("line_no", F.lit(None).cast("long"))
    ranking.hot_items(lines, n=n, strict=strict).write.mode("errorifexists").parquet(output)


def parse_behavior_job(
    spark: SparkSession, input_dir: str, output: str, quarantine: str | None = None, strict: bool = False
) -> None:
    """Parse behaviour CSV files into typed records.  Malformed lines go to the
    quarantine with file name and line number; in strict mode the first one
    fails the job instead."""
    use_utc(spark)
    lines = read_numbered_lines(spark, input_dir)
    if quarantine and not strict:
        behavior.malformed_lines(lines).write.mode("errorifexists").parquet(quarantine)
    behavior.valid_records(behavior.parse_behavior_lines(lines, strict)).write.mode("errorifexists").parquet(output)


def word_count_job(spark: SparkSession, input_dir: str, output: str) -> None:
    """Read text files as numbered lines and write the running count of every token."""
    use_utc(spark)
    running.running_word_count(read_numbered_lines(spark, input_dir)).write.mode("errorifexists").parquet(output)


def ingest_clicks_job(
    spark: SparkSession, input_dir: str, output: str, rejects: str, checkpoint: str, fmt: str = "parquet"
) -> None:
    """Ingest the click files present now; rerun with the same checkpoint to pick up new files."""
    use_utc(spark)
    stream_jobs.run_until_done(stream_jobs.start_click_ingest(spark, input_dir, output, rejects, checkpoint, fmt=fmt))


def behavior_report_job(
    spark: SparkSession, report: Callable[[DataFrame], DataFrame], input_dir: str, output: str, quarantine: str | None = None
) -> None:
    """Write a report over behaviour CSV files; malformed lines go to the quarantine with file and line number."""
    use_utc(spark)
    if quarantine:
        malformed = behavior.malformed_lines(read_numbered_lines(spark, input_dir))
        malformed.write.mode("errorifexists").parquet(quarantine)
    lines = read_text_lines(spark, input_dir).withColumn("line_no", F.lit(None).cast("long"))
    report(lines).write.mode("errorifexists").parquet(output)


def clean_clicks_job(spark: SparkSession, web: str, app: str, output: str) -> None:
    """Load both channels' click files into the clean click table, which is divided by day."""
    use_utc(spark)
    read = lambda folder: spark.read.schema(CLICKS_SCHEMA).parquet(folder)
    load_new_clicks(visits.deduplicated_clicks(read(web), read(app)), output)


def visits_report_job(
    spark: SparkSession, report: Callable[[DataFrame], DataFrame], web: str, app: str, output: str
) -> None:
    """Write a report over the visits of both channels' click files."""
    use_utc(spark)
    read = lambda folder: spark.read.schema(CLICKS_SCHEMA).parquet(folder)
    report(visits.deduplicated_clicks(read(web), read(app))).write.mode("errorifexists").parquet(output)


def click_journal_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str) -> None:
    """Add the clicks of the files present now to the journal; rerun with the same checkpoint for new files."""
    use_utc(spark)
    stream_jobs.run_until_done(stream_jobs.start_click_journal(spark, input_dir, output, checkpoint))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickwave.jobs")
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name: str, run: Callable, required: str, optional: str = "") -> argparse.ArgumentParser:
        one = sub.add_parser(name)
        for option in required.split():
            one.add_argument(f"--{option}", required=True)
        for option in optional.split():
            one.add_argument(f"--{option}")
        one.set_defaults(run=run)
        return one

    hot = job("hot-items", lambda s, a: hot_items_job(s, a.input, a.output, a.quarantine, a.strict, a.top), "input output", "quarantine")
    hot.add_argument("--strict", action="store_true")
    hot.add_argument("--top", type=int, default=5)
    parse = job("parse-behavior", lambda s, a: parse_behavior_job(s, a.input, a.output, a.quarantine, a.strict), "input output", "quarantine")
    parse.add_argument("--strict", action="store_true")
    job("word-count", lambda s, a: word_count_job(s, a.input, a.output), "input output")
    ingest = lambda s, a: ingest_clicks_job(s, a.input, a.output, a.rejects, a.checkpoint, a.format)
    job("ingest-clicks", ingest, "input output rejects checkpoint").add_argument("--format", default="parquet")
    job("click-journal", lambda s, a: click_journal_job(s, a.input, a.output, a.checkpoint), "input output checkpoint")
    job("clean-clicks", lambda s, a: clean_clicks_job(s, a.web, a.app, a.output), "web app output")
    for name, report in (("sessions", visits.user_sessions), ("next-pages", visits.next_pages)):
        job(name, lambda s, a, report=report: visits_report_job(s, report, a.web, a.app, a.output), "web app output")
    for name, report in (("item-funnel", purchases.item_funnel), ("bought-together", purchases.bought_together)):
        run = lambda s, a, report=report: behavior_report_job(s, report, a.input, a.output, a.quarantine)
        job(name, run, "input output", "quarantine")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"clickwave-{args.job}").getOrCreate()
    try:
        args.run(spark, args)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
