"""Command-line interface. Run with ``python -m kilowatch <job> ...`` or through ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from kilowatch.functions.dates import resolve_as_of
from kilowatch.jobs.backfill import backfill_history
from kilowatch.jobs.bulk import load_bulk
from kilowatch.jobs.check import check_days, check_table
from kilowatch.jobs.compact import LINES_PER_FILE, ClusteredHistory
from kilowatch.jobs.convert import convert_workbooks
from kilowatch.jobs.daily import DailyRun
from kilowatch.jobs.publish import publish_validated_snapshot
from kilowatch.jobs.restate import CodedHistory
from kilowatch.jobs.settings import DEFAULT_TABLE, Settings
from kilowatch.operators.vetting import get_feed_statuses
from kilowatch.plans.registry import all_plans
from kilowatch.profile import DEFAULT_NAMING, NamingConvention
from kilowatch.session import session_builder
from kilowatch.sources.csv_files import MAX_RECORD_BYTES
from kilowatch.sources.landing import COMPRESSIONS, DEFAULT_COMPRESSIONS
from kilowatch.sources.tables import load_aliases, load_feeds
from kilowatch.streaming.mirror import STEP_BYTES, LandingMirror
from kilowatch.streaming.refresh import RefreshStream, refresh_incrementally

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its report. A failed job raises, so the process exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    report = args.job(session_builder().getOrCreate(), args)
    report.drop("payload").show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    def create_run(run_id: str | None) -> DailyRun:
        return DailyRun(
            spark,
            args.landing,
            args.output,
            args.as_of,
            run_id,
            _load_settings(spark, args),
        )

    if args.follow:
        stream = RefreshStream(
            lambda batch_id: create_run(f"{args.run_id or 'batch'}-{batch_id}")
        )
        stream.start(args.follow).awaitTermination()
        return stream.verdict()
    return (
        refresh_incrementally(create_run(args.run_id))
        if args.incremental
        else create_run(args.run_id).execute(args.resume)
    )


def _run_mirror(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    mirror = LandingMirror(
        spark,
        args.landing,
        args.output,
        _load_settings(spark, args),
        step_bytes=args.step_bytes,
        journal=args.journal,
    )
    if args.follow:
        mirror.start(args.follow).awaitTermination()
    else:
        mirror.catch_up()
    return mirror.files().groupBy("outcome", "reason").count()


def _run_bulk(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        load_bulk(spark, args.landing, args.output, record_bytes=args.record_bytes)
        .groupBy("path")
        .count()
    )


def _run_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    history = ClusteredHistory(spark, args.history)
    if args.load:
        history.load(spark.read.parquet(args.load), load_aliases(spark, args.aliases))
    if args.compact:
        history.compact(args.lines_per_file)
    elif args.compact_loads:
        history.compact_loads(args.lines_per_file)
    return (
        history.check(args.check, args.as_of)
        if args.check
        else history.files().orderBy("file_no")
    )


def _run_convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return convert_workbooks(
        spark,
        args.landing,
        args.output,
        args.run_id,
        _load_settings(spark, args),
        args.every_drop,
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return backfill_history(
        spark,
        args.landing,
        args.output,
        args.since,
        args.until,
        _load_settings(spark, args),
        args.history_table,
    )


def _run_check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.since is None:
        return check_table(spark, args.table, args.output, args.as_of, args.run_id)
    days = [
        args.since + timedelta(days=offset)
        for offset in range((resolve_as_of(args.as_of) - args.since).days + 1)
    ]
    return check_days(spark, args.table, args.output, days, args.run_id)


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report = publish_validated_snapshot(
        spark.read.parquet(args.lines),
        load_aliases(spark, args.aliases),
        args.output,
        args.as_of,
    )
    return get_feed_statuses(report)


def _run_restate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    aliases = load_aliases(spark, args.aliases)
    if args.create_from:
        CodedHistory.create(spark.read.parquet(args.create_from), aliases, args.history)
    history = CodedHistory(spark, args.history)
    if args.load:
        history.load(spark.read.parquet(args.load), aliases)
    else:
        history.restate(aliases)
    return (
        history.log()
        .groupBy("version", "old_code", "new_code")
        .count()
        .orderBy("version", "count", ascending=False)
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = all_plans()[args.name](spark, args.archive)
    if args.save is None:
        return result
    result.write.parquet(args.save)
    return spark.read.parquet(args.save)


def _load_settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    date_formats = {}
    for feed, pattern in args.date_format:
        date_formats.setdefault(feed, []).append(pattern)
    return Settings(
        feeds=load_feeds(spark, args.feeds),
        aliases=load_aliases(spark, args.aliases),
        table=args.table,
        naming=NamingConvention(args.folder_prefix, args.file_prefix),
        day_first_feeds=tuple(args.day_first),
        strict=args.strict,
        date_formats=date_formats,
        compressed=tuple(args.compressed),
        quiet_seconds=getattr(args, "quiet_seconds", 0),
    )


def _build_parser() -> argparse.ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    run_options = argparse.ArgumentParser(add_help=False)
    run_options.add_argument(
        "--output", required=True, help="the folder under which all outputs are kept"
    )
    run_options.add_argument(
        "--run-id",
        help="names this run's reports, export and alert; by default a new one",
    )
    run_options.add_argument(
        "--table",
        default=DEFAULT_TABLE,
        help="the published table (default: %(default)s)",
    )

    as_of_options = argparse.ArgumentParser(add_help=False)
    as_of_options.add_argument(
        "--as-of",
        **date_kwargs,
        help="the day to check expiry for; by default today in UTC",
    )

    alias_options = argparse.ArgumentParser(add_help=False)
    alias_options.add_argument(
        "--aliases",
        help="a Parquet table of full_name and short_name, instead of the built-in one",
    )

    ingest_options = argparse.ArgumentParser(
        add_help=False, parents=[run_options, alias_options]
    )
    ingest_options.add_argument(
        "--landing", required=True, help="the folder into which senders upload"
    )
    ingest_options.add_argument(
        "--feeds",
        help="a Parquet table of feed, workbook and optional date_formats, instead of the built-in feeds",
    )
    ingest_options.add_argument(
        "--folder-prefix",
        default=DEFAULT_NAMING.folder_prefix,
        help="default: %(default)s",
    )
    ingest_options.add_argument(
        "--file-prefix", default=DEFAULT_NAMING.file_prefix, help="default: %(default)s"
    )
    ingest_options.add_argument(
        "--day-first",
        nargs="+",
        default=[],
        metavar="FEED",
        help="feeds with day-first workbooks",
    )
    date_format_kwargs = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("FEED", "PATTERN"),
    }
    ingest_options.add_argument(
        "--date-format",
        **date_format_kwargs,
        help="a date spelling to try first in a feed's workbooks, such as yyyy/MM/dd",
    )
    compression_kwargs = {
        "nargs": "*",
        "choices": COMPRESSIONS,
        "default": DEFAULT_COMPRESSIONS,
    }
    ingest_options.add_argument(
        "--compressed",
        **compression_kwargs,
        help="the endings of the files to decompress (default: .gz)",
    )
    ingest_options.add_argument(
        "--strict",
        action="store_true",
        help="abort if a feed fails, instead of reporting it",
    )

    streaming_options = argparse.ArgumentParser(add_help=False)
    streaming_options.add_argument(
        "--quiet-seconds",
        type=float,
        default=0,
        help="streams wait until a file has not changed for this long",
    )

    parser = argparse.ArgumentParser(
        prog="kilowatch", description="Consolidate tariff lists and watch for expiry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    daily = subparsers.add_parser(
        "daily",
        parents=[ingest_options, as_of_options, streaming_options],
        help="refresh the snapshots and check them",
    )
    mode_group = daily.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--resume",
        action="store_true",
        help="keep the snapshots that this run id has written",
    )
    mode_group.add_argument(
        "--incremental",
        action="store_true",
        help="refresh only if files or settings have changed",
    )
    follow_kwargs = {
        "metavar": "INTERVAL",
        "help": "keep running, and look for changes this often, such as '5 minutes'",
    }
    mode_group.add_argument("--follow", **follow_kwargs)
    daily.set_defaults(job=_run_daily)

    mirror = subparsers.add_parser(
        "mirror",
        parents=[ingest_options, streaming_options],
        help="keep a table of lines equal to what the landing folder holds",
    )
    mirror.add_argument("--follow", **follow_kwargs)
    mirror.add_argument(
        "--step-bytes",
        type=int,
        default=STEP_BYTES,
        help="store a backlog in steps of this size (default: %(default)s)",
    )
    mirror.add_argument(
        "--journal",
        action="store_true",
        help="from now on, keep a record of overwritten, renamed and withdrawn files and lines",
    )
    mirror.set_defaults(job=_run_mirror)

    bulk = subparsers.add_parser(
        "bulk",
        help="load an archive that comes as very large CSV files, plain or compressed",
    )
    bulk.add_argument(
        "--landing",
        required=True,
        help="the folder with the archive's files and no others",
    )
    bulk.add_argument(
        "--output", required=True, help="the folder under which all outputs are kept"
    )
    bulk.add_argument(
        "--record-bytes",
        type=int,
        default=MAX_RECORD_BYTES,
        help="refuse a file with a longer record (default: %(default)s)",
    )
    bulk.set_defaults(job=_run_bulk)

    history = subparsers.add_parser(
        "history",
        parents=[alias_options, as_of_options],
        help="load, compact and check a history kept in order of end date",
    )
    history.add_argument("--history", required=True, help="the folder of the history")
    history.add_argument(
        "--load",
        metavar="LINES",
        help="first add the new drops in this Parquet table of lines",
    )
    compaction_group = history.add_mutually_exclusive_group()
    compaction_group.add_argument(
        "--compact", action="store_true", help="then rewrite it into even files"
    )
    compaction_group.add_argument(
        "--compact-loads",
        action="store_true",
        help="then rewrite only the loads that were never compacted",
    )
    history.add_argument(
        "--lines-per-file",
        type=int,
        default=LINES_PER_FILE,
        help="default: %(default)s",
    )
    history.add_argument(
        "--check",
        metavar="OUTPUT",
        help="then check it, and put the export and alert under this folder",
    )
    history.set_defaults(job=_run_history)

    convert = subparsers.add_parser(
        "convert",
        parents=[ingest_options],
        help="write CSV copies of the newest workbooks",
    )
    convert.add_argument(
        "--every-drop",
        action="store_true",
        help="convert all workbooks, not only the newest",
    )
    convert.set_defaults(job=_run_convert)

    backfill = subparsers.add_parser(
        "backfill",
        parents=[ingest_options],
        help="load all drops into the history table",
    )
    backfill.add_argument(
        "--since", **date_kwargs, default=date.min, help="the first drop date to load"
    )
    backfill.add_argument(
        "--until", **date_kwargs, default=date.max, help="the last drop date to load"
    )
    backfill.add_argument(
        "--history-table",
        metavar="DATABASE.TABLE",
        help="publish the history under this name",
    )
    backfill.set_defaults(job=_run_backfill)

    check = subparsers.add_parser(
        "check",
        parents=[run_options, as_of_options],
        help="check the published table for expired tariffs",
    )
    check.add_argument(
        "--since",
        **date_kwargs,
        help="check every day from this one on, all in one scan",
    )
    check.set_defaults(job=_run_check)

    publish = subparsers.add_parser(
        "publish",
        parents=[alias_options, as_of_options],
        help="publish each feed's last sound drop and hold the others",
    )
    publish.add_argument(
        "--lines", required=True, help="the Parquet table of all loaded lines"
    )
    publish.add_argument(
        "--output", required=True, help="the folder under which all outputs are kept"
    )
    publish.set_defaults(job=_run_publish)

    restate = subparsers.add_parser(
        "restate", help="carry a changed supplier dictionary into a stored history"
    )
    restate.add_argument(
        "--history", required=True, help="the folder of the history and its log"
    )
    restate.add_argument(
        "--aliases",
        required=True,
        help="the whole dictionary, a Parquet table of full_name and short_name",
    )
    restate.add_argument(
        "--create-from",
        metavar="LINES",
        help="first make the history from this Parquet table of lines",
    )
    restate.add_argument(
        "--load",
        metavar="LINES",
        help="then add or replace the drops in this Parquet table of lines",
    )
    restate.set_defaults(job=_run_restate)

    query = subparsers.add_parser(
        "query", help="run a ready-made query over an archive"
    )
    query.add_argument(
        "name", choices=sorted(all_plans()), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--archive", required=True, help="the folder with the archive's Parquet tables"
    )
    query.add_argument("--save", help="a new folder for the whole result, as Parquet")
    query.set_defaults(job=_run_query)
    return parser
