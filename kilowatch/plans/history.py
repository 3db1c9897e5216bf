"""Queries for tariff history and validity periods."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.dates import month_starts
from kilowatch.jobs.compact import ClusteredHistory
from kilowatch.jobs.publish import publish_validated_snapshot
from kilowatch.jobs.upkeep import upsert_master
from kilowatch.operators import history, validity
from kilowatch.operators.conform import (
    select_standard_columns,
    standardize,
    union_by_name,
)
from kilowatch.plans import ARCHIVE_END, ARCHIVE_START
from kilowatch.profile import PRICE_COLUMNS
from kilowatch.sources.sinks import write_snapshot
from kilowatch.sources.tables import Archive
from kilowatch.workspace import make_scratch_path


def diff_latest_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each feed's latest drop against its previous drop."""
    return history.diff_latest_drops(Archive(spark, data_dir).read("rate_lines"))


def publish_vetted_drops(
    spark: SparkSession, data_dir: str, as_of: date = ARCHIVE_END
) -> DataFrame:
    """Publish only each feed's latest valid drop, and report the validation result and published lines per drop."""
    archive = Archive(spark, data_dir)
    return publish_validated_snapshot(
        archive.read("rate_lines"),
        archive.read("supplier_aliases"),
        make_scratch_path(spark, "vetted"),
        as_of,
    )


def upsert_rate_master(
    spark: SparkSession,
    data_dir: str,
    first_load_until: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Run an initial load of the tariff master table, upsert the later lines and return the stored table."""
    lines = Archive(spark, data_dir).spread("rate_lines")
    root = make_scratch_path(spark, "master")
    in_initial_load = history.arrived_before(first_load_until)
    upsert_master(lines.filter(in_initial_load), root)
    return upsert_master(lines.filter(~in_initial_load), root)


def rate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every tariff version with its dates and prices, and return the range of drops each version spans."""
    versions = write_snapshot(
        history.versions(Archive(spark, data_dir).spread("rate_lines")),
        make_scratch_path(spark, "versions"),
    )
    return versions.drop("start_date", "end_date", *PRICE_COLUMNS)


def _build_compacted_history(spark: SparkSession, data_dir: str) -> ClusteredHistory:
    archive = Archive(spark, data_dir)
    history_table = ClusteredHistory(
        spark, make_scratch_path(spark, "clustered-history")
    )
    history_table.load(archive.spread("rate_lines"), archive.read("supplier_aliases"))
    history_table.compact()
    return history_table


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history by day, compact it by end date and return each line with its file number."""
    lines = select_standard_columns(
        _build_compacted_history(spark, data_dir).lines_with_files(),
        "file_no",
        "line_id",
        "feed",
        "drop_date",
    )
    return lines.select(*lines.columns[1:], "file_no")


def check_compacted_history(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (date(2019, 12, 31), date(2022, 6, 30)),
) -> DataFrame:
    """Return the compacted history's check result for each of ``days``, skipping files with no expired lines."""
    history_table = _build_compacted_history(spark, data_dir)
    output_root = make_scratch_path(spark, "check")
    return union_by_name([history_table.check(output_root, day) for day in days]).drop(
        "payload", "lines_read"
    )


def compact_recent_loads(
    spark: SparkSession,
    data_dir: str,
    starts: Sequence[date] = (date(2023, 10, 1), date(2024, 1, 1)),
) -> DataFrame:
    """Compact the history incrementally, beginning a new tier at each of ``starts``, and return per-tier file index statistics."""
    archive = Archive(spark, data_dir)
    history_table = ClusteredHistory(spark, make_scratch_path(spark, "tiered-history"))
    period = sum(
        ((F.col("drop_date") >= start).cast("int") for start in starts), F.lit(0)
    )
    for index, compact in enumerate(
        [history_table.compact, *[history_table.compact_loads] * len(starts)]
    ):
        history_table.load(
            archive.spread("rate_lines").filter(period == index),
            archive.read("supplier_aliases"),
        )
        compact()
    return (
        history_table.files()
        .groupBy("tier")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("undated_count").alias("undated_count"),
            F.min("first_end").alias("first_end"),
            F.max("last_end").alias("last_end"),
        )
    )


def snapshot_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2023, 10, 1)
) -> DataFrame:
    """Return the standardised point-in-time snapshot from just before ``moment`` (UTC)."""
    archive = Archive(spark, data_dir)
    lines = standardize(
        history.snapshot_at(archive.read("rate_lines"), moment),
        archive.read("supplier_aliases"),
    )
    return select_standard_columns(lines, "line_id", "feed", "drop_date")


def rates_in_force(
    spark: SparkSession,
    data_dir: str,
    first: date = ARCHIVE_START,
    last: date = ARCHIVE_END,
) -> DataFrame:
    """Return each tariff's effective prices at every quarter end from ``first`` to ``last``."""
    one_day = timedelta(days=1)
    quarter_ends = [
        start - one_day
        for start in month_starts(first, last + one_day)
        if start.month % 3 == 1 and start > first
    ]
    return validity.get_effective_periods(
        Archive(spark, data_dir).spread("rate_lines"), quarter_ends
    )


def validity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a tariff had no valid price."""
    return validity.find_gaps(Archive(spark, data_dir).spread("rate_lines"))


def validity_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping validity periods for the same tariff."""
    return validity.find_overlaps(Archive(spark, data_dir).spread("rate_lines"))


def renewal_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how early or late each supplier's new validity periods arrive in the archive."""
    return validity.compute_renewal_lag(Archive(spark, data_dir).spread("rate_lines"))
