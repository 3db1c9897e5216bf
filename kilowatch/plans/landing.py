"""Queries that run the file-based jobs on a landing folder restored from the archived ``drop_files``."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.paths import is_csv, is_workbook
from kilowatch.jobs import convert
from kilowatch.jobs.backfill import (
    backfill_history,
    describe_history,
    find_first_day_with_data,
)
from kilowatch.jobs.daily import DailyRun
from kilowatch.jobs.settings import Outputs, Settings
from kilowatch.operators import file_checks
from kilowatch.operators.conform import (
    MissingColumnsError,
    require_columns,
    select_standard_columns,
    union_by_name,
)
from kilowatch.operators.drops import find_drops, build_folder_inventory
from kilowatch.operators.history import arrived_before
from kilowatch.operators.joins import lookup
from kilowatch.profile import TARIFF_COLUMNS
from kilowatch.sources import csv_files, sheets, sinks, stores
from kilowatch.sources.catalog import scan_table
from kilowatch.sources.landing import LandingFolder
from kilowatch.sources.shared_strings import decode_workbooks_adaptive
from kilowatch.sources.tables import Archive
from kilowatch.streaming.refresh import refresh_incrementally
from kilowatch.workspace import materialize, make_scratch_path, stage

log = logging.getLogger(__name__)

LANDING_END = date(2024, 6, 30)
LAST_MONTH = datetime(2024, 6, 1)


@contextmanager
def temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop its catalog entry on exit. The data files are not deleted."""
    name = f"kilowatch_scratch.rates_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        if spark.catalog.tableExists(name):
            spark.sql(f"DROP TABLE {name}")


class Replay:
    """A scratch landing folder and output root, configured with the archive's feeds and supplier dictionary."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        strict: bool = False,
        table: str = "unpublished",
        compressed: tuple[str, ...] = (),
    ):
        self.spark = spark
        archive = Archive(spark, data_dir)
        scratch_dir = make_scratch_path(spark, "replay")
        self.files = archive.spread("drop_files")
        self.landing = f"{scratch_dir}/landing"
        self.outputs = Outputs(f"{scratch_dir}/outputs")
        self.settings = Settings(
            archive.read("feeds"),
            archive.read("supplier_aliases"),
            table,
            strict=strict,
            compressed=compressed,
        )

    def land(self, files: DataFrame | None = None) -> "Replay":
        """Write ``files`` to the landing folder, defaulting to all archived files."""
        stores.write_files(self.files if files is None else files, self.landing)
        return self

    def run(self, run_id: str | None = None, as_of: date = LANDING_END) -> DailyRun:
        return DailyRun(
            self.spark, self.landing, self.outputs.root, as_of, run_id, self.settings
        )


def convert_workbooks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Convert each workbook feed's latest workbook to CSV and return the lines read back from the CSV files."""
    replay = Replay(spark, data_dir, strict).land()
    report = convert.convert_workbooks(
        spark, replay.landing, replay.outputs.root, settings=replay.settings
    )
    return convert.read_converted_lines(report, replay.outputs.root).select(
        "feed", "csv_path", *TARIFF_COLUMNS
    )


def build_raw_snapshot(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Union every feed's latest file by column name and return the stored lines, with extra columns as a list."""
    run = Replay(spark, data_dir, strict).land().run()
    return sheets.to_named_layout(run.write_raw(run.read_newest())).select(
        *TARIFF_COLUMNS, sheets.get_extra_cells()
    )


def _standardize(run: DailyRun) -> DataFrame:
    latest_drops = run.read_newest()
    require_columns(latest_drops.sheets.columns)
    run.write_raw(latest_drops)
    return run.write_standardized()


def build_std_snapshot(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Write the raw and standardised snapshots and return the standard columns of the latter."""
    return select_standard_columns(
        _standardize(Replay(spark, data_dir, strict).land().run())
    )


def register_rates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standardised snapshot to the catalog and return its column names, data types and row count."""
    with temporary_table(spark) as table_name:
        run = Replay(spark, data_dir, table=table_name).land().run()
        _standardize(run)
        run.publish()
        table = scan_table(spark, table_name)
        columns = [
            F.struct(
                F.lower(F.lit(name)).alias("column_name"),
                F.lit(dtype).alias("data_type"),
            )
            for name, dtype in table.dtypes
        ]
        return materialize(
            table.agg(F.count("*").alias("table_rows")).select(
                F.inline(F.array(*columns)), "table_rows"
            )
        )


def refresh_and_check(
    spark: SparkSession, data_dir: str, as_of: date = LANDING_END
) -> DataFrame:
    """Run the daily job end to end and return each feed's outcome and expired line count."""
    with temporary_table(spark) as table:
        report = Replay(spark, data_dir, table=table).land().run(as_of=as_of).execute()
    selected_path = F.when(F.col("outcome") != "undated_drop", F.col("path")).alias(
        "path"
    )
    return report.select(
        "feed",
        "outcome",
        selected_path,
        "line_count",
        "expired_count",
        "undated_count",
        "status_code",
    )


def incremental_refresh(
    spark: SparkSession, data_dir: str, restart_at: datetime = LAST_MONTH
) -> DataFrame:
    """Refresh as files arrive, with one restart at ``restart_at``, and return the final standardised snapshot."""
    before_restart = arrived_before(restart_at, "modified_at")
    with temporary_table(spark) as table:
        replay = Replay(spark, data_dir, table=table)
        for batch_filter in (before_restart, ~before_restart):
            try:
                refresh_incrementally(
                    replay.land(replay.files.filter(batch_filter)).run()
                )
            except MissingColumnsError as error:
                log.warning("The snapshot is current but cannot be checked: %s", error)
    return select_standard_columns(
        sinks.read_snapshot(spark, replay.outputs.standardized)
    )


def resume_refresh(
    spark: SparkSession, data_dir: str, first_run_at: datetime = LAST_MONTH
) -> DataFrame:
    """Simulate recovery from an interrupted run and return the final row count of each output.

    After one complete run, a second run stops once its raw snapshot is written. It is then resumed,
    and finally rerun from the start with the same run id.
    """
    in_first_run = arrived_before(first_run_at, "modified_at")
    with temporary_table(spark) as table:
        replay = Replay(spark, data_dir, table=table)
        replay.land(replay.files.filter(in_first_run)).run("first").execute()
        interrupted_run = replay.land(replay.files.filter(~in_first_run)).run("second")
        interrupted_run.write_raw(interrupted_run.read_newest())
        replay.run("second").execute(resume=True)
        replay.run("second").execute()

    outputs = replay.outputs
    standardized = sinks.read_snapshot(spark, outputs.standardized)
    output_dfs = {
        "raw": sinks.read_snapshot(spark, outputs.raw),
        "standardised": standardized,
        "export": sinks.read_csv(
            spark, sinks.get_run_folder(outputs.exports, "second"), standardized.schema
        ),
        "outbox": sinks.read_outbox(spark, outputs.outbox).filter(
            F.col("run_id") == "second"
        ),
    }
    return union_by_name(
        df.agg(F.lit(name).alias("output"), F.count("*").alias("row_count"))
        for name, df in output_dfs.items()
    )


def backfill_drop_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all drops into the history table and return the outcome for each file."""
    replay = Replay(spark, data_dir).land()
    return backfill_history(
        spark, replay.landing, replay.outputs.root, settings=replay.settings
    )


def evolve_history_table(
    spark: SparkSession, data_dir: str, last_load_from: date = LAST_MONTH.date()
) -> DataFrame:
    """Build the catalog history table in three incremental loads and return column completeness per day.

    The first load covers the first day with data, and the last covers ``last_load_from`` onwards.
    """
    replay = Replay(spark, data_dir).land()
    one_day = timedelta(days=1)
    first_day = min(
        find_first_day_with_data(spark, replay.landing, replay.settings) or date.min,
        date.max - one_day,
    )
    load_ranges = [
        (date.min, first_day),
        (first_day + one_day, last_load_from - one_day),
        (max(first_day + one_day, last_load_from), date.max),
    ]
    with temporary_table(spark) as table:
        for since, until in load_ranges:
            backfill_history(
                spark,
                replay.landing,
                replay.outputs.root,
                since,
                until,
                replay.settings,
                table,
            )
        return materialize(describe_history(spark, table))


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing folder breadth-first and return recursive file and drop counts for each folder."""
    replay = Replay(spark, data_dir).land()
    return build_folder_inventory(
        LandingFolder(spark, replay.landing).manifest(), replay.settings.feeds
    )


def read_workbook_lines(
    spark: SparkSession, data_dir: str, string_bytes: int = 0
) -> DataFrame:
    """Return the numbered lines of all readable workbooks, limiting shared strings to ``string_bytes`` per task."""
    replay = Replay(spark, data_dir)
    landing = LandingFolder(
        spark,
        replay.land(replay.files.filter(is_workbook("path"))).landing,
        string_bytes=string_bytes,
    )
    return (
        sheets.Sheets.staged(landing.read(landing.paths()))
        .numbered_lines()
        .select("path", "line_no", *TARIFF_COLUMNS, sheets.get_extra_cells())
    )


def read_workbook_cells(
    spark: SparkSession, data_dir: str, error_report: str | None = None
) -> DataFrame:
    """Return every non-null workbook cell with its position. Unreadable workbooks are reported in the ``error_report`` folder."""
    error_report = error_report or make_scratch_path(spark, "workbook-errors")
    log.info("Broken workbooks are listed in %s", error_report)
    chunks = stage(
        decode_workbooks_adaptive(
            Archive(spark, data_dir).spread("drop_files").filter(is_workbook("path"))
        )
    )
    errors = sinks.write_snapshot(
        chunks.select("path", "problem").dropna(), error_report
    )
    rows = lookup(chunks, errors.select("path"), "path", "anti").select(
        "path", "header", F.inline("rows")
    )
    cells = rows.select(
        "path", "row_no", "header", F.posexplode("cells").alias("position", "value")
    ).dropna(subset="value")
    return cells.select(
        "path",
        "row_no",
        (F.col("position") + 1).alias("col_no"),
        F.get("header", "position").alias("column_name"),
        "value",
    )


def union_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of all CSV files by the column names in each file's header."""
    files = Archive(spark, data_dir).spread("drop_files").filter(is_csv("path"))
    lines = sheets.parse_csv_rows(csv_files.parse_archived_files(files)).filter(
        F.col("row_no") > 0
    )
    return lines.select(
        "path",
        F.col("row_no").alias("line_no"),
        *TARIFF_COLUMNS,
        sheets.get_extra_cells(),
    )


def get_dated_drops(archive: Archive) -> DataFrame:
    """Return the archived drop files that have a drop date, including their content."""
    return find_drops(archive.spread("drop_files"), archive.read("feeds")).dropna(
        subset="drop_date"
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the added, removed, reordered and missing columns of each file."""
    drops = get_dated_drops(Archive(spark, data_dir))
    return file_checks.detect_header_drift(
        drops,
        sheets.Sheets.staged(
            sheets.filter_metadata_rows(sheets.parse_file_rows(drops)), layout=()
        ),
    )


def reconcile_workbook_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each workbook and its sibling CSV file contain the same tariff lines."""
    archive = Archive(spark, data_dir)
    paired_paths = file_checks.find_workbook_csv_pairs(
        archive.read("drop_files")
    ).select("path")
    files = lookup(archive.spread("drop_files"), paired_paths, "path", "semi")
    return file_checks.compare_workbook_csv_pairs(
        sheets.Sheets.staged(sheets.parse_file_rows(files), TARIFF_COLUMNS)
    )
