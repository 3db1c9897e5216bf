"""Convert workbooks to CSV for consumers that cannot read Excel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.paths import csv_path, is_workbook
from kilowatch.jobs.intake import Intake, report_failures
from kilowatch.jobs.settings import Outputs, Settings, new_run_id
from kilowatch.operators.drops import find_drops, select_latest_workbooks
from kilowatch.operators.joins import lookup
from kilowatch.profile import TARIFF_COLUMNS
from kilowatch.sources import sinks, stores
from kilowatch.sources.csv_files import to_record
from kilowatch.sources.landing import LandingFolder


def convert_workbooks(
    spark: SparkSession,
    landing: str,
    output_root: str,
    run_id: str | None = None,
    settings: Settings | None = None,
    every_drop: bool = False,
) -> DataFrame:
    """Convert each workbook feed's latest workbook to a single CSV file with MM/dd/yyyy dates.

    The CSV files keep their workbook's path and columns, under ``converted`` in the output root, and
    overwrite earlier conversions. Returns one row per workbook feed, with its outcome and ``csv_path``.
    With ``every_drop``, all workbooks from every feed are converted and reported, including undated
    ones, and a failure in one does not affect the others.
    """
    settings = settings or Settings.default(spark)
    outputs = Outputs.apart_from(spark, landing, output_root)
    landing_folder = LandingFolder(spark, landing)
    if every_drop:
        drops = find_drops(
            landing_folder.paths().filter(is_workbook("path")),
            settings.feeds,
            settings.naming,
        )
        selected_drops = drops.withColumns(
            {"outcome": F.lit("ok"), "undated_path": F.lit(None).cast("string")}
        )
    else:
        selected_drops = select_latest_workbooks(
            landing_folder.paths(), settings.feeds, settings.naming
        )
    intake = Intake.read(landing_folder, selected_drops, settings, layout=["cells"])

    report_folder = sinks.get_run_folder(
        outputs.conversion_reports, run_id or new_run_id()
    )
    outcomes = intake.outcomes().withColumn(
        "csv_path", F.when(F.col("outcome") == "loaded", csv_path("path"))
    )
    report = sinks.write_snapshot(outcomes, report_folder)
    report_failures(report, report_folder, settings.strict)

    headers = intake.sheets.readable.select(
        "path", F.lit(0).alias("row_no"), F.col("header").alias("cells")
    )
    records = intake.sheets.lines.unionByName(headers).select(
        csv_path("path").alias("path"),
        "row_no",
        to_record("cells").cast("binary").alias("content"),
    )
    # A single task writes each file, whose size is bounded by the worksheet row limit.
    stores.write_files(
        records.repartition("path").sortWithinPartitions("path", "row_no"),
        outputs.converted,
    )
    return report


def read_converted_lines(report: DataFrame, output_root: str) -> DataFrame:
    """Read the tariff columns of the CSV files listed in a report, with their ``feed``, ``path`` and ``csv_path``."""
    converted_files = report.select("feed", "path", "csv_path").dropna()
    folder = LandingFolder(report.sparkSession, Outputs(output_root).converted)
    rows = folder.read(converted_files.select(F.col("csv_path").alias("path"))).filter(
        F.col("row_no") > 0
    )
    return lookup(
        rows.select(F.col("path").alias("csv_path"), *TARIFF_COLUMNS),
        converted_files,
        "csv_path",
    )
