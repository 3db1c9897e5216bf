"""The daily pipeline: ingest landed files, write raw and standardised snapshots, register the table and alert on expiry."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.dates import parse_us_date, resolve_as_of
from kilowatch.jobs.check import check_table
from kilowatch.jobs.intake import Intake, report_failures
from kilowatch.jobs.settings import Outputs, Settings, new_run_id
from kilowatch.operators.conform import require_columns, standardize
from kilowatch.operators.drops import find_drops, select_latest_drops
from kilowatch.operators.freshness import expiry_counts
from kilowatch.profile import STANDARD_END
from kilowatch.sources import filesystem, sinks
from kilowatch.sources.catalog import register_table
from kilowatch.sources.landing import LandingFolder


class DailyRun:
    """A single pipeline run. Each stage reads the persisted output of the previous stage.

    A failing stage raises, so downstream stages do not run on stale input. Every output is either fully
    overwritten or scoped to this run ID, so a run can be retried without sending a duplicate alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        output_root: str,
        as_of: date | None = None,
        run_id: str | None = None,
        settings: Settings | None = None,
    ):
        self.spark = spark
        self.landing = landing
        self.outputs = Outputs.apart_from(spark, landing, output_root)
        self.as_of = resolve_as_of(as_of)
        self.run_id = run_id or new_run_id()
        self.settings = settings or Settings.default(spark)
        self._report_folder = sinks.get_run_folder(
            self.outputs.feed_reports, self.run_id
        )

    def execute(self, resume: bool = False) -> DataFrame:
        """Run all stages, and return the feed report with the run's ``status_code``.

        With ``resume``, this run's raw snapshot is reused unless another run has overwritten it.
        The standardised snapshot is also reused if it was built from that same raw snapshot.
        """
        if not (resume and self._marks(self.outputs.raw)):
            intake = self.read_newest()
            require_columns(intake.sheets.columns)
            self.write_raw(intake)
        if self._marks(self.outputs.standardized) != self._marks(self.outputs.raw):
            self.write_standardized()
        self.publish()
        return self.report().withColumn(
            "status_code", F.lit(self.check().select("status_code").first()[0])
        )

    def choose(self, landing: LandingFolder) -> DataFrame:
        feeds = self.settings.feeds
        return select_latest_drops(
            find_drops(landing.paths(), feeds, self.settings.naming), feeds
        )

    def read_newest(self) -> Intake:
        """Parse each feed's latest drop without writing any output."""
        landing = self.settings.landing_folder(self.spark, self.landing)
        intake = Intake.read(landing, self.choose(landing), self.settings)
        return Intake(intake.newest, intake.sheets.within_column_limit())

    def write_raw(self, intake: Intake, ensure: tuple[str, ...] = ()) -> DataFrame:
        """Write the feed report and overwrite the raw snapshot, including at least the columns in ``ensure``."""
        end_dates = intake.sheets.lines.select(
            "path", parse_us_date("fin_tarifa").alias("end_date")
        )
        counts = end_dates.groupBy("path").agg(*expiry_counts("end_date", self.as_of))
        outcomes = intake.outcomes()
        report = (
            outcomes.join(counts, "path", "left")
            .select(*outcomes.columns, *counts.columns[1:])
            .fillna(0)
        )
        report_failures(
            sinks.write_snapshot(report, self._report_folder),
            self._report_folder,
            self.settings.strict,
        )
        raw_df = sinks.write_snapshot(intake.sheets.table(ensure), self.outputs.raw)
        return self._marked(
            raw_df, self.outputs.raw, [f"_run_{self.run_id}@{uuid.uuid4().hex}"]
        )

    def write_standardized(self) -> DataFrame:
        """Overwrite the standardised snapshot, sorting each file by end date.

        If the raw snapshot has no end date column, the output omits it too and the expiry check fails.
        """
        raw_df = sinks.read_snapshot(self.spark, self.outputs.raw)
        folder = self.outputs.standardized
        aliases = self.settings.aliases
        if "fin_tarifa" in map(str.lower, raw_df.columns):
            standardized_df = sinks.write_ordered(
                standardize(raw_df, aliases), folder, STANDARD_END
            )
        else:
            standardized_df = sinks.write_snapshot(
                standardize(raw_df.withColumn("fin_tarifa", F.lit("")), aliases).drop(
                    STANDARD_END
                ),
                folder,
            )
        return self._marked(standardized_df, folder, self._marks(self.outputs.raw))

    def publish(self) -> DataFrame:
        return register_table(
            self.spark, self.settings.table, self.outputs.standardized
        )

    def check(self) -> DataFrame:
        return check_table(
            self.spark, self.settings.table, self.outputs.root, self.as_of, self.run_id
        )

    def report(self) -> DataFrame:
        """Return one row per configured feed with its outcome, file, failure reason and line counts."""
        return sinks.read_snapshot(self.spark, self._report_folder)

    def _marked(
        self, snapshot: DataFrame, folder: str, markers: list[str]
    ) -> DataFrame:
        # A marker identifies one write of the raw snapshot. It is stored in the snapshot folder, so any overwrite removes it.
        for marker in markers:
            filesystem.touch(self.spark, f"{folder}/{marker}")
        return snapshot

    def _marks(self, folder: str) -> list[str]:
        return filesystem.glob_child_names(self.spark, folder, f"_run_{self.run_id}@*")
