"""Streaming version of the daily run, for a landing folder that changes incrementally."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch.jobs.daily import DailyRun
from kilowatch.jobs.intake import FeedLoadError, Intake
from kilowatch.operators.conform import MissingColumnsError
from kilowatch.operators.joins import lookup
from kilowatch.profile import REQUIRED_COLUMNS
from kilowatch.sources import filesystem
from kilowatch.sources.csv_files import CANNOT_OPEN_MESSAGE
from kilowatch.sources.sheets import Sheets, filter_metadata_rows, select_layout
from kilowatch.sources.versions import VersionedTable
from kilowatch.streaming.folders import FolderWatcher
from kilowatch.workspace import materialize

log = logging.getLogger(__name__)
_FILE_VERSION_KEY = ["path", "size_bytes", "modified_at", "rules"]


class RefreshStream:
    """Keep the snapshots in sync with what a daily run would currently write, and check them.

    ``run_factory`` returns the run for a batch id. Every run must use the same folders, and the same batch
    id should yield the same run id, so that a replayed batch does not raise a duplicate alert.

    The snapshots are refreshed only if a file or a setting has changed, or another job has overwritten
    them. They are checked in every batch, and so at least once a day, because tariffs expire even when
    no data arrives. If no file has an end date column, or a feed fails in strict mode, the batch logs an
    error and produces no verdict. The stream keeps running, since only a later file can fix the problem.
    """

    def __init__(self, run_factory: Callable[[int], DailyRun]):
        first_run = run_factory(0)
        self._run_for = run_factory
        self._outcome = RuntimeError("No batch has been checked yet")
        self._watch = FolderWatcher(
            first_run.spark,
            first_run.landing,
            first_run.outputs.incremental,
            self._step,
            first_run.settings.quiet_seconds,
        )

    def start(self, interval: str) -> StreamingQuery:
        return self._watch.start(interval)

    def catch_up(self) -> DataFrame:
        """Process all changes since the stream last ran, then stop and return the `verdict`."""
        self._watch.catch_up()
        return self.verdict()

    def verdict(self) -> DataFrame:
        """Return the last batch's check result row, or raise its error if it produced no result."""
        if isinstance(self._outcome, Exception):
            raise self._outcome
        return self._outcome

    def _step(self, manifest: DataFrame, batch_id: int) -> None:
        run = self._run_for(batch_id)
        try:
            _refresh_if_changed(run, manifest)
            run.publish()
            self._outcome = run.check()
        except (MissingColumnsError, FeedLoadError) as error:
            log.error("Run %s gives no verdict: %s", run.run_id, error)
            self._outcome = error


def refresh_incrementally(run: DailyRun) -> DataFrame:
    """Run `RefreshStream.catch_up` once with this run's id and date. Intended for scheduled jobs."""
    return RefreshStream(lambda _: run).catch_up()


def _refresh_if_changed(run: DailyRun, manifest: DataFrame) -> None:
    """Refresh the snapshots unless each has a marker file matching the digest of all current inputs.

    Overwriting a snapshot removes its marker. No markers are written while a file cannot be opened,
    since that failure may be transient and clear without any change to the file listing.
    """
    settings = run.settings
    options = F.lit(
        repr(
            (
                settings.naming,
                settings.day_first_feeds,
                settings.strict,
                dict(settings.date_formats),
                settings.compressed,
            )
        )
    )
    hashes = (
        df.select(F.xxhash64(options, "*").alias("hash"))
        for df in (manifest, settings.feeds, settings.aliases)
    )
    [(digest,)] = (
        reduce(DataFrame.union, hashes).agg(F.hex(F.bit_xor("hash"))).collect()
    )
    marker_paths = [
        f"{folder}/_made_from_{digest}"
        for folder in (run.outputs.raw, run.outputs.standardized)
    ]
    if all(filesystem.exists(run.spark, path) for path in marker_paths):
        return
    _refresh(run, manifest)
    if run.report().filter(F.col("reason") == CANNOT_OPEN_MESSAGE).isEmpty():
        for path in marker_paths:
            filesystem.touch(run.spark, path)


def _refresh(run: DailyRun, manifest: DataFrame) -> None:
    """Rebuild the snapshots from the latest drops, reusing previously decoded rows where possible.

    Drops are selected from all files, not just new ones, so a late-arriving old drop never replaces a newer one.
    A selected file's cached rows are reused if the same file version was already read successfully with the
    same settings. Only the remaining files are decoded.
    """
    landing = run.settings.landing_folder(run.spark, run.landing, manifest)
    latest_drops = materialize(run.choose(landing))
    selected_files = run.settings.with_reading_rules(
        manifest.join(latest_drops.select("path", "feed"), "path")
    )

    cache_table = VersionedTable(run.spark, f"{run.outputs.incremental}/rows")
    cached_rows = cache_table.latest()
    if cached_rows is None:
        selected_files = materialize(selected_files.withColumn("known", F.lit(False)))
    else:
        read_status = (
            filter_metadata_rows(cached_rows)
            .groupBy(*_FILE_VERSION_KEY)
            .agg(F.max("problem").isNull().alias("known"))
        )
        selected_files = materialize(
            selected_files.join(read_status, _FILE_VERSION_KEY, "left").fillna(
                {"known": False}
            )
        )
    rows = lookup(
        select_layout(
            run.settings.read(landing, selected_files.filter(~F.col("known")))
        ),
        selected_files.select(*_FILE_VERSION_KEY),
        "path",
    )
    if cached_rows is not None:
        rows = rows.unionByName(
            lookup(
                cached_rows,
                selected_files.filter("known").select("path"),
                "path",
                "semi",
            )
        )

    # The first files to arrive may not cover all required columns. Pad the missing ones, but never the end date.
    padded_columns = tuple(name for name in REQUIRED_COLUMNS if name != "fin_tarifa")
    run.write_raw(
        Intake(latest_drops, Sheets(cache_table.write(rows)).within_column_limit()),
        ensure=padded_columns,
    )
    run.write_standardized()
