"""Ingest each feed's latest file and report the feeds that fail to load."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.jobs.settings import Settings
from kilowatch.operators.joins import lookup
from kilowatch.sources.landing import LandingFolder
from kilowatch.sources.sheets import NAMED_LAYOUT, Sheets
from kilowatch.workspace import materialize

log = logging.getLogger(__name__)
MISSING_DATE_REASON = "the file's name holds no date"
_MAX_FAILURES_SHOWN = 10


class FeedLoadError(RuntimeError):
    """Raised in strict mode when at least one feed fails to load."""


@dataclass(frozen=True)
class Intake:
    """The files selected for ingestion, such as one per feed from `select_latest_drops`, and their rows."""

    newest: DataFrame
    sheets: Sheets

    @classmethod
    def read(
        cls,
        landing: LandingFolder,
        selected_drops: DataFrame,
        settings: Settings,
        layout: Sequence[str] = NAMED_LAYOUT,
    ) -> "Intake":
        selected_drops = materialize(selected_drops)
        return cls(
            selected_drops,
            Sheets.staged(
                settings.read(landing, selected_drops.dropna(subset="path")), layout
            ),
        )

    def lines_by_feed(self) -> DataFrame:
        """Return the lines of the readable files, each with its ``feed`` and ``path``."""
        return lookup(
            self.sheets.lines, self.newest.select("path", "feed").dropna(), "path"
        )

    def outcomes(self) -> DataFrame:
        """Return the load outcome and any failure reason per selection. ``path`` is the selected file or an undated one.

        A failed feed yields no lines, because falling back to an older drop would present stale data as current.
        """
        reason = (
            F.when(F.col("outcome") == "no_drop", "the feed has sent no file")
            .when(F.col("outcome") == "undated_drop", MISSING_DATE_REASON)
            .otherwise(F.col("problem"))
        )
        outcome = F.when(F.col("problem").isNotNull(), "unreadable").when(
            F.col("outcome") == "ok", "loaded"
        )
        return self.newest.join(
            self.sheets.files.select("path", "problem"), "path", "left"
        ).select(
            "feed",
            outcome.otherwise(F.col("outcome")).alias("outcome"),
            F.coalesce("path", "undated_path").alias("path"),
            "drop_date",
            reason.alias("reason"),
        )


def report_failures(report: DataFrame, report_path: str, strict: bool) -> None:
    """Log a warning for the failed feeds in a stored report, or raise `FeedLoadError` in strict mode."""
    failures = (
        report.filter(F.col("outcome") != "loaded")
        .orderBy("feed")
        .take(_MAX_FAILURES_SHOWN)
    )
    if not failures:
        return
    details = "; ".join(
        f"{row.feed}: {row.reason}" + (f" ({row.path})" if row.path else "")
        for row in failures
    )
    message = f"Feeds failed, all listed in {report_path}: {details}"
    if strict:
        raise FeedLoadError(message)
    log.warning(message)
