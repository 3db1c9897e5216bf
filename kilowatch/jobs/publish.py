"""Publish only the drops that pass validation, so a truncated file cannot overwrite valid data."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.dates import resolve_as_of
from kilowatch.operators.conform import standardize
from kilowatch.operators.tariffs import DROP_KEY, get_lines_for_drops
from kilowatch.operators.vetting import ACCEPTED, get_feed_statuses, validate_drops
from kilowatch.profile import STANDARD_END
from kilowatch.sources import sinks
from kilowatch.sources.versions import VersionedTable
from kilowatch.workspace import materialize

log = logging.getLogger(__name__)


def get_validated_snapshot(spark: SparkSession, output_root: str) -> VersionedTable:
    """Return the table written by `publish_validated_snapshot`. Its ``latest()`` is complete even during a write or after a failed run."""
    return VersionedTable(spark, f"{output_root}/vetted")


def publish_validated_snapshot(
    lines: DataFrame, aliases: DataFrame, output_root: str, as_of: date | None = None
) -> DataFrame:
    """Standardise each feed's latest accepted drop and publish the result as the new validated snapshot.

    Writes the lines of held drops to ``held_lines`` with their verdict, and each feed's status to
    ``feed_statuses``. Returns the `validate_drops` result with each drop's line count in the snapshot
    (``published_lines``) and how many of those lines end on or before ``as_of`` (``expired_lines``).
    """
    drops = materialize(validate_drops(lines))
    held_drops = drops.filter(F.col("verdict") != ACCEPTED).select(*DROP_KEY, "verdict")
    sinks.write_snapshot(
        get_lines_for_drops(lines, held_drops, "inner"), f"{output_root}/held_lines"
    )

    serving_drops = materialize(
        drops.groupBy("feed").agg(F.max("serving_date").alias("drop_date")).dropna()
    )
    snapshot = get_validated_snapshot(lines.sparkSession, output_root).write(
        standardize(get_lines_for_drops(lines, serving_drops), aliases)
    )
    counts = snapshot.groupBy(*DROP_KEY).agg(
        F.count("*").alias("published_lines"),
        F.count_if(F.col(STANDARD_END) <= resolve_as_of(as_of)).alias("expired_lines"),
    )
    report = materialize(drops.join(counts, list(DROP_KEY), "left").fillna(0))

    folder = f"{output_root}/feed_statuses"
    if (
        held_feed_count := sinks.write_snapshot(get_feed_statuses(report), folder)
        .filter(F.col("status") == "held")
        .count()
    ):
        log.warning(
            "The newest drop of %d feeds is held; they are listed in %s",
            held_feed_count,
            folder,
        )
    return report
