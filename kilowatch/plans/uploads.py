"""Queries for file deliveries and their timing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kilowatch.operators import deliveries, uploads
from kilowatch.plans import ARCHIVE_END
from kilowatch.sources.tables import Archive


def _read_uploads_and_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    archive = Archive(spark, data_dir)
    return archive.read("drop_uploads"), archive.read("feeds")


def list_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of all uploaded drops, with dates and output names derived from their paths."""
    return uploads.build_drop_manifest(*_read_uploads_and_feeds(spark, data_dir))


def latest_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's latest uploaded drop, or the reason it has no usable drop."""
    return uploads.latest_drops(*_read_uploads_and_feeds(spark, data_dir))


def pending_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each workbook feed's latest workbook has an up-to-date CSV copy."""
    return uploads.find_pending_conversions(*_read_uploads_and_feeds(spark, data_dir))


def audit_drop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploaded files whose names would cause the jobs to skip them, parse the wrong date or fail."""
    return uploads.find_misnamed_files(*_read_uploads_and_feeds(spark, data_dir))


def overdue_feeds(
    spark: SparkSession, data_dir: str, as_of: date = ARCHIVE_END
) -> DataFrame:
    """Flag feeds that are well past their usual delivery interval."""
    return uploads.flag_overdue_feeds(*_read_uploads_and_feeds(spark, data_dir), as_of)


def rewritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that were overwritten in place with different content."""
    return uploads.find_overwritten_files(Archive(spark, data_dir).read("drop_uploads"))


def reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the upload log with the archive to find drops that were never loaded, never logged or loaded twice."""
    upload_log, feeds = _read_uploads_and_feeds(spark, data_dir)
    return uploads.reconcile_uploads(
        upload_log, Archive(spark, data_dir).read("rate_lines"), feeds
    )


def late_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drops that arrived out of order, after a newer drop from the same feed."""
    return deliveries.late_drops(Archive(spark, data_dir).read("rate_lines"))


def drop_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag drops with far fewer or far more lines than their feed's recent drops."""
    return deliveries.volume_anomalies(Archive(spark, data_dir).read("rate_lines"))


def unchanged_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag drops that duplicate the previous tariff list under a new date."""
    return deliveries.unchanged_drops(Archive(spark, data_dir).spread("rate_lines"))


def detect_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each drop's dates are month-first or day-first. Day-first dates are swapped or lost on load."""
    return deliveries.date_order(Archive(spark, data_dir).read("rate_lines"))
