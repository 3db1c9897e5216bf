"""Reports on the upload log, which may contain duplicate rows and multiple uploads per path."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions import paths
from kilowatch.operators.drops import (
    find_drops,
    select_latest_drops,
    select_latest_workbooks,
)
from kilowatch.operators.joins import lookup
from kilowatch.operators.ranking import max_per_group
from kilowatch.profile import DEFAULT_NAMING, NamingConvention
from kilowatch.workspace import materialize


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each path."""
    return max_per_group(uploads, ["path"], ["uploaded_at", "upload_id", "size_bytes"])


def build_drop_manifest(
    uploads: DataFrame, feeds: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """List each drop with its size, both dates parsed from its path, and the path of its CSV copy."""
    return find_drops(get_latest_uploads(uploads), feeds, naming).select(
        "path",
        "feed",
        F.col("drop_date").alias("name_date"),
        paths.parse_date_digits("path").alias("digits_date"),
        paths.csv_path("path").alias("csv_path"),
        "size_bytes",
    )


def latest_drops(
    uploads: DataFrame, feeds: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Return each feed's latest drop. An empty drop is reported as such, with no fallback to an older one."""
    files = get_latest_uploads(uploads)
    latest_drops = select_latest_drops(find_drops(files, feeds, naming), feeds)
    outcome = F.when(F.col("size_bytes") == 0, "empty_drop").otherwise(F.col("outcome"))
    return latest_drops.join(files, "path", "left").select(
        "feed", outcome.alias("outcome"), "path", "drop_date", "drop_count"
    )


def find_pending_conversions(
    uploads: DataFrame, feeds: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Report, per workbook feed, whether a CSV copy was uploaded since the latest workbook's last upload."""
    files = uploads.groupBy("path").agg(F.max("uploaded_at").alias("uploaded_at"))
    latest_workbooks = select_latest_workbooks(files, feeds, naming).withColumn(
        "csv_path", paths.csv_path("path")
    )
    upload_times = latest_workbooks.join(files, "path", "left").join(
        files.toDF("csv_path", "copied_at"), "csv_path", "left"
    )
    status = (
        F.when(F.col("outcome") == "no_drop", "no_workbook")
        .when(F.col("outcome") == "undated_drop", "undated")
        .when(F.col("copied_at") >= F.col("uploaded_at"), "converted")
        .otherwise("pending")
    )
    return upload_times.select(
        "feed",
        status.alias("status"),
        "path",
        F.col("drop_date").alias("workbook_date"),
        "csv_path",
    )


def find_misnamed_files(
    uploads: DataFrame, feeds: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Return the paths that the jobs would skip, misdate or fail on, each with its first ``problem``."""
    files = uploads.groupBy("path").agg(
        F.count_distinct("upload_id").alias("upload_count")
    )
    files_with_feed = lookup(
        files.withColumn("feed", paths.feed_from_folder_prefix("path", naming)),
        feeds,
        "feed",
        "left",
    )
    problem = (
        F.when(F.col("feed").isNull(), "no_folder")
        .when(F.col("workbook").isNull(), "unknown_feed")
        .when(~paths.has_feed_file_stem("path", "feed", naming), "not_a_drop")
        .when(paths.parse_filename_date("path").isNull(), "undated")
        .when(~paths.is_csv("path") & ~paths.is_workbook("path"), "odd_extension")
        .when(
            ~F.col("feed").eqNullSafe(paths.feed_from_exact_folder("path", naming)),
            "sibling_folder",
        )
        .when(
            ~paths.parse_date_digits("path").eqNullSafe(
                paths.parse_filename_date("path")
            ),
            "date_conflict",
        )
    )
    return files_with_feed.select(
        "path", "feed", problem.alias("problem"), "upload_count"
    ).dropna(subset="problem")


def flag_overdue_feeds(
    uploads: DataFrame,
    feeds: DataFrame,
    as_of: date,
    naming: NamingConvention = DEFAULT_NAMING,
) -> DataFrame:
    """Flag feeds that have no drops, or whose latest drop is older than twice their median gap between drops."""
    drop_dates = (
        find_drops(uploads, feeds, naming)
        .select("feed", "drop_date")
        .distinct()
        .filter(F.col("drop_date") <= as_of)
    )
    gap_days = F.datediff(
        "drop_date",
        F.lag("drop_date").over(Window.partitionBy("feed").orderBy("drop_date")),
    )
    cadence = (
        drop_dates.withColumn("gap", gap_days)
        .groupBy("feed")
        .agg(
            F.count("*").alias("drop_dates"),
            F.max("drop_date").alias("last_drop_date"),
            F.median("gap").alias("median_gap_days"),
        )
    )
    age_days = F.datediff(F.lit(as_of), "last_drop_date")
    return feeds.join(cadence, "feed", "left").select(
        "feed",
        F.coalesce("drop_dates", F.lit(0)).alias("drop_dates"),
        "last_drop_date",
        age_days.alias("age_days"),
        "median_gap_days",
        F.coalesce(age_days > 2 * F.col("median_gap_days"), age_days.isNull()).alias(
            "overdue"
        ),
    )


def find_overwritten_files(uploads: DataFrame) -> DataFrame:
    """Return the paths uploaded with more than one checksum, and when their content last changed.

    The last change is the first upload after the final upload of any other version. Finding it needs
    only aggregations, which avoids sorting a frequently uploaded path's rows in a single task.
    """
    upload_events = uploads.dropna(subset="checksum").select(
        "path", "checksum", F.struct("uploaded_at", "upload_id").alias("upload")
    )
    versions = materialize(
        upload_events.distinct()
        .groupBy("path", "checksum")
        .agg(
            F.count("*").alias("uploads"),
            F.min("upload").alias("first"),
            F.max("upload").alias("last"),
        )
    )
    files = versions.groupBy("path").agg(
        F.sum("uploads").alias("upload_count"),
        F.count("*").alias("version_count"),
        F.min_by("checksum", "first").alias("first_checksum"),
        F.max_by("checksum", "last").alias("last_checksum"),
    )
    superseded_versions = lookup(
        versions, files.filter(F.col("version_count") > 1), "path"
    ).filter(F.col("checksum") != F.col("last_checksum"))
    overwritten_files = materialize(
        superseded_versions.groupBy(*files.columns).agg(
            F.max("last").alias("replaced_after")
        )
    )
    current_uploads = lookup(upload_events, overwritten_files, "path").filter(
        F.col("upload") > F.col("replaced_after")
    )
    return current_uploads.groupBy(*files.columns).agg(
        F.min("upload.uploaded_at").alias("last_change_at")
    )


def reconcile_uploads(
    uploads: DataFrame,
    lines: DataFrame,
    feeds: DataFrame,
    naming: NamingConvention = DEFAULT_NAMING,
) -> DataFrame:
    """Report whether each drop in the upload log or the archive was loaded exactly once."""
    drops = find_drops(uploads.select("path").distinct(), feeds, naming).dropna(
        subset="drop_date"
    )
    logged = drops.groupBy("feed", "drop_date").agg(F.count("*").alias("file_count"))
    loaded = lines.groupBy("feed", "drop_date").agg(
        F.count_distinct("arrived_at").alias("load_count"),
        F.count("*").alias("line_count"),
    )
    status = (
        F.when(F.col("line_count") == 0, "not_loaded")
        .when(F.col("file_count") == 0, "not_logged")
        .when(F.col("load_count") > 1, "loaded_twice")
        .otherwise("ok")
    )
    return (
        logged.join(loaded, ["feed", "drop_date"], "full")
        .fillna(0)
        .withColumn("status", status)
    )
