"""Identify drops from file names. A drop is a dated file containing a full snapshot of a feed's tariffs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions import paths
from kilowatch.operators.joins import lookup
from kilowatch.profile import DEFAULT_NAMING, NamingConvention


def find_drops(
    files: DataFrame, feeds: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Return the files that match the drop naming convention of a configured feed.

    Adds ``feed``, the feed's ``workbook`` flag and ``drop_date``, which is null for an undated drop.
    """
    files_with_feed = files.withColumn(
        "feed", paths.feed_from_folder_prefix("path", naming)
    )
    drops = lookup(
        files_with_feed.filter(paths.has_feed_file_stem("path", "feed", naming)),
        feeds.select("feed", "workbook"),
        "feed",
    )
    return drops.withColumn("drop_date", paths.parse_filename_date("path"))


def format_rank() -> Column:
    """Return a tie-breaker for same-day drops that sorts the feed's configured format first."""
    return (paths.is_workbook("path") != F.col("workbook")).alias("format_rank")


def latest_first_order() -> list[Column]:
    """Return sort keys for a feed's drops: latest date, format rank, then path. Upload time is ignored."""
    return [(-F.unix_date("drop_date")).alias("age"), format_rank(), F.col("path")]


def select_latest_drops(drops: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each configured feed's ``outcome``, latest ``path`` and ``drop_date``, and ``drop_count``.

    The outcome is ``no_drop`` if the feed has no drops, or ``undated_drop`` if any has no date, since
    that drop might be the latest. ``undated_path`` then identifies one such file.
    """
    latest_per_feed = drops.groupBy("feed").agg(
        F.min(F.struct(*latest_first_order(), "drop_date")).alias("newest"),
        F.min(F.when(F.col("drop_date").isNull(), F.col("path"))).alias("undated_path"),
        F.count("*").alias("drop_count"),
    )
    outcome = F.when(F.col("newest").isNull(), "no_drop").when(
        F.col("undated_path").isNotNull(), "undated_drop"
    )
    selected_drop = F.when(F.col("undated_path").isNull(), F.col("newest"))
    return feeds.join(latest_per_feed, "feed", "left").select(
        "feed",
        outcome.otherwise("ok").alias("outcome"),
        selected_drop["path"].alias("path"),
        selected_drop["drop_date"].alias("drop_date"),
        F.coalesce("drop_count", F.lit(0)).alias("drop_count"),
        "undated_path",
    )


def select_latest_workbooks(
    files: DataFrame, feeds: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Apply `select_latest_drops` to workbook feeds, using the relaxed naming rule for conversion.

    Any workbook in the feed's own folder is a candidate, dated by the first eight digits of its path.
    """
    candidates = files.filter(paths.is_workbook("path")).select(
        "path",
        paths.feed_from_exact_folder("path", naming).alias("feed"),
        paths.parse_date_digits("path").alias("drop_date"),
        F.lit(True).alias("workbook"),
    )
    return select_latest_drops(candidates, feeds.filter("workbook"))


def flag_superseded_drops(drops: DataFrame) -> DataFrame:
    """Set each drop's ``outcome``: ``undated``, ``superseded`` by a preferred same-day drop, or ``ok``."""
    preferred_drops = drops.groupBy("feed", "drop_date").agg(
        F.min(F.struct(format_rank(), "path"))["path"].alias("chosen")
    )
    outcome = F.when(F.col("drop_date").isNull(), "undated").when(
        F.col("path") != F.col("chosen"), "superseded"
    )
    return lookup(drops, preferred_drops, ["feed", "drop_date"], "left").select(
        "path", "feed", "drop_date", outcome.otherwise("ok").alias("outcome")
    )


def build_folder_inventory(
    manifest: DataFrame, feeds: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Aggregate file statistics recursively per non-empty ``folder``. The root is the empty string, at ``depth`` 0.

    The result shows storage usage and which folders contain no files that a job would load.
    """
    drops = find_drops(manifest.select("path"), feeds, naming).select(
        "path", "feed", "drop_date"
    )
    path_parts = F.split("path", "/")
    files_by_depth = manifest.join(drops, "path", "left").withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size(path_parts) - 1))
    )
    return files_by_depth.groupBy(
        F.array_join(F.slice(path_parts, 1, F.col("depth")), "/").alias("folder"),
        "depth",
    ).agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("size_bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_count"),
        F.count("feed").alias("drop_count"),
        F.max("drop_date").alias("newest_drop_date"),
    )
