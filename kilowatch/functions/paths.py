"""Extract file metadata from paths relative to the landing folder. All matching is case-sensitive."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowatch.functions.columns import ColumnOrName, as_column
from kilowatch.functions.dates import parse_compact_date
from kilowatch.profile import DEFAULT_NAMING, NamingConvention


def feed_from_folder_prefix(
    path: ColumnOrName, naming: NamingConvention = DEFAULT_NAMING
) -> Column:
    """Extract the feed from the top-level folder's prefix, or return null. ``rates_bo_old/`` maps to ``bo``."""
    feed = F.regexp_extract(path, rf"^{re.escape(naming.folder_prefix)}([^_/]*)", 1)
    return F.when(as_column(path).startswith(naming.folder_prefix), feed)


def feed_from_exact_folder(
    path: ColumnOrName, naming: NamingConvention = DEFAULT_NAMING
) -> Column:
    """Extract the feed from the full top-level folder name. ``rates_bo_old/`` does not map to ``bo``."""
    return F.nullif(
        F.regexp_extract(path, rf"^{re.escape(naming.folder_prefix)}([^/]*)/", 1),
        F.lit(""),
    )


def has_feed_file_stem(
    path: ColumnOrName, feed: ColumnOrName, naming: NamingConvention = DEFAULT_NAMING
) -> Column:
    """Return true if the path contains the feed's file stem, at any depth and with any extension."""
    return as_column(path).contains(
        F.concat(F.lit(naming.file_prefix), feed, F.lit("_"))
    )


def is_workbook(path: ColumnOrName) -> Column:
    return as_column(path).endswith(".xlsx")


def is_csv(path: ColumnOrName) -> Column:
    return as_column(path).endswith(".csv")


def parse_filename_date(path: ColumnOrName) -> Column:
    """Parse the date between the last underscore and the extension, or return null if invalid."""
    return parse_compact_date(
        F.substring_index(F.substring_index(path, "_", -1), ".", 1)
    )


def extract_date_digits(path: ColumnOrName) -> Column:
    """Return the first eight consecutive digits, or an empty string if there is no match."""
    return F.regexp_extract(path, r"\d{8}", 0)


def parse_date_digits(path: ColumnOrName) -> Column:
    """Parse the first eight consecutive digits as a yyyyMMdd date, or return null if invalid."""
    return parse_compact_date(extract_date_digits(path))


def csv_path(path: ColumnOrName) -> Column:
    """Return the path of a workbook's CSV copy, or null for other file types."""
    return F.when(is_workbook(path), F.regexp_replace(path, r"\.xlsx\z", ".csv"))
