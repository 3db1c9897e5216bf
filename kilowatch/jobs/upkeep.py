"""Jobs that maintain the tables derived from the line archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.operators import history, quality, suppliers
from kilowatch.operators.tariffs import get_current_lines
from kilowatch.profile import TARIFF_COLUMNS
from kilowatch.sources import sinks
from kilowatch.sources.versions import VersionedTable
from kilowatch.workspace import materialize


def quarantine_invalid_lines(
    lines: DataFrame, aliases: DataFrame, output_root: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines to ``sound_lines`` and invalid ones, with their reasons, to ``quarantined_lines``; return both."""
    checked_df = quality.with_rule_violations(lines, aliases)
    is_valid = F.size("reasons") == 0
    valid_df = sinks.write_snapshot(
        checked_df.filter(is_valid).drop("reasons"), f"{output_root}/sound_lines"
    )
    return valid_df, sinks.write_snapshot(
        checked_df.filter(~is_valid), f"{output_root}/quarantined_lines"
    )


def export_feeds(lines: DataFrame, output_root: str) -> DataFrame:
    """Overwrite ``feed_lists`` with the current lines as CSV, one folder per feed, and read them back."""
    folder = f"{output_root}/feed_lists"
    current_lines = get_current_lines(lines).select(
        "line_id", "feed", *TARIFF_COLUMNS, "observaciones"
    )
    sinks.write_csv_folders(current_lines, folder, "feed", "line_id")
    return sinks.read_csv(lines.sparkSession, folder, current_lines.schema).select(
        *current_lines.columns
    )


def upsert_master(lines: DataFrame, output_root: str) -> DataFrame:
    """Merge lines into the stored ``rate_master`` and return its new version."""
    table = VersionedTable(lines.sparkSession, f"{output_root}/rate_master")
    return table.write(history.merge_master(table.latest(), lines))


def merge_alias_reviews(
    aliases: DataFrame, reviews: DataFrame, output_root: str
) -> DataFrame:
    """Apply reviews to the alias dictionary, write the result to ``merged_aliases`` and return the changes."""
    # Materialize first, because the input may be the dictionary that is about to be overwritten.
    changes = materialize(suppliers.apply_reviews(aliases, reviews))
    sinks.write_snapshot(
        suppliers.build_merged_dictionary(changes), f"{output_root}/merged_aliases"
    )
    return changes
