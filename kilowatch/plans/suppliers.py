"""Queries for maintaining the supplier dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.jobs import upkeep
from kilowatch.jobs.restate import CodedHistory
from kilowatch.operators import suppliers
from kilowatch.operators.joins import hint_shuffle_hash_if_small
from kilowatch.sources.tables import Archive
from kilowatch.workspace import materialize, make_scratch_path


def _read_lines_and_aliases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    archive = Archive(spark, data_dir)
    return archive.read("rate_lines"), archive.read("supplier_aliases")


def unmapped_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spellings missing from the dictionary, weighted by usage to prioritise review."""
    return suppliers.find_unmapped_suppliers(*_read_lines_and_aliases(spark, data_dir))


def frequent_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spellings that appear on at least 0.1% of lines, with their dictionary mappings."""
    return suppliers.find_frequent_suppliers(*_read_lines_and_aliases(spark, data_dir))


def suggest_supplier_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest dictionary entry for each spelling that has no exact match."""
    return suppliers.suggest_aliases(*_read_lines_and_aliases(spark, data_dir))


def merge_supplier_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dictionary with the reviews merged in, and report each entry's change and affected lines."""
    lines, aliases = _read_lines_and_aliases(spark, data_dir)
    reviews = Archive(spark, data_dir).read("spelling_reviews")
    return suppliers.with_affected_lines(
        upkeep.merge_alias_reviews(
            aliases, reviews, make_scratch_path(spark, "aliases")
        ),
        lines,
    )


def restate_supplier_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history and restate it from the reviews. Return each line's supplier code and, if changed, its previous code."""
    archive = Archive(spark, data_dir)
    aliases = archive.read("supplier_aliases")
    history = CodedHistory.create(
        archive.spread("rate_lines"), aliases, make_scratch_path(spark, "coded-history")
    )
    history.restate(
        materialize(
            suppliers.build_merged_dictionary(
                suppliers.apply_reviews(aliases, archive.read("spelling_reviews"))
            )
        )
    )
    previous_codes = history.log().select(
        "line_id", F.col("old_code").alias("previous_sply_nm")
    )
    return (
        history.lines()
        .select("line_id", "feed", "drop_date", "sply_nm_full", "sply_nm")
        .join(hint_shuffle_hash_if_small(previous_codes), "line_id", "left")
    )


def cluster_supplier_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all spellings by the supplier they refer to."""
    return suppliers.cluster_spellings(*_read_lines_and_aliases(spark, data_dir))


def trace_supplier_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every supplier a feed has ever listed to its current name, following renames transitively."""
    return suppliers.trace_renames(Archive(spark, data_dir).read("rate_lines"))
