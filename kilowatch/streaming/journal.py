"""Audit log of the file-level and line-level changes made by senders.

A mirror reflects only the current contents of the landing folder. An overwritten or withdrawn price may
already have been billed, so the journal records what each step of the mirror removed and what replaced it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.operators.joins import lookup
from kilowatch.profile import TARIFF_COLUMNS
from kilowatch.sources import filesystem, sinks
from kilowatch.workspace import materialize

ADDED = "added"
WITHDRAWN = "withdrawn"
OVERWRITTEN = "overwritten"
REREAD = "reread"
RENAMED_TO = "renamed_to"
RENAMED_FROM = "renamed_from"
_FILE_KEY = ("path", "feed", "drop_date")
_FILE_SCHEMA = "path string, feed string, drop_date date"
_SCHEMAS = {
    "events": f"{_FILE_SCHEMA}, event string, other_path string, lines_before long, lines_after long, lines_kept long",
    "amendments": ", ".join(
        [
            _FILE_SCHEMA,
            *(f"{name} string" for name in TARIFF_COLUMNS),
            "further map<string, string>, difference long",
        ]
    ),
}


class Journal:
    """The events and amendments tables, partitioned by ``step``. Each step is logged before it commits and rewritten on retry."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self._folder = spark, folder

    def is_begun(self) -> bool:
        return filesystem.exists(self.spark, self._folder)

    def record(
        self,
        step: int,
        old_files: DataFrame,
        new_files: DataFrame,
        old_lines: DataFrame,
        new_lines: DataFrame,
    ) -> None:
        """Record a step from the old and new state of its changed files. The lines may include those of other files.

        Only the lines of overwritten, reread and withdrawn files are shuffled, so an initial load is cheap.
        """
        events = materialize(detect_file_events(old_files, new_files))
        difference = F.col("difference")
        needs_diff = F.col("event").isin(OVERWRITTEN, REREAD, WITHDRAWN)
        paths_to_diff = events.filter(needs_diff).select("path")
        if paths_to_diff.isEmpty():
            diff_inputs = old_lines.limit(0), new_lines.limit(0)
        else:
            diff_inputs = lookup(old_lines, paths_to_diff, "path", "semi"), lookup(
                new_lines, paths_to_diff, "path", "semi"
            )
        amendments = sinks.write_snapshot(
            diff_lines(*diff_inputs), self._step_folder("amendments", step)
        )

        removed_counts = (
            amendments.filter(difference < 0)
            .groupBy("path")
            .agg(F.sum(-difference).alias("lost"))
        )
        lines_kept = (
            F.when(needs_diff, F.col("lines_before") - F.coalesce("lost", F.lit(0)))
            .otherwise(0)
            .alias("lines_kept")
        )
        sinks.write_snapshot(
            events.join(removed_counts, "path", "left").select(
                *events.columns, lines_kept
            ),
            self._step_folder("events", step),
        )

    def events(self, first_step: int, last_step: int) -> DataFrame:
        """Read the `detect_file_events` output for an inclusive range of steps.

        ``lines_kept`` counts the lines present at the path both before and after the step.
        """
        return self._read("events", first_step, last_step)

    def amendments(self, first_step: int, last_step: int) -> DataFrame:
        """Read the `diff_lines` output for files overwritten, withdrawn or reread in an inclusive range of steps."""
        return self._read("amendments", first_step, last_step)

    def _step_folder(self, table: str, step: int) -> str:
        return f"{self._folder}/{table}/step={step}"

    def _read(self, table: str, first_step: int, last_step: int) -> DataFrame:
        root = f"{self._folder}/{table}"
        steps = (
            int(name.removeprefix("step="))
            for name in filesystem.glob_child_names(self.spark, root, "step=*")
        )
        folders = [
            self._step_folder(table, step)
            for step in steps
            if first_step <= step <= last_step
        ]
        reader = self.spark.read.schema(f"{_SCHEMAS[table]}, step int")
        with filesystem.limit_listing_parallelism(self.spark):
            return (reader.option("basePath", root) if folders else reader).parquet(
                *folders
            )


def detect_file_events(old_files: DataFrame, new_files: DataFrame) -> DataFrame:
    """Compare two file listings and return one ``event`` per path.

    Both listings have the columns ``path``, ``feed``, ``drop_date``, ``checksum`` and ``line_count``.
    A path present in both was overwritten if its checksums are non-null and differ, and reread otherwise.
    If the same feed, drop date and checksum disappear from one path and appear at another, the old path
    is marked as renamed to its ``other_path``, and the new path as renamed from its ``other_path``. With
    several candidates, the path that sorts first is used. Any other path was added or withdrawn.
    """

    def nest_metadata(files: DataFrame, alias: str) -> DataFrame:
        return files.select(
            "path",
            F.struct(
                F.struct("feed", "drop_date", "checksum").alias("drop"), "line_count"
            ).alias(alias),
        )

    is_added = F.col("old").isNull()
    is_removed = F.col("new").isNull()
    joined = (
        nest_metadata(old_files, "old")
        .join(nest_metadata(new_files, "new"), "path", "full")
        .withColumn("drop", F.coalesce("new.drop", "old.drop"))
    )
    path_aggs = F.min(F.when(is_removed, F.col("path"))).alias("old_path"), F.min(
        F.when(is_added, F.col("path"))
    ).alias("new_path")
    renames = materialize(
        joined.filter(F.col("drop.checksum").isNotNull())
        .groupBy("drop")
        .agg(*path_aggs)
        .dropna()
    )

    is_renamed = F.col("old_path").isNotNull()
    event = (
        F.when(is_added, F.when(is_renamed, RENAMED_FROM).otherwise(ADDED))
        .when(is_removed, F.when(is_renamed, RENAMED_TO).otherwise(WITHDRAWN))
        .when(F.col("old.drop.checksum") != F.col("new.drop.checksum"), OVERWRITTEN)
        .otherwise(REREAD)
    )
    return lookup(joined, renames, "drop", "left").select(
        "path",
        "drop.feed",
        "drop.drop_date",
        event.alias("event"),
        F.when(is_added, F.col("old_path"))
        .when(is_removed, F.col("new_path"))
        .alias("other_path"),
        F.coalesce("old.line_count", F.lit(0)).alias("lines_before"),
        F.coalesce("new.line_count", F.lit(0)).alias("lines_after"),
    )


def diff_lines(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return each file's distinct lines whose occurrence count changed, with the ``difference`` (negative for removals).

    Line order, column order and null values in ``further`` are ignored.
    """

    def with_sign(lines: DataFrame, sign: int) -> DataFrame:
        return lines.select(
            *_FILE_KEY,
            *TARIFF_COLUMNS,
            _non_null_extra_cells().alias("further"),
            F.lit(sign).alias("sign"),
        )

    count_deltas = (
        with_sign(old_lines, -1)
        .union(with_sign(new_lines, 1))
        .groupBy(*_FILE_KEY, *TARIFF_COLUMNS, "further")
        .agg(F.sum("sign").alias("difference"))
    )
    return count_deltas.filter(F.col("difference") != 0).withColumn(
        "further", F.map_from_entries("further")
    )


def _non_null_extra_cells() -> Column:
    return F.sort_array(
        F.map_entries(F.map_filter("further", lambda _, value: value.isNotNull()))
    )
