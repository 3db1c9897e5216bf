"""Incrementally sync a table of lines with a landing folder whose files can be overwritten, renamed or deleted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch.jobs.intake import MISSING_DATE_REASON, report_failures
from kilowatch.jobs.settings import Outputs, Settings
from kilowatch.operators.drops import find_drops
from kilowatch.operators.joins import lookup
from kilowatch.profile import TARIFF_COLUMNS
from kilowatch.sources import sinks, stores
from kilowatch.sources.sheets import Sheets
from kilowatch.sources.versions import PartitionedTable
from kilowatch.streaming.folders import FolderWatcher
from kilowatch.streaming.journal import Journal
from kilowatch.workspace import materialize, temporary_results

PARTITION_BYTES = 2**30
STEP_BYTES = 2**39
_FILE_VERSION_KEY = ("path", "size_bytes", "modified_at", "rules")
_FILE_SCHEMA = (
    "path string, size_bytes long, modified_at timestamp, rules long, feed string, drop_date date,"
    " checksum long, rewritten boolean, outcome string, reason string, line_count long, part int"
)
_LINE_SCHEMA = ", ".join(
    [
        "path string, line_no long, feed string, drop_date date, rewritten boolean",
        *(f"{name} string" for name in TARIFF_COLUMNS),
        "further map<string, string>",
    ]
)


class LandingMirror:
    """Mirror the lines of every dated, readable drop currently in the landing folder, including duplicate drops.

    A file is read only when it arrives, when it changes or when its feed's settings change.
    The exception is a file that could not be opened, which is retried in every batch.

    Lines are stored in partitions, each covering about ``part_bytes`` of source files. New files go into
    the last partition or into new ones, and changing or deleting a file rewrites only its own partition.
    All partitions of a step are committed atomically, so readers never see a partial step.

    A batch runs as a single step unless it has more than ``step_bytes`` of files, as in the initial load of
    a full folder. Such a backlog is split into steps of about that size, without splitting any file. This
    bounds scratch space and limits the work lost in a crash to one step.

    With ``journal`` enabled, each step also records its `events` and `amendments`, which are committed with its lines.
    Once a journal exists, every later run maintains it, so it has no gaps.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        output_root: str,
        settings: Settings | None = None,
        part_bytes: int = PARTITION_BYTES,
        step_bytes: int = STEP_BYTES,
        journal: bool = False,
    ):
        if min(part_bytes, step_bytes) < 1:
            raise ValueError("Parts and steps must hold at least one byte")
        self.spark = spark
        self.landing = landing
        self.settings = settings or Settings.default(spark)
        self._folder = Outputs.apart_from(spark, landing, output_root).mirror
        self._part_bytes = part_bytes
        self._step_bytes = step_bytes
        self._table = PartitionedTable(
            spark, f"{self._folder}/lines", _LINE_SCHEMA, "part"
        )
        self._journal = Journal(spark, f"{self._folder}/journal")
        self._begins_journal = journal
        self._watch = FolderWatcher(
            spark,
            landing,
            self._folder,
            lambda manifest, _: self._update(manifest),
            self.settings.quiet_seconds,
        )

    def start(self, interval: str) -> StreamingQuery:
        return self._watch.start(interval)

    def catch_up(self) -> None:
        """Process all changes since the stream last ran, then stop."""
        self._watch.catch_up()

    def lines(self) -> DataFrame:
        """Return each line with its file, 1-based ``line_no``, raw tariff columns and a ``further`` map of extra columns.

        ``rewritten`` is true if the file's content has changed since it first arrived at its path.
        """
        return self._table.read()

    def files(self) -> DataFrame:
        """Return one row per drop in the folder, with its ``outcome`` (loaded, undated or unreadable) and ``reason``."""
        version = self._table.version()
        return self.spark.read.schema(_FILE_SCHEMA).parquet(
            *[self._files_folder(version)] * (version >= 0)
        )

    def events(self, first_step: int = 0) -> DataFrame:
        """Return file change events per ``step`` and path, with line counts before and after.

        A file can be added, overwritten, reread, renamed or withdrawn. Undated and unreadable files count
        as having no lines. A rename whose old and new paths fall into different steps appears as a
        withdrawal and an addition.
        """
        return self._journal.events(first_step, self._table.version())

    def amendments(self, first_step: int = 0) -> DataFrame:
        """Return the lines added to or removed from a file after its first load, per ``step``, with the count ``difference``."""
        return self._journal.amendments(first_step, self._table.version())

    def _files_folder(self, version: int) -> str:
        return f"{self._folder}/files/slot={version % 2}"

    def _update(self, manifest: DataFrame) -> None:
        drops = self.settings.with_reading_rules(
            find_drops(manifest, self.settings.feeds, self.settings.naming)
        )
        file_diff = self._compared(drops, F.lit(True))
        file_count, total_bytes = (
            file_diff.filter("state = 'fresh'")
            .agg(F.count("*"), F.sum("size_bytes"))
            .first()
        )
        num_steps = min(file_count, -(-(total_bytes or 0) // self._step_bytes))
        if num_steps <= 1:
            self._take_step(manifest, file_diff)
            return
        # Use a different hash from the one that assigns partitions, or each step would fill only some of its partitions.
        assigned_step = F.pmod(F.hash("path"), F.lit(num_steps))
        for step_index in range(num_steps):
            with temporary_results(self.spark):
                self._take_step(
                    manifest, self._compared(drops, assigned_step == step_index)
                )

    def _compared(self, drops: DataFrame, in_step: Column) -> DataFrame:
        """Diff current drops against stored ones, adding the previous entry (``was``) and the change ``state``.

        Drops that do not match ``in_step`` are left unchanged.
        """
        is_unchanged = (
            F.struct(*_FILE_VERSION_KEY)
            == F.struct(*(f"was.{name}" for name in _FILE_VERSION_KEY))
        ) & F.col("was.checksum").isNotNull()
        state = (
            F.when(F.col("feed").isNull(), "gone")
            .when(is_unchanged | ~in_step, "untouched")
            .otherwise("fresh")
            .alias("state")
        )
        joined = drops.join(
            self.files().select("path", F.struct("*").alias("was")), "path", "full"
        )
        return materialize(
            joined.filter(in_step | F.col("was").isNotNull()).select("*", state)
        )

    def _take_step(self, manifest: DataFrame, file_diff: DataFrame) -> None:
        version = self._table.version() + 1
        size_totals = (
            file_diff.groupBy("state", "was.part")
            .agg(F.sum("size_bytes").alias("size"))
            .collect()
        )
        if all(row.state == "untouched" for row in size_totals):
            return

        changed_files = file_diff.filter("state = 'fresh'")
        unchanged_files = file_diff.filter("state = 'untouched'").select("was.*")
        landing = self.settings.landing_folder(self.spark, self.landing, manifest)
        sheets = Sheets.staged(
            self.settings.read(landing, changed_files.dropna(subset="drop_date"))
        )
        new_entries = materialize(
            self._entries(changed_files, sheets, self._next_part(size_totals))
        )
        # The file list is written first, but becomes visible only once the lines table commits this version.
        files = sinks.write_snapshot(
            unchanged_files.unionByName(new_entries), self._files_folder(version)
        )

        affected_partitions = {
            row.part for row in size_totals if row.state != "untouched"
        } | _parts(new_entries)
        new_lines = lookup(
            sheets.numbered_lines(),
            new_entries.select("path", "feed", "drop_date", "rewritten", "part"),
            "path",
        )
        existing_lines = self._table.read(affected_partitions)
        new_lines = new_lines.withColumn(
            "further", F.map_from_arrays("other_names", "other_values")
        )
        if self._begins_journal or self._journal.is_begun():
            replaced_entries = file_diff.filter(
                "state != 'untouched' AND was IS NOT NULL"
            ).select("was.*")
            self._journal.record(
                version, replaced_entries, new_entries, existing_lines, new_lines
            )
        unchanged_lines = lookup(
            existing_lines, unchanged_files.select("path", "part"), "path"
        )
        merged_lines = unchanged_lines.unionByName(
            new_lines.select(unchanged_lines.columns)
        )
        nonempty_partitions = _parts(files)
        self._table.replace(
            merged_lines,
            F.col("part"),
            affected_partitions & nonempty_partitions,
            version,
            emptied=affected_partitions - nonempty_partitions,
        )
        report_failures(new_entries, self._files_folder(version), strict=False)

    def _next_part(self, size_totals: list) -> Column:
        """Assign incoming files to the last partition if they all fit, otherwise hash them across enough new partitions."""
        partition_sizes = {
            row.part: row.size
            for row in size_totals
            if row.state == "untouched" and row.part is not None
        }
        last_partition = max(partition_sizes, default=-1)
        incoming_bytes = sum(row.size for row in size_totals if row.state == "fresh")
        if (
            partition_sizes
            and partition_sizes[last_partition] + incoming_bytes <= self._part_bytes
        ):
            return F.lit(last_partition)
        return (
            last_partition
            + 1
            + F.pmod(F.xxhash64("path"), F.lit(incoming_bytes // self._part_bytes + 1))
        ).cast("int")

    def _entries(
        self, changed_files: DataFrame, sheets: Sheets, partition_id: Column
    ) -> DataFrame:
        line_counts = sheets.lines.groupBy("path").agg(F.count("*").alias("line_count"))
        file_metadata = (
            changed_files.join(
                stores.compute_checksums(changed_files, self.landing), "path"
            )
            .join(sheets.files, "path", "left")
            .join(line_counts, "path", "left")
        )
        is_undated = F.col("drop_date").isNull()
        return file_metadata.select(
            *_FILE_VERSION_KEY,
            "feed",
            "drop_date",
            "checksum",
            F.coalesce(
                F.col("was.rewritten") | (F.col("checksum") != F.col("was.checksum")),
                F.lit(False),
            ).alias("rewritten"),
            F.when(is_undated, "undated")
            .when(F.col("problem").isNotNull(), "unreadable")
            .otherwise("loaded")
            .alias("outcome"),
            F.when(is_undated, MISSING_DATE_REASON)
            .otherwise(F.col("problem"))
            .alias("reason"),
            F.coalesce("line_count", F.lit(0)).alias("line_count"),
            F.when(F.col("line_count") > 0, partition_id).alias("part"),
        )


def _parts(files: DataFrame) -> set[int]:
    return {row.part for row in files.select("part").dropna().distinct().collect()}
