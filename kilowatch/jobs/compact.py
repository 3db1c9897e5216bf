"""A history table that accumulates small files from daily loads and is compacted periodically."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatch.functions.dates import resolve_as_of
from kilowatch.jobs.check import check_lines
from kilowatch.operators.conform import standardize, union_by_name
from kilowatch.operators.joins import lookup
from kilowatch.operators.layout import in_even_runs
from kilowatch.operators.tariffs import DROP_KEY
from kilowatch.profile import STANDARD_END
from kilowatch.sources import filesystem, sinks
from kilowatch.sources.versions import VersionedTable
from kilowatch.workspace import materialize, temporary_results

LINES_PER_FILE = 2_000_000
MIN_FILES = 12
# Write fewer than the minimum number of files if they would otherwise have fewer lines than this.
_MIN_LINES = 120
_COMPACTED = "part-*"
_INDEX = "_index/files"
_LOADED = "_loaded_"
_SORTED = "_sorted_"
_INDEX_SCHEMA = "file_no int, file_name string, line_count long, undated_count long, first_end date, last_end date, tier int"


class ClusteredHistory:
    """Standardised lines in ``folder``: tiers clustered by end date, plus recent loads partitioned by day.

    `compact` rewrites all lines into tier 0, and `compact_loads` compacts later loads into an additional tier.
    Compacted files are indexed by end date range and line counts. An expiry check reads only the files
    that contain an expired line; other readers skip the rest through Parquet predicate pushdown.
    Loads and compactions must not run concurrently.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._lines = VersionedTable(spark, f"{folder}/lines")
        self._columns = VersionedTable(spark, f"{folder}/columns")

    def load(self, lines: DataFrame, aliases: DataFrame) -> None:
        """Standardise raw lines and append them, partitioned by ``drop_date``.

        Loads are atomic and idempotent. Each drop must be complete, because a drop whose feed and date
        are already stored is skipped. Extra columns pass through, and are null for lines that were
        loaded without them.
        """
        incoming_df = standardize(lines, aliases)
        stored_schema_df = self._columns.latest()
        version_dir = self._lines.folder()
        merged_schema_df = union_by_name([stored_schema_df, incoming_df.limit(0)])
        if (
            stored_schema_df is None
            or merged_schema_df.columns != stored_schema_df.columns
        ):
            self._columns.write(merged_schema_df)
        if version_dir is None:
            with self._lines.writing() as initial_dir:
                self._add_load(incoming_df, initial_dir, 0)
            return
        drop_key = F.struct(*DROP_KEY).alias("drop")
        with temporary_results(self.spark):
            incoming_keys = materialize(lines.select(drop_key).distinct())
            # New drops are usually later than all stored ones, so Parquet statistics let this filter skip every row.
            drop_date = F.col("drop_date")
            min_drop_date = incoming_keys.agg(F.min("drop.drop_date")).first()[0]
            existing_keys = materialize(
                self.lines()
                .filter((drop_date >= min_drop_date) | drop_date.isNull())
                .select(drop_key)
                .distinct()
                .intersect(incoming_keys)
            )
            new_lines = lookup(
                incoming_df.select(drop_key, F.struct("*").alias("line")),
                existing_keys,
                "drop",
                "anti",
            )
            self._add_load(
                new_lines.select("line.*"),
                version_dir,
                len(self._marks(version_dir, _LOADED)),
            )

    def lines(self) -> DataFrame:
        version_dir = self._current()
        return self._read(
            self._loads(version_dir)
            + [f"{folder}/{_COMPACTED}" for folder in self._tiers(version_dir).values()]
        )

    def files(self) -> DataFrame:
        """Return the index of compacted files: 1-based ``file_no``, name, counts, ``first_end``, ``last_end`` and ``tier``."""
        index_paths = [
            f"{folder}/{_INDEX}" for folder in self._tiers(self._current()).values()
        ]
        return (
            self.spark.read.schema(_INDEX_SCHEMA)
            .parquet(*index_paths)
            .fillna({"tier": 0})
        )

    def lines_with_files(self) -> DataFrame:
        """Return each line with the ``file_no`` of its compacted file, or null if it is not compacted yet."""
        lines = self.lines()
        lines_with_file_name = lines.select(
            F.struct("*").alias("line"),
            lines.metadataColumn("_metadata")["file_name"].alias("file_name"),
        )
        return lookup(
            lines_with_file_name,
            self.files().select("file_name", "file_no"),
            "file_name",
            "left",
        ).select("line.*", "file_no")

    def compact(
        self, lines_per_file: int = LINES_PER_FILE, least_files: int = MIN_FILES
    ) -> DataFrame:
        """Rewrite all lines into evenly sized files ordered by end date, nulls last, and return the index.

        The new files are staged and their row count is verified before they replace the old ones,
        so a compaction that is interrupted or loses a line leaves the history unchanged.
        """
        lines = self.lines()
        with self._lines.writing() as folder:
            self._write_tier(lines, folder, lines_per_file, least_files)
        return self.files()

    def compact_loads(
        self, lines_per_file: int = LINES_PER_FILE, least_files: int = MIN_FILES
    ) -> DataFrame:
        """Like `compact`, but rewrite only the uncompacted loads into a new tier, without reading other data files.

        The cost scales with the new lines rather than the full history. A check reads at most one partly
        expired file per tier; run `compact` when the number of tiers makes that too expensive.
        """
        version_dir = self._current()
        if load_dirs := self._loads(version_dir):
            tier = len(self._marks(version_dir, _SORTED)) + 1
            self._write_tier(
                self._read(load_dirs),
                f"{version_dir}/tier={tier}",
                lines_per_file,
                least_files,
                tier,
                self.files().count(),
            )
            filesystem.touch(
                self.spark,
                f"{version_dir}/{_SORTED}{len(self._marks(version_dir, _LOADED))}",
            )
        return self.files()

    def check(
        self, output_root: str, as_of: date | None = None, run_id: str | None = None
    ) -> DataFrame:
        """Run `check_lines` on the full history. ``lines_read`` is the number of lines in the scanned files."""
        as_of = resolve_as_of(as_of)
        version_dir = self._current()
        index = self.files()
        is_skipped = F.coalesce(F.col("first_end") > as_of, F.lit(True))
        tier_dirs = self._tiers(version_dir)
        files_to_scan = index.filter(~is_skipped).select("tier", "file_name").collect()
        scanned_lines = self._read(
            [f"{tier_dirs[tier]}/{name}" for tier, name in files_to_scan]
            + self._loads(version_dir)
        )
        skipped_counts = (
            index.filter(is_skipped)
            .agg(*(F.sum(name).alias(name) for name in ("line_count", "undated_count")))
            .first()
            .asDict()
        )
        result = check_lines(scanned_lines, output_root, as_of, run_id)
        return result.withColumns(
            {name: F.col(name) + (count or 0) for name, count in skipped_counts.items()}
            | {"lines_read": F.col("line_count")}
        )

    def _current(self) -> str:
        if (folder := self._lines.folder()) is None:
            raise FileNotFoundError(f"{self.folder} holds no history")
        return folder

    def _marks(self, version_dir: str, kind: str) -> list[int]:
        """Return the commit marker numbers: the 0-based number of each load, or the count of loads preceding each tier."""
        return [
            int(marker.removeprefix(kind))
            for marker in filesystem.glob_child_names(
                self.spark, version_dir, f"{kind}*"
            )
        ]

    def _tiers(self, version_dir: str) -> dict[int, str]:
        base_tier = (
            {0: version_dir}
            if filesystem.exists(self.spark, f"{version_dir}/{_INDEX}")
            else {}
        )
        return base_tier | {
            tier: f"{version_dir}/tier={tier}"
            for tier in range(1, len(self._marks(version_dir, _SORTED)) + 1)
        }

    def _loads(self, version_dir: str) -> list[str]:
        """Return the folders of the uncompacted loads."""
        first_uncompacted = max(self._marks(version_dir, _SORTED), default=0)
        return [
            f"{version_dir}/load={number}"
            for number in self._marks(version_dir, _LOADED)
            if number >= first_uncompacted
        ]

    def _write_tier(
        self,
        lines: DataFrame,
        folder: str,
        lines_per_file: int,
        least_files: int,
        tier: int = 0,
        file_no_offset: int = 0,
    ) -> None:
        def get_file_count(line_count: int) -> int:
            return max(
                -(-line_count // lines_per_file),
                min(least_files, line_count // _MIN_LINES),
                1,
            )

        metadata = lines.metadataColumn("_metadata")
        with temporary_results(self.spark):
            clustered_df, expected_count = in_even_runs(
                lines,
                STANDARD_END,
                get_file_count,
                F.xxhash64(metadata["file_path"], metadata["row_index"]),
                DROP_KEY,
            )
            clustered_df.write.mode("overwrite").options(
                maxRecordsPerFile=0, **sinks.SPLITTABLE_PARQUET_OPTIONS
            ).parquet(folder)
        index = _build_file_index(self._read([folder])).withColumns(
            {"file_no": F.col("file_no") + file_no_offset, "tier": F.lit(tier)}
        )
        stored_index = sinks.write_snapshot(index, f"{folder}/{_INDEX}")
        if (
            written_count := stored_index.agg(F.sum("line_count")).first()[0] or 0
        ) != expected_count:
            raise RuntimeError(
                f"{folder} holds {written_count} lines instead of {expected_count}, and is not used"
            )

    def _add_load(self, lines: DataFrame, version_dir: str, number: int) -> None:
        """Write and commit a load, partitioned by a copy of ``drop_date`` so its files keep all columns, like compacted files."""
        partition_col = "day"
        while partition_col in map(str.lower, lines.columns):
            partition_col += "_"
        with filesystem.limit_listing_parallelism(self.spark):
            sinks.write_snapshot(
                lines.hint("rebalance", "drop_date").withColumn(
                    partition_col, F.col("drop_date")
                ),
                f"{version_dir}/load={number}",
                [partition_col],
            )
        filesystem.touch(self.spark, f"{version_dir}/{_LOADED}{number}")

    def _read(self, paths: list[str]) -> DataFrame:
        with filesystem.limit_listing_parallelism(self.spark):
            return self.spark.read.schema(self._columns.latest().schema).parquet(
                *paths, recursiveFileLookup=True
            )


def _build_file_index(lines: DataFrame) -> DataFrame:
    end_date = F.col(STANDARD_END)
    file_stats = lines.groupBy(
        lines.metadataColumn("_metadata")["file_name"].alias("file_name")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_if(end_date.isNull()).alias("undated_count"),
        F.min(end_date).alias("first_end"),
        F.max(end_date).alias("last_end"),
    )
    # Each file name starts with the partition ID of the task that wrote it.
    partition_id = F.regexp_extract("file_name", r"^part-(\d+)", 1).cast("int")
    return file_stats.select(
        F.row_number().over(Window.orderBy(partition_id)).alias("file_no"), "*"
    )
