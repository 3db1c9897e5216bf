"""Read the landing folder where senders upload their files."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.dates import DateParser, coerce_date
from kilowatch.functions.paths import is_workbook
from kilowatch.operators.conform import union_by_name
from kilowatch.operators.joins import lookup
from kilowatch.profile import DATE_FORMATS
from kilowatch.sources import csv_files, hadoop_files, shared_strings, sheets, stores
from kilowatch.sources.bzip2_checksums import find_incomplete_files
from kilowatch.sources.csv_files import MAX_RECORD_BYTES, SPLIT_BYTES
from kilowatch.sources.shared_strings import MAX_IN_MEMORY_BYTES
from kilowatch.sources.workbooks import decode_workbooks
from kilowatch.workspace import materialize

COMPRESSIONS = (*stores.CODECS, *hadoop_files.HADOOP_ONLY_CODECS)
DEFAULT_COMPRESSIONS = (".gz",)
_FILES_PER_TASK = 100
# Extra bytes allowed per line, enough for a byte-order mark and a line terminator.
_LINE_MARGIN = 8
# Approximate bzip2 compression ratio for a tariff list.
_BZIP2_RATIO = 16
# Read strategies: whole file, chunked (in blocks or streamed), Spark's text source, workbook, and workbook with large shared strings.
_WHOLE = "whole"
_CHUNKED = "chunked"
_TEXT_SOURCE = "text source"
_WORKBOOK = "workbook"
_WORDY_WORKBOOK = "wordy workbook"


class _ClassifiedFiles:
    """Files classified by read strategy (``kind``), with the task count each strategy needs."""

    def __init__(self, files: DataFrame, task_bytes: int):
        self._files = materialize(files)
        self._task_bytes = task_bytes
        kind_stats = (
            self._files.groupBy("kind").agg(F.count("*"), F.sum("size_bytes")).collect()
        )
        self.kinds = {kind: (count, size or 0) for kind, count, size in kind_stats}

    def of(self, kind: str) -> DataFrame:
        return self._files.filter(F.col("kind") == kind)

    def dealt(self, kind: str) -> DataFrame:
        return self.of(kind).repartition(self.tasks(kind), "path")

    def tasks(self, kind: str) -> int:
        file_count, total_bytes = self.kinds.get(kind, (1, 0))
        parallelism = self._files.sparkSession.sparkContext.defaultParallelism
        return max(
            min(file_count, parallelism),
            file_count // _FILES_PER_TASK,
            total_bytes // self._task_bytes + 1,
        )


class LandingFolder:
    """All files under ``root``, regardless of name, listed at construction or supplied in ``manifest``.

    Paths are relative to the root. The manifest is built and read on the executors, so it scales
    to any number of files. A file is decompressed only if its extension is in ``compressed``.

    Two thresholds select the read strategy without affecting the result. A CSV file larger than
    ``split_bytes``, or a bzip2 file estimated to decompress to that size, is split across tasks.
    A workbook with more than ``string_bytes`` of shared strings has them resolved with a join.

    A split file is marked unreadable if a record exceeds both ``record_bytes`` and ``split_bytes``, e.g.
    after an unclosed quote. It would otherwise exhaust a task's memory and fail the read for all files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        split_bytes: int = SPLIT_BYTES,
        compressed: Collection[str] = DEFAULT_COMPRESSIONS,
        string_bytes: int = MAX_IN_MEMORY_BYTES,
        manifest: DataFrame | None = None,
        record_bytes: int = MAX_RECORD_BYTES,
    ):
        if unsupported := set(compressed) - set(COMPRESSIONS):
            raise ValueError(
                f"Compressed files can end in {', '.join(COMPRESSIONS)}, not {', '.join(sorted(unsupported))}"
            )
        self.spark = spark
        self.root = root
        self._split_bytes = split_bytes
        self._compressed = list(compressed)
        self._string_bytes = string_bytes
        self._record_bytes = max(record_bytes, split_bytes)
        self._store = stores.create_store(spark, root)
        self._access = stores if self._store.is_reachable else hadoop_files
        self._manifest = (
            self._access.list_files(spark, root) if manifest is None else manifest
        )

    def paths(self) -> DataFrame:
        return self._manifest.select("path")

    def manifest(self) -> DataFrame:
        """Return each file's ``path``, ``size_bytes`` and ``modified_at``."""
        return self._manifest

    def read(
        self, requested_files: DataFrame, date_parser: DateParser = coerce_date
    ) -> DataFrame:
        """Read the files in ``requested_files.path`` as `sheets` rows. No other file is opened.

        A file that cannot be opened is marked unreadable without affecting the others. Workbook dates
        are parsed with ``requested_files.date_formats`` first, if that column exists.
        """
        format_columns = [
            name for name in requested_files.columns if name == DATE_FORMATS
        ]
        file_metadata = (
            requested_files.select("path", *format_columns)
            .distinct()
            .join(self._manifest, "path", "left")
        )
        files = _ClassifiedFiles(self._with_kinds(file_metadata), self._split_bytes)
        csv_dfs = self._csv_pieces(files)
        workbook_dfs = self._decoded_workbooks(files, format_columns)
        return union_by_name(
            [
                sheets.parse_csv_rows(union_by_name(csv_dfs)) if csv_dfs else None,
                (
                    sheets.parse_workbook_rows(union_by_name(workbook_dfs), date_parser)
                    if workbook_dfs
                    else None
                ),
            ]
        )

    def _csv_pieces(self, files: _ClassifiedFiles) -> list[DataFrame]:
        def stage_chunks(files_df: DataFrame, kind: str) -> DataFrame:
            last_block = F.when(
                F.col("ending").isNull(),
                F.floor(F.col("size_bytes") / self._split_bytes),
            ).otherwise(0)
            blocks = files_df.withColumn(
                "block", F.explode(F.sequence(F.lit(0), last_block))
            ).repartition(files.tasks(kind), "path", "block")
            raw_chunks = stores.read_chunks(
                blocks, self.root, self._split_bytes, self._record_bytes + _LINE_MARGIN
            )
            return csv_files.store_chunks(raw_chunks, self.spark)

        parsed_dfs, chunk_dfs = [], []
        if _WHOLE in files.kinds or not files.kinds:
            parsed_dfs.append(
                csv_files.parse_whole_files(
                    self._access.read_files(files.dealt(_WHOLE), self.root)
                )
            )
        if _CHUNKED in files.kinds:
            chunk_dfs.append(stage_chunks(files.of(_CHUNKED), _CHUNKED))
        if _TEXT_SOURCE in files.kinds:
            text_chunk_dfs, fallback_files = self._through_text_source(
                files.of(_TEXT_SOURCE), files.tasks(_TEXT_SOURCE)
            )
            chunk_dfs += text_chunk_dfs
            if not self._store.is_reachable:
                parsed_dfs.append(
                    csv_files.parse_whole_files(
                        fallback_files.withColumn("content", F.lit(None).cast("binary"))
                    )
                )
            elif not fallback_files.isEmpty():
                chunk_dfs.append(stage_chunks(fallback_files, _TEXT_SOURCE))
        if chunk_dfs:
            parsed_dfs.append(
                csv_files.parse_chunked_files(
                    union_by_name(chunk_dfs), self._record_bytes
                )
            )
        return parsed_dfs

    def _decoded_workbooks(
        self, files: _ClassifiedFiles, carry: list[str]
    ) -> list[DataFrame]:
        workbook_dfs = []
        if _WORKBOOK in files.kinds:
            # For files accessible only through Hadoop, the shared string table's size has not been checked yet.
            decode = (
                decode_workbooks
                if self._store.is_reachable
                else partial(
                    shared_strings.decode_workbooks_adaptive,
                    resident_bytes=self._string_bytes,
                )
            )
            workbook_dfs.append(
                decode(
                    self._access.read_files(files.dealt(_WORKBOOK), self.root),
                    carry=carry,
                )
            )
        if _WORDY_WORKBOOK in files.kinds:
            workbook_dfs.append(
                shared_strings.decode_by_join(
                    files.dealt(_WORDY_WORKBOOK), carry=carry, store=self._store
                )
            )
        return workbook_dfs

    def _with_kinds(self, files: DataFrame) -> DataFrame:
        """Add each file's compression extension (``ending``), if any, and read strategy (``kind``)."""
        path = F.col("path")
        size = F.col("size_bytes")
        compression_ext = F.col("ending")
        suffix = F.concat(F.lit("."), F.substring_index(path, ".", -1))
        needs_chunking = compression_ext.isNotNull() | (size > self._split_bytes)
        if self._store.is_reachable:
            has_large_strings = shared_strings.has_large_shared_strings(
                F.when(is_workbook(path), path), size, self._string_bytes, self._store
            )
            needs_text_source = compression_ext.isin(
                *hadoop_files.HADOOP_ONLY_CODECS
            ) | (
                (compression_ext == hadoop_files.SPLITTABLE_CODEC)
                & (size > self._split_bytes / _BZIP2_RATIO)
            )
            kind = (
                F.when(has_large_strings, _WORDY_WORKBOOK)
                .when(is_workbook(path), _WORKBOOK)
                .when(needs_text_source, _TEXT_SOURCE)
                .when(needs_chunking, _CHUNKED)
            )
        else:
            kind = F.when(is_workbook(path), _WORKBOOK).when(
                needs_chunking, _TEXT_SOURCE
            )
        return files.withColumn(
            "ending", F.when(suffix.isin(self._compressed), suffix)
        ).withColumn("kind", kind.otherwise(_WHOLE))

    def _through_text_source(
        self, files: DataFrame, num_tasks: int
    ) -> tuple[list[DataFrame], DataFrame]:
        """Return staged chunks for the files Spark's text source reads reliably, and the remaining files.

        The text source does not report whether the last line was terminated, which matters inside a quoted field. It also
        misses lost blocks and truncated frames, so these are checked first when the executors can open the file directly.
        """
        candidate_paths, compression_ext, num_tasks = (
            files.select("path"),
            F.col("ending"),
            max(num_tasks, self.spark.sparkContext.defaultParallelism),
        )
        if self._store.is_reachable:
            incomplete = find_incomplete_files(
                files.filter(compression_ext == hadoop_files.SPLITTABLE_CODEC),
                self._store,
                num_tasks,
            )
            truncated = hadoop_files.find_truncated_files(
                files.filter(
                    compression_ext.isin(*hadoop_files.FRAMED_CODECS)
                ).repartition(num_tasks, "path"),
                self._store,
            )
            candidate_paths = candidate_paths.join(
                incomplete.union(truncated), "path", "anti"
            )
        paths = sorted(row.path for row in candidate_paths.collect())
        chunk_dfs = hadoop_files.store_file_chunks(
            self.spark,
            self.root,
            paths,
            max(self._split_bytes // _BZIP2_RATIO, 64),
            self._split_bytes,
        )
        if not chunk_dfs:
            return [], files
        chunks = union_by_name(chunk_dfs)
        can_stream = F.col("ending").isin(*stores.CODECS) & F.lit(
            self._store.is_reachable
        )
        files_with_quote_state = materialize(
            files.join(csv_files.get_final_quote_states(chunks), "path", "left")
        )
        fallback_files = files_with_quote_state.filter(
            F.col("ends_inside").isNull() | (F.col("ends_inside") & can_stream)
        )
        return [
            lookup(chunks, fallback_files.select("path"), "path", "anti")
        ], fallback_files
