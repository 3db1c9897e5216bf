"""List, read and write individual files on the executors.

Spark's built-in sources ignore names starting with ``_`` or ``.``, skip empty files, fail on colons in
paths and hold the whole listing in one process. Senders' files can hit any of these limitations, so
these jobs use Arrow file systems instead: local or mounted folders, HDFS, S3, GCS and Azure.
"""

import hashlib
import io
import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from kilowatch.operators.joins import lookup
from kilowatch.sources import filesystem
from kilowatch.sources.csv_files import SMALL_ROW_GROUP_OPTIONS
from kilowatch.workspace import materialize, stage, temporary_results

# File extensions of the streamable compression formats, mapped to Arrow codec names.
CODECS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}
ENTRY_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", "UTC")),
    ]
)
ENTRY_SCHEMA = "path string, size_bytes long, modified_at timestamp"

_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs", "gcs", "abfs", "abfss")
_PARTIAL_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.partial")
_LEVELS_PER_JOB = 3
_ENTRIES_PER_BATCH = 10_000
_DIGEST_BYTES = 16 * 1024 * 1024
# Arrow S3 options mapped to the equivalent Hadoop settings.
_S3_SETTINGS = {
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
}


@dataclass(frozen=True)
class Store:
    """A serializable handle to a folder. Tasks connect to it lazily on first use."""

    uri: str
    s3_options: dict[str, str] = field(repr=False)

    @property
    def is_reachable(self) -> bool:
        """Whether Arrow can access the URI scheme. False for Hadoop-only file systems."""
        return self.uri.partition(":")[0] in _SCHEMES

    @property
    def system(self) -> fs.FileSystem:
        return self._connection[0]

    def locate(self, path: str) -> str:
        return posixpath.join(self._connection[1], path)

    def open(self, path: str) -> pa.NativeFile:
        return self.system.open_input_file(self.locate(path))

    def children(self, path: str) -> list[tuple]:
        """List a folder's direct children as `ENTRY_ARROW_SCHEMA` tuples. Folders have a null size.

        Only two kinds of file are excluded, neither created by senders: partial files from `write_files`
        and Hadoop checksum sidecar files. A missing subfolder is tolerated; a missing root is an error.
        """
        infos_by_name = {
            info.base_name: info
            for info in self.system.get_file_info(
                fs.FileSelector(self.locate(path), allow_not_found=bool(path))
            )
        }
        return [
            (
                posixpath.join(path, name),
                info.size if info.is_file else None,
                (info.mtime_ns or 0) // 1000,
            )
            for name, info in infos_by_name.items()
            if info.type in (fs.FileType.File, fs.FileType.Directory)
            and not _PARTIAL_FILE_PATTERN.fullmatch(name)
            and not (
                name.startswith(".")
                and name.endswith(".crc")
                and name[1:-4] in infos_by_name
            )
        ]

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), self.uri.removeprefix("file:")
        if self.uri.startswith("s3a:"):
            return fs.S3FileSystem(**self.s3_options), self.uri.removeprefix("s3a://")
        return fs.FileSystem.from_uri(self.uri)


def create_store(spark: SparkSession, folder: str) -> Store:
    uri = filesystem.resolve_mount_target(spark, folder)
    settings = _S3_SETTINGS if uri.startswith("s3a:") else {}
    options = {
        option: filesystem.get_hadoop_setting(spark, name)
        for option, name in settings.items()
    }
    return Store(uri, {option: value for option, value in options.items() if value})


def batch_entries(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch))), schema=ENTRY_ARROW_SCHEMA)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files in ``folder`` as a materialized DataFrame of relative ``path``, ``size_bytes`` and ``modified_at``.

    The tree is traversed breadth-first and the folders are repartitioned at each level, which avoids
    skew even when one feed contains nearly all of them.
    """
    store = create_store(spark, folder)
    is_folder = F.col("size_bytes").isNull()
    file_dfs = []
    entries = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "bigint(NULL) AS size_bytes", "timestamp(NULL) AS modified_at"
    )
    while True:
        for level in range(_LEVELS_PER_JOB):
            entries = (
                list_next_level(entries, store)
                if level or file_dfs
                else _expand_folders(entries, store)
            )
        observation = Observation()
        entries = materialize(
            entries.observe(observation, F.count_if(is_folder).alias("folders"))
        )
        file_dfs.append(entries.filter(~is_folder))
        if not observation.get["folders"]:
            return reduce(DataFrame.union, file_dfs)
        entries = entries.filter(is_folder)


def list_next_level(entries: DataFrame, store: Store) -> DataFrame:
    """Repartition the entries by path and replace each folder with its children."""
    return _expand_folders(
        entries.repartition(
            entries.sparkSession.sparkContext.defaultParallelism, "path"
        ),
        store,
    )


def _expand_folders(entries: DataFrame, store: Store) -> DataFrame:
    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        return batch_entries(
            child
            for entry in input_entries
            for child in (store.children(entry[0]) if entry[1] is None else [entry])
        )

    return entries.withColumn("modified_at", F.unix_micros("modified_at")).mapInArrow(
        expand_partition, ENTRY_SCHEMA
    )


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Add the ``content`` of each ``path`` under ``folder``, or null if the file is missing or access is denied."""
    store = create_store(files.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.take([i]) for batch in batches for i in range(len(batch))):
            try:
                with store.open(row["path"][0].as_py()) as file:
                    content = file.read()
            except (FileNotFoundError, PermissionError):
                content = None
            yield row.append_column("content", pa.array([content], pa.binary()))

    return files.mapInArrow(read_partition, f"{files.schema.toDDL()}, content binary")


def read_chunks(
    blocks: DataFrame, folder: str, block_bytes: int, max_line_bytes: int
) -> DataFrame:
    """Read text files as numbered, line-aligned chunks with columns ``path``, ``chunk`` and ``content``.

    Each row of ``blocks`` selects the lines that start in one ``block`` of a file. If its ``ending`` holds
    a compression extension, the whole file is streamed instead. A missing file, denied access or failed
    decompression yields a chunk with null content. A line is read at most ``max_line_bytes`` past the
    end of its block, so the caller must reject files containing a line of that length.
    """
    store = create_store(blocks.sparkSession, folder)
    schema = pa.schema(
        [("path", pa.string()), ("chunk", pa.int64()), ("content", pa.binary())]
    )

    def iter_chunks(
        file: pa.NativeFile, block: int, extension: str | None
    ) -> Iterator[tuple[int, bytes | None]]:
        if extension:
            yield from (
                _iter_decompressed_chunks(
                    file, CODECS[extension], block_bytes, max_line_bytes
                )
                if extension in CODECS
                else [(block, None)]
            )
            return
        file.seek(min(max(block * block_bytes - 1, 0), file.size()))
        reader = io.BufferedReader(file)
        if block:
            reader.readline(block_bytes + 1)
        content = reader.read(max((block + 1) * block_bytes - reader.tell(), 0))
        yield block, (
            content
            if not content or content.endswith(b"\n")
            else content + reader.readline(max_line_bytes)
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, block, extension in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            try:
                with store.open(path) as file:
                    for chunk_index, content in iter_chunks(file, block, extension):
                        yield pa.record_batch(
                            [[path], [chunk_index], [content]], schema=schema
                        )
            except (FileNotFoundError, PermissionError):
                yield pa.record_batch([[path], [block], [None]], schema=schema)

    return blocks.select("path", "block", "ending").mapInArrow(
        read_partition, "path string, chunk long, content binary"
    )


def _iter_decompressed_chunks(
    file: pa.NativeFile, codec: str, chunk_bytes: int, max_line_bytes: int
) -> Iterator[tuple[int, bytes | None]]:
    reader = io.BufferedReader(pa.CompressedInputStream(file, codec))
    chunk_index = 0
    try:
        while (content := reader.read(chunk_bytes)) or not chunk_index:
            yield chunk_index, content + reader.readline(max_line_bytes)
            chunk_index += 1
    except OSError:
        yield chunk_index, None


def compute_checksums(files: DataFrame, folder: str) -> DataFrame:
    """Compute a 64-bit ``checksum`` for each file, given its ``path`` and ``size_bytes``.

    The checksum is null if the file cannot be opened. Large files are split across tasks.
    """
    store = create_store(files.sparkSession, folder)

    def hash_block(path: str, block: int) -> int | None:
        try:
            with store.open(path) as file:
                content = file.read_at(
                    _DIGEST_BYTES, min(block * _DIGEST_BYTES, file.size())
                )
        except (FileNotFoundError, PermissionError):
            return None
        return int.from_bytes(
            hashlib.blake2b(content, digest_size=8, salt=block.to_bytes(8)).digest(),
            signed=True,
        )

    def hash_blocks(paths: pa.Array, blocks: pa.Array) -> pa.Array:
        return pa.array(
            map(hash_block, paths.to_pylist(), blocks.to_pylist()), pa.int64()
        )

    blocks = files.select(
        "path",
        F.explode(
            F.sequence(F.lit(0), F.floor(F.col("size_bytes") / _DIGEST_BYTES))
        ).alias("block"),
    )
    repartitioned = blocks.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "path", "block"
    )
    hashed = repartitioned.withColumn(
        "digest", F.arrow_udf(hash_blocks, "long")("path", "block")
    )
    return hashed.groupBy("path").agg(F.bit_xor("digest").alias("checksum"))


def write_files(chunks: DataFrame, folder: str, header: bytes = b"") -> None:
    """Write rows of ``path`` and ``content`` as named files under ``folder``.

    Spark's writers generate their own file names, but a drop is identified by its name. Consecutive rows
    with the same path are concatenated into one file, after the ``header``. Each file is written to a hidden
    temporary path and then renamed, so a failed or retried task never exposes a partial file.
    """
    filesystem.make_folder(chunks.sparkSession, folder)
    store = create_store(chunks.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Write directly from Arrow's buffers to avoid holding a second copy of the batch in memory.
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["content"])
        )
        for path, file_chunks in groupby(rows, key=itemgetter(0)):
            target_path = store.locate(path)
            partial_path = store.locate(_make_partial_path(path))
            store.system.create_dir(posixpath.dirname(target_path))
            with store.system.open_output_stream(
                partial_path, compression=None
            ) as stream:
                stream.write(header)
                for _, content in file_chunks:
                    stream.write(content.as_buffer())
            store.system.move(partial_path, target_path)
        yield from ()

    chunks.select("path", "content").mapInArrow(
        write_partition, "path string"
    ).write.format("noop").mode("append").save()


def write_large_files(chunks: DataFrame, folder: str) -> None:
    """Like `write_files`, but for a few very large files.

    Rows may be in any order; ``chunk`` must be unique within a file and determines their order in it.

    In a local or mounted folder, each task writes its chunks at their byte offsets, so no task handles
    a whole file and retries are idempotent. Other stores only support sequential writes, so each file
    is streamed by a single task.
    """
    spark = chunks.sparkSession
    filesystem.make_folder(spark, folder)
    store = create_store(spark, folder)
    if not store.uri.startswith("file:"):
        write_files(
            chunks.repartition("path").sortWithinPartitions("path", "chunk"), folder
        )
        return

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, offset, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            with open(partial_paths[path.as_py()], "r+b") as file:
                file.seek(offset.as_py())
                file.write(content.as_buffer())
        yield from ()

    with temporary_results(spark):
        staged_chunks = stage(
            chunks.select(
                "path", "chunk", "content", F.length("content").alias("size")
            ),
            SMALL_ROW_GROUP_OPTIONS | {"compression": "zstd"},
        )
        offset = F.sum("size").over(
            Window.partitionBy("path").orderBy("chunk")
        ) - F.col("size")
        offsets = materialize(
            staged_chunks.select("path", "chunk", offset.alias("offset"))
        )
        partial_paths = {
            path: store.locate(_make_partial_path(path))
            for (path,) in offsets.select("path").distinct().collect()
        }
        for partial_path in partial_paths.values():
            store.system.create_dir(posixpath.dirname(partial_path))
            store.system.open_output_stream(partial_path, compression=None).close()
        chunks_with_offsets = lookup(staged_chunks, offsets, ["path", "chunk"]).select(
            "path", "offset", "content"
        )
        chunks_with_offsets.mapInArrow(write_partition, "path string").write.format(
            "noop"
        ).mode("append").save()
    for path, partial_path in partial_paths.items():
        store.system.move(partial_path, store.locate(path))


def _make_partial_path(path: str) -> str:
    """Return a unique hidden temporary path in the same folder as ``path``. Listings exclude these paths."""
    if path.startswith("/") or ".." in path.split("/"):
        raise ValueError(f"The path {path!r} leads out of its folder")
    return posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.partial")


# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
