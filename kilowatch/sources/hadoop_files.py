"""Read files through Spark's built-in sources, which support Hadoop's codecs and file systems.

The bzip2 codec is splittable at block boundaries, so multiple tasks can read one compressed file. These
sources skip names starting with ``_`` or ``.``, and a single corrupt file fails the whole job. The functions
here therefore return whatever they could read, and the caller must handle files missing from the result.
"""

import codecs
import logging
import posixpath
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.session import with_settings
from kilowatch.sources import csv_files, filesystem, stores
from kilowatch.sources.bzip2_checksums import END_MARK
from kilowatch.workspace import materialize, stage

log = logging.getLogger(__name__)

SPLITTABLE_CODEC = ".bz2"
# File extensions of the compression formats that only Hadoop can read.
FRAMED_CODECS = (".lz4", ".snappy")
HADOOP_ONLY_CODECS = (".deflate", *FRAMED_CODECS)
# Well above the codec buffer size (256 KB by default), which limits the size of a frame.
_MAX_FRAME_BYTES = 2**27
_CHUNKS_PER_SPLIT = 2**32
_FILE_ERRORS = ("FAILED_READ_FILE", "PATH_NOT_FOUND")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files like `stores.list_files`, materializing one batch at a time. As with Spark's sources, listing runs in a single process."""
    batches = stores.batch_entries(filesystem.walk(spark, folder))
    batch_dfs = (
        materialize(spark.createDataFrame(pa.table(batch), stores.ENTRY_SCHEMA))
        for batch in batches
    )
    return reduce(
        DataFrame.union, batch_dfs, spark.createDataFrame([], stores.ENTRY_SCHEMA)
    )


def read_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Read files like `stores.read_files`. Also requires a ``size_bytes`` column; hidden files get null content."""
    spark = files_df.sparkSession

    def read_contents(paths: Sequence[str]) -> DataFrame:
        binary_df = spark.read.format("binaryFile").load(_patterns(folder, paths))
        return stage(
            binary_df.select(_relative_path(spark, folder), "content"),
            csv_files.SMALL_ROW_GROUP_OPTIONS,
        )

    non_empty_paths = [
        row.path
        for row in files_df.filter(F.col("size_bytes") > 0).select("path").collect()
    ]
    contents_df = reduce(
        DataFrame.union,
        _read_skipping_bad_files(
            read_contents, list(filter(_is_visible, non_empty_paths))
        ),
        spark.createDataFrame([], "path string, content binary"),
    )
    return files_df.join(contents_df, "path", "left").withColumn(
        "content", F.when(F.col("size_bytes") == 0, b"").otherwise(F.col("content"))
    )


def store_file_chunks(
    spark: SparkSession,
    folder: str,
    paths: Sequence[str],
    split_bytes: int,
    chunk_bytes: int,
) -> list[DataFrame]:
    """Read text files, decompressing by file extension, and stage them with `csv_files.store_chunks`.

    Each task reads ``split_bytes`` of an uncompressed or bzip2 file, or all of a non-splittable file, and
    emits its lines in chunks of about ``chunk_bytes``. A trailing newline is added if missing.
    """
    session = _session_with_split_size(spark, split_bytes)

    def read_chunks(batch_paths: Sequence[str]) -> DataFrame:
        lines_df = session.read.text(
            _patterns(folder, batch_paths), lineSep="\n"
        ).select(
            F.col("_metadata.file_path").alias("uri"),
            F.expr(f"_metadata.file_block_start DIV {split_bytes}").alias("split"),
            F.col("value").cast("binary").alias("line"),
        )
        chunks_df = lines_df.mapInArrow(
            lambda batches: _iter_chunks(batches, chunk_bytes),
            "uri string, chunk long, content binary",
        )
        return csv_files.store_chunks(
            chunks_df.select(_relative_path(spark, folder, "uri"), "chunk", "content"),
            spark,
        )

    return _read_skipping_bad_files(
        read_chunks,
        [
            path
            for path in paths
            if _is_visible(path)
            and _has_bzip2_markers(spark, posixpath.join(folder, path))
        ],
    )


def find_truncated_files(files_df: DataFrame, store: stores.Store) -> DataFrame:
    """Return the ``path`` of each `FRAMED_CODECS` file that ends mid-frame, which the codecs treat as a normal EOF."""

    def is_truncated(path: str) -> bool:
        try:
            with store.open(path) as file:
                return not _ends_on_frame_boundary(file)
        except (FileNotFoundError, PermissionError):
            return True

    def filter_truncated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(
                pa.array(map(is_truncated, batch["path"].to_pylist()), pa.bool_())
            )
            for batch in batches
        )

    return files_df.select("path").mapInArrow(filter_truncated, "path string")


def _ends_on_frame_boundary(file: pa.NativeFile) -> bool:
    """Return whether the file ends with a complete frame.

    A block consists of its uncompressed length and one or more length-prefixed frames. Only decompression
    reveals whether a block or a frame comes next, so both offsets are tried. A wrong one quickly runs past EOF.
    """
    file_size = file.size()
    candidate_offsets = [4]
    visited = set()
    while candidate_offsets:
        offset = candidate_offsets.pop()
        if (
            offset not in visited
            and offset + 4 <= file_size
            and (frame_length := int.from_bytes(file.read_at(4, offset)))
            <= _MAX_FRAME_BYTES
        ):
            visited.add(offset)
            if (frame_end := offset + 4 + frame_length) == file_size:
                return True
            candidate_offsets += [frame_end, frame_end + 4] if frame_length else []
    return False


def _read_skipping_bad_files(
    read_fn: Callable[[Sequence[str]], DataFrame], paths: Sequence[str]
) -> list[DataFrame]:
    """Call ``read_fn`` on all paths. On a file error, bisect the paths recursively to isolate and skip the bad files."""
    try:
        return [read_fn(paths)] if paths else []
    except (Py4JJavaError, PySparkException) as error:
        if not any(error_class in str(error) for error_class in _FILE_ERRORS):
            raise
    if len(paths) == 1:
        log.warning("Spark's reader failed on %s", paths[0])
        return []
    return _read_skipping_bad_files(
        read_fn, paths[: len(paths) // 2]
    ) + _read_skipping_bad_files(read_fn, paths[len(paths) // 2 :])


def _session_with_split_size(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Return a copy of the session that splits files at exactly ``split_bytes``."""
    overrides = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": split_bytes,
        "ignoreCorruptFiles": False,
        "ignoreMissingFiles": False,
    }
    return with_settings(
        spark, {f"spark.sql.files.{name}": value for name, value in overrides.items()}
    )


def _is_visible(path: str) -> bool:
    return ":" not in path and not posixpath.basename(path).startswith(("_", "."))


def _has_bzip2_markers(spark: SparkSession, path: str) -> bool:
    """Check a bzip2 file's header and end-of-stream marker. The codec silently skips data it does not recognize as a block."""
    if not path.endswith(SPLITTABLE_CODEC):
        return True
    try:
        head, tail = filesystem.read_head_and_tail(spark, path, 11)
    except Py4JJavaError:
        return False
    return head.startswith(b"BZh") and any(
        int.from_bytes(tail) >> 32 + padding & 2**48 - 1 == END_MARK
        for padding in range(8)
    )


def _patterns(folder: str, paths: Sequence[str]) -> list[str]:
    """Return full paths with glob metacharacters escaped, so each matches exactly one file."""
    return [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", posixpath.join(folder, path))
        for path in paths
    ]


def _relative_path(
    spark: SparkSession, folder: str, uri_column: str = "_metadata.file_path"
) -> Column:
    uri_prefix_pattern = r"^[^:]+:(?://[^/]*)?"
    root = re.sub(
        uri_prefix_pattern, "", filesystem.qualify_path(spark, folder)
    ).rstrip("/")
    decoded = F.url_decode(
        F.replace(
            F.regexp_replace(uri_column, uri_prefix_pattern, ""),
            F.lit("+"),
            F.lit("%2B"),
        )
    )
    return F.substr(decoded, F.lit(len(root) + 2)).alias("path")


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("uri", pa.string()), ("chunk", pa.int64()), ("content", pa.binary())]
    )
    for (uri, split), segments in groupby(
        _iter_split_segments(batches), key=itemgetter(0, 1)
    ):
        # Hadoop has already stripped any leading BOM. Prepend one so that decoding does not strip a second from the data.
        chunk_id = split * _CHUNKS_PER_SPLIT
        buffer = bytearray(b"" if split else codecs.BOM_UTF8)
        for *_, text in segments:
            if len(buffer) >= chunk_bytes:
                yield pa.record_batch(
                    [[uri], [chunk_id], [bytes(buffer)]], schema=schema
                )
                chunk_id, buffer = chunk_id + 1, bytearray()
            buffer += text
        yield pa.record_batch([[uri], [chunk_id], [bytes(buffer)]], schema=schema)


def _iter_split_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, bytes]]:
    """Yield the file URI, split index and text for each run of consecutive rows in a batch from the same split."""
    for batch in filter(len, batches):
        uris, splits, lines = batch.columns
        is_boundary = pc.or_(
            pc.not_equal(uris[1:], uris[:-1]), pc.not_equal(splits[1:], splits[:-1])
        )
        offsets = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines), pa.scalar(b"\n", lines.type)
        )
        yield from (
            (uris[start].as_py(), splits[start].as_py(), text.as_py() + b"\n")
            for start, text in zip(offsets, texts)
        )


# Pickle this module by value so the executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
