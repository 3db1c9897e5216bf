"""A streaming source that reports files added, overwritten or removed in a folder.

Spark's file source tracks files by name only, so it detects neither overwrites nor deletions, and it skips
names starting with ``_`` or ``.``. Here an offset identifies a snapshot of the full listing, with one digest
per hash bucket of paths. Each bucket's snapshot is stored under its digest, and each task diffs two snapshots.
As a result, batches replay deterministically, an unchanged folder triggers no batch, and offsets have a fixed size.

As with Spark's file source, a single process polls the folder. It holds only a few folders' entries in memory at a time.
"""

import hashlib
import sys
import time
import uuid
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from kilowatch.sources import filesystem
from kilowatch.sources.stores import (
    ENTRY_ARROW_SCHEMA,
    ENTRY_SCHEMA,
    Store,
    batch_entries,
    create_store,
)

ADDED = "added"
OVERWRITTEN = "overwritten"
REMOVED = "removed"
ARRIVING, ARRIVED = "arriving", "arrived"
_MAX_CONCURRENT_FOLDERS = 32
# Sentinel size for files still being written, so that their growth does not trigger batches.
_UNSETTLED = -1


def stream_folder_changes(
    spark: SparkSession,
    folder: str,
    snapshot_folder: str,
    pulse: str | None = None,
    num_buckets: int = 8,
    quiet_seconds: float = 0,
) -> DataFrame:
    """Return a stream of ``path``, ``size_bytes``, ``modified_at`` and ``change``, with at most one row per path per batch.

    A change in size or modification time counts as an overwrite; a rename is a removal plus an addition.
    Keep ``snapshot_folder`` with the stream's checkpoint, and do not change ``num_buckets`` while reusing them.
    ``pulse`` is a heartbeat token that triggers a batch, possibly empty, whenever it or the UTC date changes.

    A file modified within ``quiet_seconds`` of now may be partially written. It is emitted once as arriving,
    with a placeholder size and timestamp, then as arrived once it has been unmodified for that long.
    """
    filesystem.make_folder(spark, snapshot_folder)
    source_store = create_store(spark, folder)
    snapshot_store = create_store(spark, snapshot_folder)
    if not (source_store.is_reachable and snapshot_store.is_reachable):
        raise ValueError(
            f"Only Hadoop knows the file system of {folder} or {snapshot_folder}, so it cannot be followed"
        )
    source_name = (
        "folder_changes_" + hashlib.sha256(snapshot_store.uri.encode()).hexdigest()[:16]
    )

    # Capture the stores in a closure to keep their credentials out of the source options, which Spark logs.
    class FolderChangesDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return f"{ENTRY_SCHEMA}, change string"

        def streamReader(self, schema) -> DataSourceStreamReader:
            return ChangeReader(
                source_store, snapshot_store, pulse, num_buckets, quiet_seconds
            )

    spark.dataSource.register(FolderChangesDataSource)
    return spark.readStream.format(source_name).load()


class ChangeReader(DataSourceStreamReader):
    """Stream reader that diffs listing snapshots of ``source_store``, persisted in the ``kept`` store.

    An offset's ``listings`` holds one snapshot name per bucket, or an empty string for an empty bucket.
    """

    def __init__(
        self,
        source_store: Store,
        kept: Store,
        pulse: str | None,
        num_buckets: int,
        quiet_seconds: float = 0,
    ) -> None:
        self._watched = source_store
        self._kept = kept
        self._pulse = pulse
        self._buckets = num_buckets
        self._quiet_micros = quiet_seconds * 1e6
        self._made, self._latest = set(), []

    def initialOffset(self) -> dict:
        return {"listings": [""] * self._buckets, "pulse": None}

    def latestOffset(self) -> dict:
        """List the folder to compute the offset, listing it again only if a changed bucket needs a new snapshot."""
        snapshot_names = self._list(store=())
        unsaved_buckets = [
            bucket
            for bucket, name in enumerate(snapshot_names)
            if name and not self._is_stored(name)
        ]
        refreshed_names = (
            self._list(store=unsaved_buckets) if unsaved_buckets else snapshot_names
        )
        self._latest = [
            refreshed_names[bucket] if bucket in unsaved_buckets else name
            for bucket, name in enumerate(snapshot_names)
        ]
        return {
            "listings": self._latest,
            "pulse": self._pulse and f"{self._pulse} {datetime.now(timezone.utc):%F}",
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(pair)
            for pair in zip(start["listings"], end["listings"], strict=True)
            if pair[0] != pair[1]
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        before, after = (
            (
                pq.read_table(self._kept.open(name))
                if name
                else ENTRY_ARROW_SCHEMA.empty_table()
            )
            for name in partition.value
        )
        changed_files = after.join(
            before, ENTRY_ARROW_SCHEMA.names, join_type="left anti"
        )
        removed_files = before.join(after, "path", join_type="left anti")
        pending_files = before.filter(pc.equal(before["size_bytes"], _UNSETTLED))
        change_type = pc.if_else(
            pc.is_in(changed_files["path"], before["path"]), OVERWRITTEN, ADDED
        )
        change_type = pc.if_else(
            pc.is_in(changed_files["path"], pending_files["path"]), ARRIVED, change_type
        )
        change_type = pc.if_else(
            pc.equal(changed_files["size_bytes"], _UNSETTLED), ARRIVING, change_type
        )
        yield from changed_files.append_column("change", change_type).to_batches()
        yield from removed_files.append_column(
            "change", pa.repeat(REMOVED, len(removed_files))
        ).to_batches()

    def commit(self, end: dict) -> None:
        """Delete snapshots written by this run that no batch needs any longer."""
        for name in self._made - {*end["listings"], *self._latest}:
            self._kept.system.delete_file(self._kept.locate(name))
            self._made.remove(name)

    def _list(self, store: Iterable[int]) -> list[str]:
        """Return each bucket's current snapshot name, persisting snapshots for the buckets in ``store``."""
        digests = [0] * self._buckets
        temp_paths = {
            bucket: self._kept.locate(f".{uuid.uuid4().hex}.partial")
            for bucket in store
        }
        with ExitStack() as stack:
            writers = {
                bucket: stack.enter_context(
                    pq.ParquetWriter(path, ENTRY_ARROW_SCHEMA, self._kept.system)
                )
                for bucket, path in temp_paths.items()
            }
            for entries in self._walk():
                entries_by_bucket = {}
                for entry in entries:
                    bucket = zlib.crc32(entry[0].encode()) % self._buckets
                    digests[bucket] ^= int.from_bytes(
                        hashlib.blake2b(repr(entry).encode(), digest_size=16).digest()
                    )
                    entries_by_bucket.setdefault(bucket, []).append(entry)
                for bucket in writers.keys() & entries_by_bucket.keys():
                    writers[bucket].write_table(
                        pa.Table.from_batches(
                            batch_entries(iter(entries_by_bucket[bucket]))
                        )
                    )

        snapshot_names = [
            f"{digest:032x}.parquet" if digest else "" for digest in digests
        ]
        for bucket, temp_path in temp_paths.items():
            if snapshot_names[bucket] and not self._is_stored(snapshot_names[bucket]):
                self._kept.system.move(
                    temp_path, self._kept.locate(snapshot_names[bucket])
                )
                self._made.add(snapshot_names[bucket])
            else:
                self._kept.system.delete_file(temp_path)
        return snapshot_names

    def _walk(self) -> Iterator[list[tuple]]:
        pending_folders = [""]
        with ThreadPoolExecutor(_MAX_CONCURRENT_FOLDERS) as pool:
            while pending_folders:
                entries = list(
                    chain.from_iterable(
                        pool.map(
                            self._watched.children,
                            pending_folders[-_MAX_CONCURRENT_FOLDERS:],
                        )
                    )
                )
                pending_folders[-_MAX_CONCURRENT_FOLDERS:] = [
                    path for path, size, _ in entries if size is None
                ]
                yield [
                    self._as_listed(*entry) for entry in entries if entry[1] is not None
                ]

    def _as_listed(self, path: str, size: int, modified_at: int) -> tuple:
        """Return a file's snapshot entry, with placeholder metadata if it was modified recently.

        A timestamp far in the future indicates clock skew and must not delay the file indefinitely.
        """
        is_recent = abs(time.time_ns() // 1000 - modified_at) < self._quiet_micros
        return (path, _UNSETTLED, 0) if is_recent else (path, size, modified_at)

    def _is_stored(self, name: str) -> bool:
        return (
            self._kept.system.get_file_info(self._kept.locate(name)).type
            == fs.FileType.File
        )


# Pickle this module by value so the data source's worker processes do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
