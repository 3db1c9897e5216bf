"""Versioned tables on plain Parquet.

Commits are atomic and idempotent: a partial write is never visible, and a retry changes nothing. Using
a stream's batch ID as the version therefore applies every batch exactly once. The cost of a commit
does not grow with the number of earlier versions.
"""

import json
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilowatch.sources import filesystem
from kilowatch.sources.sinks import write_snapshot

_VERSION_MARKER_PREFIX = "_version_"


class VersionedTable:
    """A table written as full snapshots. Writes alternate between two folders, so only the last two versions are retained."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._slots = [f"{folder}/slot={slot}" for slot in (0, 1)]

    def versions(self, before: int | None = None) -> dict[int, str]:
        """Map each committed version to its folder."""
        markers = (
            (name, slot)
            for slot in self._slots
            for name in filesystem.glob_child_names(
                self.spark, slot, f"{_VERSION_MARKER_PREFIX}*"
            )
        )
        committed = {
            int(name.removeprefix(_VERSION_MARKER_PREFIX)): slot
            for name, slot in markers
        }
        return {
            version: slot
            for version, slot in committed.items()
            if before is None or version < before
        }

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as ``version`` (the next version by default) and return the stored snapshot."""
        committed = self.versions()
        latest_version = max(committed, default=-1)
        version = latest_version + 1 if version is None else version
        if version in committed:
            return self.spark.read.parquet(committed[version])
        if version < latest_version:
            raise ValueError(
                f"Version {version} is older than the stored version {latest_version}"
            )
        with self.writing(version) as folder:
            return write_snapshot(df, folder)

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield the folder to overwrite with ``version`` (the next version by default). Commit only if the block succeeds."""
        committed = self.versions()
        latest_version = max(committed, default=-1)
        slot = next(
            slot for slot in self._slots if slot != committed.get(latest_version)
        )
        yield slot
        filesystem.touch(
            self.spark,
            f"{slot}/{_VERSION_MARKER_PREFIX}{latest_version + 1 if version is None else version}",
        )

    def folder(self, before: int | None = None) -> str | None:
        """Return the folder of the latest version, or None if there is none."""
        committed = self.versions(before)
        return committed[max(committed)] if committed else None

    def latest(self, before: int | None = None) -> DataFrame | None:
        """Read the latest version, or return None if there is none."""
        folder = self.folder(before)
        return self.spark.read.parquet(folder) if folder else None


class AppendOnlyTable:
    """A table where each commit adds a ``version=<n>`` folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def append(self, df: DataFrame, version: int) -> None:
        commit_marker = f"{self.folder}/_complete/{version}"
        if not filesystem.exists(self.spark, commit_marker):
            write_snapshot(df, f"{self.folder}/version={version}")
            filesystem.touch(self.spark, commit_marker)

    def all(self) -> DataFrame | None:
        """Read all committed versions, or return None if there are none."""
        versions = filesystem.list_child_names(self.spark, f"{self.folder}/_complete")
        return (
            self.spark.read.parquet(
                *(f"{self.folder}/version={version}" for version in versions)
            )
            if versions
            else None
        )


class PartitionedTable:
    """A table with numbered partitions, where each commit reads and rewrites only the affected partitions.

    Each partition alternates between two folders (slots). A `VersionedTable` index with one row per
    partition tracks the active slot, so a version is committed once that index is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_column: str,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._part_name = partition_column
        self._index = VersionedTable(spark, f"{folder}/index")

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._index.versions(), default=-1)

    def parts(self) -> set[int]:
        return set(self._slots(None))

    def read(
        self, partitions: Iterable[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default), optionally as they were prior to version ``before``."""
        return self._read(self._slots(before), partitions)

    def replace(
        self,
        rows: DataFrame,
        partition_expr: Column,
        partitions: Collection[int],
        version: int,
        emptied: Collection[int] = (),
    ) -> None:
        """Overwrite ``partitions`` with ``rows``.

        ``partitions`` must be exactly the distinct values of ``partition_expr`` in ``rows``.
        The ``emptied`` partitions are removed from the index in the same commit.
        """
        slots = {
            partition: slot
            for partition, slot in self._slots(version).items()
            if partition not in emptied
        }
        self._replace(slots, rows, partition_expr, partitions, version)

    def _replace(
        self,
        slots: dict[int, int],
        rows: DataFrame,
        partition_expr: Column,
        partitions: Collection[int],
        version: int,
    ) -> None:
        second_slot_partitions = [
            partition for partition in partitions if slots.get(partition) == 0
        ]
        partitioned_rows = rows.withColumns(
            {
                self._part_name: partition_expr,
                "slot": partition_expr.isin(second_slot_partitions).cast("int"),
            }
        ).hint("rebalance", self._part_name)
        writer = partitioned_rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self._part_name, "slot").parquet(f"{self.folder}/rows")
        slots = slots | {
            partition: int(partition in second_slot_partitions)
            for partition in partitions
        }
        entries = F.from_json(
            F.lit(json.dumps(list(slots.items()))), "array<array<int>>"
        )
        self._index.write(
            self.spark.range(1, numPartitions=1).select(
                F.explode(entries).alias("entry")
            ),
            version,
        )

    def _slots(self, before: int | None) -> dict[int, int]:
        index = self._index.latest(before)
        return {} if index is None else dict(row.entry for row in index.collect())

    def _read(
        self, slots: dict[int, int], partitions: Iterable[int] | None
    ) -> DataFrame:
        selected_partitions = sorted(
            slots.keys() & set(slots if partitions is None else partitions)
        )
        folders = [
            f"{self.folder}/rows/{self._part_name}={partition}/slot={slots[partition]}"
            for partition in selected_partitions
        ]
        with filesystem.limit_listing_parallelism(self.spark):
            return self.spark.read.schema(self.schema).parquet(*folders)


class DatePartitionedTable(PartitionedTable):
    """A `PartitionedTable` with one partition per period of ``days`` days."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, day: Column, days: int = 7
    ):
        super().__init__(spark, folder, schema, "period")
        self._day, self._days = day, days

    def periods(self, rows: DataFrame, margin: int = 0) -> set[int]:
        """Return the periods covering each date in ``rows``, plus or minus ``margin`` days."""
        date_offsets = (
            rows.select(self._day.alias("day"))
            .distinct()
            .withColumn("shift", F.explode(F.sequence(F.lit(-margin), F.lit(margin))))
        )
        return {
            row[0]
            for row in date_offsets.select(
                self._period(F.date_add("day", "shift"))
            ).collect()
        }

    def merge(
        self, rows: DataFrame, version: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the periods present in ``rows`` with ``merge_fn`` applied to the union of their stored and new rows.

        ``merge_fn`` must return at least one row for each affected period.
        """
        if version in self._index.versions():
            return
        slots = self._slots(version)
        affected_periods = self.periods(rows)
        self._replace(
            slots,
            merge_fn(self._read(slots, affected_periods).unionByName(rows)),
            self._period(self._day),
            affected_periods,
            version,
        )

    def _period(self, day: Column) -> Column:
        return F.coalesce(
            F.floor(F.unix_date(day) / self._days).cast("int"), F.lit(-(2**31))
        )
