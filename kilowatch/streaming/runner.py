"""Helpers for running streaming queries that write to tables.

These jobs accept arbitrarily late data, so a watermark could never evict anything from Spark's state
store. They keep their state in Parquet tables instead, and each micro-batch is first reduced by the
same skew-safe aggregates that the batch reports use.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kilowatch.sources.versions import AppendOnlyTable, VersionedTable
from kilowatch.workspace import temporary_results


@dataclass(frozen=True)
class StreamWorkspace:
    """The folder holding one streaming job's checkpoint and tables, which are only valid together.

    Without a trigger ``interval`` such as ``"5 minutes"``, the job processes all available data and stops.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def table(self, name: str = "result") -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def history(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.folder}/history")

    def start(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its id. The last batch is replayed after a crash.

        Intermediate results are deleted after each batch, so the stream can run indefinitely.
        """

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_results(self.spark):
                process_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch_with_cleanup).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def fold(
        self,
        stream: DataFrame,
        merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Update the result table by calling ``merge`` on the previous result (initially None) and each micro-batch."""
        table = self.table()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.write(merge(table.latest(before=batch_id), batch_df), batch_id)

        return self.start(stream, process_batch)
