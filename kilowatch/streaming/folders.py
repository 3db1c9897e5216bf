"""Run a job whenever the files in a folder change."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch.sources.changes import ARRIVING, REMOVED, stream_folder_changes
from kilowatch.streaming.runner import StreamWorkspace


class FolderWatcher:
    """Merges changes in ``watched_folder`` into a manifest and calls ``on_batch`` with the manifest and batch ID.

    The callback also runs once after every start and once a day, even if no file has changed.
    It receives the full manifest so it can reconcile it with its stored state. This makes replaying
    a batch after a crash safe, and lets configuration changes take effect on the next start.

    A new or overwritten file enters the manifest only after it has been unchanged for ``quiet_seconds``.
    """

    def __init__(
        self,
        spark: SparkSession,
        watched_folder: str,
        state_folder: str,
        on_batch: Callable[[DataFrame, int], None],
        quiet_seconds: float = 0,
    ):
        self.spark = spark
        self._watched = watched_folder
        self._folder = state_folder
        self._step = on_batch
        self._quiet_seconds = quiet_seconds

    def start(self, interval: str) -> StreamingQuery:
        """Poll the folder at the given interval, such as ``"5 minutes"``, until the query is stopped."""
        return self._start(interval, uuid.uuid4().hex)

    def catch_up(self) -> None:
        """Process the current state of the folder, then stop.

        A run that finds an uncommitted batch only replays that batch, so the query is then started again.
        """
        run_id, end_offset = uuid.uuid4().hex, ""
        while run_id not in end_offset:
            query = self._start(None, run_id)
            query.awaitTermination()
            end_offset = query.lastProgress.sources[0].endOffset

    def _start(self, interval: str | None, run_id: str) -> StreamingQuery:
        workspace = StreamWorkspace(self.spark, self._folder, interval)
        manifest = workspace.table("manifest")

        def process_batch(changes: DataFrame, batch_id: int) -> None:
            stable_changes = changes.filter(F.col("change") != ARRIVING)
            files = stable_changes.select(
                "path", F.struct("change", "size_bytes", "modified_at").alias("file")
            )
            if (previous_manifest := manifest.latest(before=batch_id)) is not None:
                unchanged = F.struct(
                    F.lit("").alias("change"), "size_bytes", "modified_at"
                )
                files = previous_manifest.join(files, "path", "full").select(
                    "path", F.coalesce("file", unchanged).alias("file")
                )
            manifest.write(
                files.select("path", "file.*")
                .filter(F.col("change") != REMOVED)
                .drop("change"),
                batch_id,
            )
            self._step(manifest.latest(), batch_id)

        source = stream_folder_changes(
            self.spark,
            self._watched,
            f"{self._folder}/listings",
            run_id,
            quiet_seconds=self._quiet_seconds,
        )
        return workspace.start(source, process_batch)
