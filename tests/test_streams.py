"""Test the streaming jobs with out-of-order input and a crash between writing a micro-batch and committing it."""

import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.operators.conform import select_standard_columns
from kilowatch.plans import ARCHIVE_END
from kilowatch.sources.tables import SCHEMAS, Archive
from kilowatch.sources.versions import (
    AppendOnlyTable,
    DatePartitionedTable,
    VersionedTable,
)
from kilowatch.streaming import lines, uploads
from kilowatch.streaming.runner import StreamWorkspace
from tests.compare import assert_matches_sql, assert_same_rows

BATCH_COUNT = 3
# Functions that start each job, given a stream reader, a table reader and the job's workspace.
STREAM_STARTERS = {
    "stream_latest_drops": lambda read_stream, read_table, workspace: uploads.start_latest_drops_stream(
        read_stream("drop_uploads"), read_table("feeds"), workspace
    ),
    "stream_upload_counts": lambda read_stream, read_table, workspace: uploads.start_upload_counts_stream(
        read_stream("drop_uploads"), workspace
    ),
    "stream_load_latency": lambda read_stream, read_table, workspace: uploads.start_load_matching_stream(
        read_stream("drop_uploads"),
        read_stream("rate_lines"),
        read_table("feeds"),
        workspace,
    ),
    "stream_standardize_lines": lambda read_stream, read_table, workspace: lines.start_history_stream(
        read_stream("rate_lines"), read_table("supplier_aliases"), workspace
    ),
    "stream_feed_verdicts": lambda read_stream, read_table, workspace: lines.start_verdicts_stream(
        read_stream("rate_lines"), ARCHIVE_END, workspace
    ),
    "stream_new_suppliers": lambda read_stream, read_table, workspace: lines.start_new_suppliers_stream(
        read_stream("rate_lines"), read_table("supplier_aliases"), workspace
    ),
}
RESULT_READERS = {
    "stream_latest_drops": lambda workspace: workspace.table()
    .latest()
    .select("feed", "path", "drop_date", "size_bytes", "uploaded_at"),
    "stream_load_latency": uploads.get_load_latency,
    "stream_standardize_lines": lambda workspace: select_standard_columns(
        workspace.history().all(), "line_id", "feed", "drop_date"
    ),
}


class CrashingWorkspace(StreamWorkspace):
    def start(self, stream, process_batch):
        def process_then_crash(batch, batch_id):
            process_batch(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("power cut")

        return super().start(stream, process_then_crash)


@pytest.fixture(scope="module")
def outcomes(ahead, spark, odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")
    for name in ("drop_uploads", "rate_lines"):
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
        (folder / name).mkdir()
        for batch_id in range(BATCH_COUNT):
            pq.write_table(
                table.take(shuffled_indices[batch_id::BATCH_COUNT]),
                folder / name / f"{batch_id}.parquet",
            )

    def read_stream(name: str):
        return (
            spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", 1)
            .parquet(str(folder / name))
        )

    def check_recovery(name: str) -> None:
        read_table = Archive(spark, odd_dir).read
        workspace = StreamWorkspace(spark, str(folder / name))
        with pytest.raises(StreamingQueryException, match="power cut"):
            STREAM_STARTERS[name](
                read_stream, read_table, CrashingWorkspace(spark, workspace.folder)
            ).awaitTermination()
        resumed_query = STREAM_STARTERS[name](read_stream, read_table, workspace)
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == list(
            range(1, BATCH_COUNT)
        )
        assert_matches_sql(
            (
                RESULT_READERS[name](workspace)
                if name in RESULT_READERS
                else workspace.table().latest()
            ),
            name,
            odd_dir,
        )

    return ahead(check_recovery)


def test_append_is_visible_only_after_commit(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path))
    table.append(spark.range(1), 0)
    spark.range(5, 9).write.parquet(str(tmp_path / "version=1"))
    assert_same_rows(table.all(), [(0,)])
    table.append(spark.range(1, 2), 1)
    table.append(spark.range(7, 8), 1)
    assert_same_rows(table.all(), [(0,), (1,)])


def test_version_is_visible_only_after_commit_and_old_versions_are_deleted(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    for version in range(5):
        table.write(spark.range(version, version + 1))
    table.write(spark.range(7, 8), version=4)
    assert sorted(table.versions()) == [3, 4] and len(list(tmp_path.iterdir())) == 2
    assert_same_rows(table.latest(before=4), [(3,)])
    spark.range(5, 9).write.mode("overwrite").parquet(table.versions()[3])
    assert_same_rows(table.latest(), [(4,)])


def test_partitions_scanned_do_not_grow_with_batch_count(spark, tmp_path):
    table = DatePartitionedTable(
        spark, str(tmp_path), "id bigint, day date", F.col("day")
    )
    partitions_scanned = {}
    for batch_id in range(50):
        day = F.date_add(
            F.lit(date(2024, 1, 1) + timedelta(batch_id)), -7 * F.col("id").cast("int")
        )
        batch_df = spark.range(2, numPartitions=1).select(
            F.lit(batch_id).cast("long").alias("id"), day.alias("day")
        )
        if batch_id in (4, 49):
            existing_df = table.read(table.periods(batch_df), before=batch_id)
            partitions_scanned[batch_id] = len(
                {path.rpartition("/")[0] for path in existing_df.inputFiles()}
            )
        table.merge(batch_df, batch_id, DataFrame.distinct)
    table.merge(
        batch_df.withColumn("id", F.lit(-1).cast("long")), 49, DataFrame.distinct
    )
    assert (
        0 < partitions_scanned[49] <= partitions_scanned[4]
        and len(list(tmp_path.glob("rows/*/*"))) <= 2 * 9
    )
    assert_same_rows(
        table.read().select("id"), [(batch_id,) for batch_id in range(50)] * 2
    )
    assert table.read(before=49).count() == 98
