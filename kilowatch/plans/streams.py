"""Queries that replay the whole archive through the streaming jobs, with one restart partway through."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kilowatch.operators.conform import select_standard_columns
from kilowatch.operators.history import arrived_before
from kilowatch.plans import ARCHIVE_END
from kilowatch.sources.tables import Archive
from kilowatch.streaming import lines, uploads
from kilowatch.streaming.runner import StreamWorkspace
from kilowatch.workspace import make_scratch_path

RESTART_AT = datetime(2023, 10, 1)


def _replay_stream(
    start_query: Callable[..., StreamingQuery], *tables: DataFrame
) -> StreamWorkspace:
    """Write the tables to source folders in two batches and run ``start_query(*streams, workspace)`` after each."""
    spark = tables[0].sparkSession
    scratch_dir = make_scratch_path(spark, "stream")
    workspace = StreamWorkspace(spark, f"{scratch_dir}/home")
    for is_first_batch in (True, False):
        streams = []
        for index, table in enumerate(tables):
            source_dir = f"{scratch_dir}/inbox-{index}"
            before_restart = arrived_before(
                RESTART_AT,
                "arrived_at" if "arrived_at" in table.columns else "uploaded_at",
            )
            table.filter(
                before_restart if is_first_batch else ~before_restart
            ).write.mode("append").parquet(source_dir)
            streams.append(spark.readStream.schema(table.schema).parquet(source_dir))
        start_query(*streams, workspace).awaitTermination()
    return workspace


def stream_latest_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire upload log and return each feed's latest drop."""
    archive = Archive(spark, data_dir)
    feeds = archive.read("feeds")
    workspace = _replay_stream(
        lambda upload_stream, workspace: uploads.start_latest_drops_stream(
            upload_stream, feeds, workspace
        ),
        archive.read("drop_uploads"),
    )
    return (
        workspace.table()
        .latest()
        .select("feed", "path", "drop_date", "size_bytes", "uploaded_at")
    )


def stream_upload_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the upload log and return deduplicated upload counts and bytes per day and file type."""
    return (
        _replay_stream(
            uploads.start_upload_counts_stream,
            Archive(spark, data_dir).read("drop_uploads"),
        )
        .table()
        .latest()
    )


def stream_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the upload and load streams and return each upload's load latency, if it was loaded within a day."""
    archive = Archive(spark, data_dir)
    feeds = archive.read("feeds")
    loads = archive.read("rate_lines").select("feed", "drop_date", "arrived_at")
    workspace = _replay_stream(
        lambda upload_stream, load_stream, workspace: uploads.start_load_matching_stream(
            upload_stream, load_stream, feeds, workspace
        ),
        archive.read("drop_uploads"),
        loads,
    )
    return uploads.get_load_latency(workspace)


def stream_standardize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise lines as they arrive, append them to the history and return the full history."""
    archive = Archive(spark, data_dir)
    aliases = archive.read("supplier_aliases")
    workspace = _replay_stream(
        lambda line_stream, workspace: lines.start_history_stream(
            line_stream, aliases, workspace
        ),
        archive.spread("rate_lines"),
    )
    return select_standard_columns(
        workspace.history().all(), "line_id", "feed", "drop_date"
    )


def stream_feed_verdicts(
    spark: SparkSession, data_dir: str, as_of: date = ARCHIVE_END
) -> DataFrame:
    """Stream the lines and return each feed's final expiry check result."""
    end_dates = (
        Archive(spark, data_dir)
        .read("rate_lines")
        .select("feed", "drop_date", "arrived_at", "fin_tarifa")
    )
    return (
        _replay_stream(
            lambda line_stream, workspace: lines.start_verdicts_stream(
                line_stream, as_of, workspace
            ),
            end_dates,
        )
        .table()
        .latest()
    )


def stream_new_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lines and return each feed's unmapped supplier spellings, with the line where each first appeared."""
    archive = Archive(spark, data_dir)
    aliases = archive.read("supplier_aliases")
    supplier_names = archive.read("rate_lines").select(
        "line_id", "feed", "drop_date", "arrived_at", "proveedor"
    )
    return (
        _replay_stream(
            lambda line_stream, workspace: lines.start_new_suppliers_stream(
                line_stream, aliases, workspace
            ),
            supplier_names,
        )
        .table()
        .latest()
    )
