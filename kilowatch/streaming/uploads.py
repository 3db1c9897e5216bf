"""Streaming jobs over the upload log, whose rows can be duplicated and arrive days late."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch.functions import paths
from kilowatch.operators.conform import union_by_name
from kilowatch.operators.drops import find_drops, latest_first_order
from kilowatch.operators.joins import lookup
from kilowatch.operators.tariffs import DROP_KEY
from kilowatch.operators.uploads import get_latest_uploads
from kilowatch.profile import DEFAULT_NAMING, NamingConvention
from kilowatch.sources.versions import DatePartitionedTable
from kilowatch.streaming.runner import StreamWorkspace
from kilowatch.workspace import materialize

_LOAD_WINDOW_HOURS = 24
_UPLOAD_COLUMNS = ("path", "uploaded_at", "upload_id", "size_bytes")
_TOTAL_COLUMNS = ("upload_count", "total_bytes", "empty_count")
_EVENT_SCHEMA = "upload_id bigint, feed string, drop_date date, at timestamp_ntz"


def start_latest_drops_stream(
    uploads: DataFrame,
    feeds: DataFrame,
    home: StreamWorkspace,
    naming: NamingConvention = DEFAULT_NAMING,
) -> StreamingQuery:
    """Maintain the most recent upload of each feed's latest dated drop in ``home.table().latest()``."""

    def merge_latest_drops(
        previous_drops: DataFrame | None, batch_df: DataFrame
    ) -> DataFrame:
        latest_uploads = get_latest_uploads(
            union_by_name([batch_df, previous_drops]).select(*_UPLOAD_COLUMNS)
        )
        drops = find_drops(latest_uploads, feeds, naming).dropna(subset="drop_date")
        latest_drop = F.min(
            F.struct(*latest_first_order(), "drop_date", *_UPLOAD_COLUMNS[1:])
        ).alias("best")
        return (
            drops.groupBy("feed")
            .agg(latest_drop)
            .select("feed", "best.*")
            .select("feed", "drop_date", *_UPLOAD_COLUMNS)
        )

    return home.fold(uploads, merge_latest_drops)


def start_upload_counts_stream(
    uploads: DataFrame, home: StreamWorkspace
) -> StreamingQuery:
    """Maintain upload, byte and empty-file totals per day and file type in ``home.table().latest()``.

    Uploads are deduplicated against previously seen ids, which are partitioned by upload week. A duplicate
    has the same upload day as its original, so a batch reads only the partitions for its own weeks.
    """
    seen_ids_table = DatePartitionedTable(
        home.spark,
        f"{home.folder}/seen",
        "upload_id bigint, upload_day date",
        F.col("upload_day"),
    )
    totals_table = home.table()
    file_type = (
        F.when(paths.is_workbook("path"), "xlsx")
        .when(paths.is_csv("path"), "csv")
        .otherwise("other")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_uploads = batch_df.select(
            "upload_id",
            F.to_date("uploaded_at").alias("upload_day"),
            file_type.alias("kind"),
            "size_bytes",
        )
        batch_uploads = materialize(batch_uploads.distinct())
        new_uploads = batch_uploads.join(
            seen_ids_table.read(seen_ids_table.periods(batch_uploads), before=batch_id),
            "upload_id",
            "anti",
        )
        batch_totals = new_uploads.groupBy("upload_day", "kind").agg(
            F.count("*").alias("upload_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_count"),
        )
        combined_totals = union_by_name(
            [batch_totals, totals_table.latest(before=batch_id)]
        )
        totals_table.write(
            combined_totals.groupBy("upload_day", "kind").agg(
                *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
            ),
            batch_id,
        )
        seen_ids_table.merge(
            batch_uploads.select("upload_id", "upload_day"),
            batch_id,
            DataFrame.distinct,
        )

    return home.start(uploads, process_batch)


def start_load_matching_stream(
    uploads: DataFrame,
    lines: DataFrame,
    feeds: DataFrame,
    home: StreamWorkspace,
    naming: NamingConvention = DEFAULT_NAMING,
) -> StreamingQuery:
    """Match each upload of a drop with the first load of that drop in the following 24 hours.

    Uploads and loads may arrive in either order. Each batch merges them into the weekly partitions of the
    events table and recomputes matches only for the affected drops. Read the results with `get_load_latency`.
    """
    events_table = DatePartitionedTable(
        home.spark, f"{home.folder}/events", _EVENT_SCHEMA, F.to_date("at")
    )
    matches_table = _get_matches_table(home)
    stream = union_by_name(
        [
            uploads.select("upload_id", "path", F.col("uploaded_at").alias("at")),
            lines.select(*DROP_KEY, F.col("arrived_at").alias("at")),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        distinct_rows = materialize(batch_df.distinct())
        is_upload = F.col("upload_id").isNotNull()
        drops = find_drops(
            distinct_rows.filter(is_upload).drop(*DROP_KEY), feeds, naming
        ).dropna(subset="drop_date")
        batch_events = materialize(
            union_by_name([drops, distinct_rows.filter(~is_upload)]).select(
                "upload_id", *DROP_KEY, "at"
            )
        )
        stored_events = events_table.read(
            events_table.periods(batch_events, margin=1), before=batch_id
        )
        affected_events = materialize(
            batch_events.unionByName(
                lookup(
                    stored_events,
                    batch_events.select(*DROP_KEY).distinct(),
                    DROP_KEY,
                    "semi",
                )
            )
        )
        matches_table.merge(
            materialize(_match_next_loads(affected_events)),
            batch_id,
            _get_earliest_loads,
        )
        events_table.merge(batch_events, batch_id, DataFrame.distinct)

    return home.start(stream, process_batch)


def get_load_latency(home: StreamWorkspace) -> DataFrame:
    """Return each upload seen by `start_load_matching_stream` with its load time and latency, or nulls if unmatched."""
    latency = F.timestamp_diff("SECOND", "at", "loaded_at").alias("wait_seconds")
    return (
        _get_matches_table(home)
        .read()
        .select("upload_id", *DROP_KEY, "loaded_at", latency)
    )


def _get_matches_table(home: StreamWorkspace) -> DatePartitionedTable:
    return DatePartitionedTable(
        home.spark,
        f"{home.folder}/matches",
        f"{_EVENT_SCHEMA}, loaded_at timestamp_ntz",
        F.to_date("at"),
    )


def _get_earliest_loads(matches: DataFrame) -> DataFrame:
    return matches.groupBy("upload_id", *DROP_KEY, "at").agg(
        F.min("loaded_at").alias("loaded_at")
    )


def _match_next_loads(events: DataFrame) -> DataFrame:
    """Perform a forward as-of join from uploads to loads without generating every upload-load pair.

    The window is partitioned by drop and hour and scanned in reverse time order. To match across partition
    boundaries, each hour also receives the first load of every later hour within the load window.
    """
    hour_bucket = F.timestamp_diff(
        "HOUR", F.lit("0001-01-01").cast("timestamp_ntz"), "at"
    ).alias("hour")
    event_times = events.groupBy(*DROP_KEY, "at").agg(
        F.min(F.when(F.col("upload_id").isNull(), F.col("at"))).alias("load")
    )
    bucketed_times = event_times.select("*", hour_bucket)
    first_hourly_loads = (
        bucketed_times.dropna(subset="load")
        .groupBy(*DROP_KEY, "hour")
        .agg(F.min("load").alias("load"))
    )
    lookahead_loads = first_hourly_loads.withColumn(
        "hour",
        F.explode(F.sequence(F.col("hour") - _LOAD_WINDOW_HOURS, F.col("hour") - 1)),
    )
    descending_window = Window.partitionBy(*DROP_KEY, "hour").orderBy(
        F.desc_nulls_first("at")
    )
    next_loads = (
        union_by_name([bucketed_times, lookahead_loads])
        .withColumn("load", F.min("load").over(descending_window))
        .dropna(subset="at")
    )
    in_load_window = F.col("load") <= F.timestamp_add(
        "HOUR", F.lit(_LOAD_WINDOW_HOURS), "at"
    )
    matched_loads = materialize(
        next_loads.filter(in_load_window).select(
            *DROP_KEY, "at", F.col("load").alias("loaded_at")
        )
    )
    return lookup(
        events.dropna(subset="upload_id"), matched_loads, [*DROP_KEY, "at"], "left"
    )
