"""Streaming jobs that process tariff lines as they arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch.operators.conform import standardize, union_by_name
from kilowatch.operators.freshness import expiry_counts, status_code
from kilowatch.operators.ranking import aggregate_by
from kilowatch.operators.suppliers import filter_unmapped_rows
from kilowatch.operators.tariffs import DROP_KEY, with_end_date
from kilowatch.streaming.runner import StreamWorkspace

_COUNT_COLUMNS = ("line_count", "expired_count", "undated_count")


def start_history_stream(
    lines: DataFrame, aliases: DataFrame, workspace: StreamWorkspace
) -> StreamingQuery:
    """Standardize every line and append it exactly once to ``workspace.history().all()``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        workspace.history().append(standardize(batch, aliases), batch_id)

    return workspace.start(lines, process_batch)


def start_verdicts_stream(
    lines: DataFrame, as_of: date, workspace: StreamWorkspace
) -> StreamingQuery:
    """Maintain each feed's expiry status in ``workspace.table().latest()``.

    Additional lines from the latest drop increment its counts, a newer drop resets them and an older
    drop is ignored. The counts are valid for a single ``as_of`` date; each date needs its own workspace.
    """

    def merge_batch(state: DataFrame | None, batch: DataFrame) -> DataFrame:
        end_date_counts = with_end_date(batch.groupBy(*DROP_KEY, "fin_tarifa").count())
        batch_stats = end_date_counts.groupBy(*DROP_KEY).agg(
            *expiry_counts("end_date", as_of, F.col("count")),
            F.min(F.when(F.col("end_date") > as_of, F.col("end_date"))).alias(
                "next_expiry"
            ),
        )
        drop_stats = (
            union_by_name([batch_stats, state])
            .groupBy(*DROP_KEY)
            .agg(
                *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
                F.min("next_expiry").alias("next_expiry"),
            )
        )
        latest_drops = drop_stats.groupBy("feed").agg(
            F.max(F.struct("drop_date", *_COUNT_COLUMNS, "next_expiry")).alias("newest")
        )
        return latest_drops.select("feed", "newest.*").select("*", status_code())

    return workspace.fold(lines, merge_batch)


def start_new_suppliers_stream(
    lines: DataFrame, aliases: DataFrame, workspace: StreamWorkspace
) -> StreamingQuery:
    """Maintain a deduplicated list of each feed's unmapped supplier names in ``workspace.table().latest()``.

    Each row references the line with the earliest arrival time, even if lines are processed out of order.
    """

    def merge_batch(state: DataFrame | None, batch: DataFrame) -> DataFrame:
        occurrence_columns = ["first_seen_at", "line_id", "drop_date"]
        supplier_lines = batch.dropna(subset="proveedor").withColumnRenamed(
            "arrived_at", "first_seen_at"
        )
        unmapped = filter_unmapped_rows(
            supplier_lines.select("feed", "proveedor", *occurrence_columns), aliases
        )
        first_occurrences = aggregate_by(
            union_by_name([unmapped, state]),
            ["feed", "proveedor"],
            F.min(F.struct(*occurrence_columns)).alias("first"),
        )
        return first_occurrences.select(
            "feed",
            "proveedor",
            "first.line_id",
            "first.drop_date",
            "first.first_seen_at",
        )

    return workspace.fold(lines, merge_batch)
