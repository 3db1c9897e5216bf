"""Track tariff changes across drops, since overwritten snapshots retain no history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.dates import parse_us_date
from kilowatch.operators.conform import union_by_name
from kilowatch.operators.grouping import within_groups
from kilowatch.operators.joins import lookup
from kilowatch.operators.ranking import aggregate_by
from kilowatch.operators.tariffs import (
    DROP_KEY,
    SUPPLIER_KEY,
    get_current_lines,
    build_drop_sequence,
    tariff_window,
    get_tariff_records_per_drop,
    with_end_date,
    with_prices,
)
from kilowatch.profile import PRICE_COLUMNS, TARIFF_KEY
from kilowatch.workspace import materialize

_STATE_COLUMNS = ("start_date", "end_date", *PRICE_COLUMNS)
_MASTER_COLUMNS = (*TARIFF_KEY, "line_id", *_STATE_COLUMNS, "first_drop", "last_drop")


def arrived_before(cutoff: datetime, column: str = "arrived_at") -> Column:
    """Test whether ``column`` precedes the UTC ``cutoff``. A string literal avoids local time zone conversion."""
    return F.col(column) < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def snapshot_at(lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the point-in-time snapshot just before ``cutoff``, ignoring later arrivals."""
    return get_current_lines(lines.filter(arrived_before(cutoff)))


def diff_latest_drops(lines: DataFrame) -> DataFrame:
    """Return the tariffs added, removed, renewed or amended between each feed's two latest drops."""
    latest_drops = build_drop_sequence(lines).filter(
        F.col("next_drop").isNull() & F.col("previous_drop").isNotNull()
    )
    compared_drops = latest_drops.select(
        "feed",
        F.posexplode(F.array("previous_drop", "drop_date")).alias(
            "is_new", "drop_date"
        ),
    )
    records = lookup(
        get_tariff_records_per_drop(lookup(lines, compared_drops, DROP_KEY, "semi")),
        compared_drops,
        DROP_KEY,
    )
    old, new = (
        F.max(F.when(F.col("is_new") == is_new, F.struct("line_id", *_STATE_COLUMNS)))
        for is_new in (0, 1)
    )
    pairs = aggregate_by(records, TARIFF_KEY, old.alias("old"), new.alias("new"))

    def has_changed(*columns: str) -> Column:
        return F.struct(*[f"old.{name}" for name in columns]) != F.struct(
            *[f"new.{name}" for name in columns]
        )

    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(has_changed("start_date"), "renewed")
        .when(has_changed(*_STATE_COLUMNS), "amended")
    )
    return pairs.select(
        *TARIFF_KEY,
        change_type.alias("change"),
        F.col("old.line_id").alias("old_line_id"),
        F.col("new.line_id").alias("new_line_id"),
        F.col("old.precio_kwh").alias("old_kwh"),
        F.col("new.precio_kwh").alias("new_kwh"),
    ).dropna(subset="change")


def versions(lines: DataFrame) -> DataFrame:
    """Build SCD Type 2 tariff history, with one version per run of consecutive drops with equal dates and prices.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for a version that is still current.
    """
    drops = build_drop_sequence(lines)
    # Join while the lines are still clustered by drop to keep any shuffle small.
    sequenced_lines = lookup(lines, drops.drop("count"), DROP_KEY, sizes=drops)
    return within_groups(sequenced_lines, SUPPLIER_KEY, _build_versions, counted=lines)


def _build_versions(sequenced_lines: DataFrame) -> DataFrame:
    records = get_tariff_records_per_drop(
        sequenced_lines, ["previous_drop", "next_drop"]
    ).withColumn("state", F.struct(*_STATE_COLUMNS))
    window = tariff_window("drop_date")
    is_same_version = (F.lag("drop_date").over(window) == F.col("previous_drop")) & (
        F.lag("state").over(window) == F.col("state")
    )
    versioned_records = records.withColumn(
        "opens", F.when(is_same_version, 0).otherwise(1)
    ).withColumn("version", F.sum("opens").over(window).cast("int"))
    tariff_versions = versioned_records.groupBy(
        *TARIFF_KEY, "version", *_STATE_COLUMNS
    ).agg(
        F.min_by("line_id", "drop_date").alias("line_id"),
        F.min("drop_date").alias("valid_from"),
        F.max_by("next_drop", "drop_date").alias("valid_to"),
        F.count("*").alias("drop_count"),
    )
    return tariff_versions.select(
        "line_id",
        *TARIFF_KEY,
        "version",
        "valid_from",
        "valid_to",
        "drop_count",
        *_STATE_COLUMNS,
    )


def merge_master(master: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Upsert ``lines`` into ``master``, returning the latest record for every tariff ever listed.

    Each row retains its ordering columns, so late, out-of-order and duplicate lines are handled
    correctly. ``listed`` indicates whether the tariff is still in its feed's latest drop.
    """
    updates = lines.withColumns(
        {
            "start_date": parse_us_date("inicio_tarifa"),
            "first_drop": F.col("drop_date"),
            "last_drop": F.col("drop_date"),
        }
    )
    merged = with_prices(with_end_date(_latest(updates, "fin_tarifa"))).select(
        *_MASTER_COLUMNS
    )
    if master is not None:
        merged = _latest(union_by_name([master, merged]), "end_date").select(
            *_MASTER_COLUMNS
        )
    merged = materialize(merged)
    latest_drops = merged.groupBy("feed").agg(F.max("last_drop").alias("newest_drop"))
    return (
        lookup(merged, latest_drops, "feed")
        .withColumn("listed", F.col("last_drop") == F.col("newest_drop"))
        .drop("newest_drop")
    )


def _latest(df: DataFrame, end_col: str) -> DataFrame:
    latest_record = F.max(
        F.struct("last_drop", "start_date", "line_id", end_col, *PRICE_COLUMNS)
    ).alias("winner")
    return aggregate_by(
        df, TARIFF_KEY, latest_record, F.min("first_drop").alias("first_drop")
    ).select("*", "winner.*")
