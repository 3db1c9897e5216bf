"""Backfill all landed drops, not just the latest, into a standardised history table partitioned by date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.columns import quoted_col
from kilowatch.jobs.intake import MISSING_DATE_REASON, report_failures
from kilowatch.jobs.settings import Outputs, Settings
from kilowatch.operators.conform import (
    STANDARD_COLUMNS,
    select_standard_columns,
    standardize,
)
from kilowatch.operators.drops import find_drops, flag_superseded_drops
from kilowatch.operators.joins import lookup
from kilowatch.operators.tariffs import DROP_KEY
from kilowatch.profile import STANDARD_END, STANDARD_NAMES
from kilowatch.sources import catalog, filesystem, sheets, sinks
from kilowatch.sources.sheets import Sheets
from kilowatch.workspace import materialize, stage

FIXED_COLUMNS = (*DROP_KEY, *map(str.lower, STANDARD_COLUMNS))


def backfill_history(
    spark: SparkSession,
    landing: str,
    output_root: str,
    since: date = date.min,
    until: date = date.max,
    settings: Settings | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load one drop per feed and day, from ``since`` to ``until``, into the history table.

    The schema is `FIXED_COLUMNS` plus, as strings, every extra column found in a non-empty file. Names
    are lower-cased, and an extra column whose name collides gets a ``_`` suffix. Partitions outside the
    range are not rewritten, so they lack columns added later. The catalog ``table``, if given, reads
    those columns as null; it is partitioned by date and has row count statistics.

    Reloading a drop replaces only its own lines. Undated and unreadable files are quarantined without
    affecting the rest of the load. Returns one row per drop file, with its outcome.
    """
    settings = settings or Settings.default(spark)
    outputs = Outputs.apart_from(spark, landing, output_root)
    folder = settings.landing_folder(spark, landing)
    in_range = F.coalesce(
        F.col("drop_date").between(since.isoformat(), until.isoformat()), F.lit(True)
    )
    drops = materialize(
        flag_superseded_drops(
            find_drops(folder.paths(), settings.feeds, settings.naming).filter(in_range)
        )
    )
    parsed = Sheets.staged(
        settings.read(folder, drops.filter(F.col("outcome") == "ok"))
    ).within_column_limit()

    outcome = F.when(F.col("problem").isNotNull(), "unreadable").when(
        F.col("outcome") == "ok", "loaded"
    )
    # A checkpoint would retain the drop filename constraints, and every join on path would re-evaluate them per line.
    files = stage(
        drops.join(parsed.files.drop("header"), "path", "left").withColumn(
            "outcome", outcome.otherwise(F.col("outcome"))
        )
    )
    loaded_files = files.filter(F.col("outcome") == "loaded").select("path", *DROP_KEY)
    lines = stage(
        standardize(
            lookup(parsed.lines, loaded_files, "path", hashed=True),
            settings.aliases,
            hashed=True,
        )
    )
    written_days = _overwrite_feed_days(
        _with_extra_columns(lines), loaded_files.drop("path"), outputs.history
    )
    if table:
        catalog.extend_table(
            spark,
            table,
            outputs.history,
            select_standard_columns(lines, *DROP_KEY).schema,
            "drop_date",
            written_days,
        )
    _update_quarantine(files, outputs.file_quarantine)
    return (
        files.drop("problem")
        .join(_summarize_files(lines, settings.aliases), "path", "left")
        .fillna(0)
    )


def find_first_day_with_data(
    spark: SparkSession, landing: str, settings: Settings
) -> date | None:
    """Return the earliest drop date with lines to load, or None. Dates are scanned in batches that double in size."""
    folder = settings.landing_folder(spark, landing)
    valid_drops = materialize(
        flag_superseded_drops(
            find_drops(folder.paths(), settings.feeds, settings.naming)
        ).filter(F.col("outcome") == "ok")
    )
    days, offset = sorted(_days(valid_drops)), 0
    while batch := days[offset : 2 * offset + 1]:
        parsed = Sheets.staged(
            settings.read(
                folder,
                valid_drops.filter(F.col("drop_date").between(batch[0], batch[-1])),
            ),
            layout=(),
        )
        if (
            first_day := valid_drops.join(
                parsed.lines.select("path").distinct(), "path"
            )
            .agg(F.min("drop_date"))
            .first()[0]
        ):
            return first_day
        offset += len(batch)
    return None


def describe_history(spark: SparkSession, table: str) -> DataFrame:
    """Profile the history table, returning line, non-null and distinct counts per drop date and column.

    This shows when a column was first or last delivered. ``table_rows`` comes from the catalog statistics.
    """
    history = catalog.scan_table(spark, table)
    column_types = {
        name: dtype for name, dtype in history.dtypes if name not in DROP_KEY
    }
    unpivoted = history.select(
        "drop_date",
        F.posexplode(
            F.array(*(quoted_col(name).cast("string") for name in column_types))
        ).alias("place", "value"),
    )
    column_stats = (
        unpivoted.dropna()
        .groupBy("drop_date", "place")
        .agg(
            F.count("*").alias("filled_count"),
            F.count_distinct("value").alias("distinct_count"),
        )
    )

    days = spark.range(1).select(
        F.explode(
            F.lit(catalog.list_partition_values(spark, table)).cast("array<date>")
        ).alias("drop_date")
    )
    daily_counts = days.join(
        history.groupBy("drop_date").agg(F.count("*").alias("line_count")),
        "drop_date",
        "left",
    )
    day_columns = daily_counts.select(
        "*",
        F.posexplode(F.lit([list(column) for column in column_types.items()])).alias(
            "place", "column"
        ),
    )
    return (
        day_columns.join(column_stats, ["drop_date", "place"], "left")
        .fillna(0)
        .select(
            "drop_date",
            F.col("column")[0].alias("column_name"),
            F.col("column")[1].alias("data_type"),
            "line_count",
            "filled_count",
            "distinct_count",
            F.lit(catalog.get_catalog_row_count(spark, table))
            .cast("long")
            .alias("table_rows"),
        )
    )


def _summarize_files(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each file's line count, unknown-supplier count and validity range. Each supplier name is looked up once per file."""
    supplier_col = STANDARD_NAMES["proveedor"]
    supplier_stats = lines.groupBy("path", supplier_col).agg(
        F.count("*").alias("line_count"),
        F.min(STANDARD_NAMES["inicio_tarifa"]).alias("first_start"),
        F.max(STANDARD_END).alias("last_end"),
    )
    return (
        lookup(
            materialize(supplier_stats),
            aliases.toDF(supplier_col, "known"),
            supplier_col,
            "left",
        )
        .groupBy("path")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum(F.when(F.col("known").isNull(), F.col("line_count"))).alias(
                "unknown_suppliers"
            ),
            F.min("first_start").alias("first_start"),
            F.max("last_end").alias("last_end"),
        )
    )


def _with_extra_columns(lines: DataFrame) -> DataFrame:
    """Select `FIXED_COLUMNS` plus one column for each non-tariff header in the source files."""
    headers = materialize(
        lines.select("other_names")
        .distinct()
        .withColumn("stored_names", sheets.apart_from("other_names", FIXED_COLUMNS))
    )
    extra_columns = sorted(
        row[0] for row in headers.select(F.explode("stored_names")).distinct().collect()
    )
    renamed = lookup(lines, headers, "other_names").withColumn(
        "other_names", F.col("stored_names")
    )
    return renamed.select(*FIXED_COLUMNS, *map(sheets.get_cell, extra_columns))


def _overwrite_feed_days(lines: DataFrame, drops: DataFrame, history: str) -> set[str]:
    """Overwrite the date partitions of ``drops``, preserving other feeds' lines, and return those dates.

    The table is partitioned by date only: also partitioning by feed would produce many small files.
    """
    spark, days = lines.sparkSession, _days(drops)
    existing_days = days & {
        name.removeprefix("drop_date=")
        for name in filesystem.list_child_names(spark, history)
    }
    if existing_days:
        with filesystem.limit_listing_parallelism(spark):
            existing_lines = spark.read.options(
                mergeSchema=True, basePath=history
            ).parquet(*(f"{history}/drop_date={day}" for day in existing_days))
        retained_lines = lookup(
            existing_lines.select(*DROP_KEY, F.struct("*").alias("line")),
            drops,
            DROP_KEY,
            "anti",
        ).select("line.*")
        lines = lines.unionByName(stage(retained_lines), allowMissingColumns=True)
    writer = (
        lines.hint("rebalance", "drop_date")
        .sortWithinPartitions("drop_date", "feed")
        .write.partitionBy("drop_date")
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        history
    )
    # Dynamic partition overwrite skips partitions with no remaining lines, so clear those explicitly.
    for day in sorted(existing_days - _days(lines) if existing_days else ()):
        sinks.write_snapshot(
            lines.drop("drop_date").limit(0), f"{history}/drop_date={day}"
        )
    return days


def _days(df: DataFrame) -> set[str]:
    return {
        row[0]
        for row in df.select(F.col("drop_date").cast("string")).distinct().collect()
    }


def _update_quarantine(files: DataFrame, quarantine_path: str) -> None:
    """Record undated and unreadable files. Existing entries are kept unless this load reprocessed their file."""
    spark = files.sparkSession
    bad_files = files.filter(F.col("outcome").isin("undated", "unreadable"))
    report_failures(
        bad_files.withColumn(
            "reason", F.coalesce("problem", F.lit(MISSING_DATE_REASON))
        ),
        quarantine_path,
        strict=False,
    )
    if filesystem.exists(spark, quarantine_path):
        bad_files = materialize(
            bad_files.unionByName(
                spark.read.schema(bad_files.schema)
                .parquet(quarantine_path)
                .join(files, "path", "anti")
            )
        )
    sinks.write_snapshot(bad_files, quarantine_path)
