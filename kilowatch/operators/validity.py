"""Date coverage of tariff validity periods. Start and end dates are both inclusive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.columns import with_columns_once
from kilowatch.functions.dates import parse_us_date
from kilowatch.operators.ranking import max_per_group
from kilowatch.operators.tariffs import tariff_window, periods
from kilowatch.profile import PRICE_COLUMNS, TARIFF_KEY
from kilowatch.workspace import materialize


def get_effective_periods(
    lines: DataFrame,
    dates: Sequence[date],
    price_columns: Sequence[str] = PRICE_COLUMNS,
) -> DataFrame:
    """Return, for each tariff and each of ``dates``, the latest-starting period that covers the date."""
    covered_dates = F.filter(
        F.lit(list(dates)),
        lambda day: day.between(F.col("start_date"), F.col("end_date")),
    )
    candidates = periods(lines, price_columns).withColumn(
        "on_date", F.explode(covered_dates)
    )
    effective_periods = max_per_group(
        candidates,
        [*TARIFF_KEY, "on_date"],
        ["start_date", "line_id", "end_date", *price_columns],
    )
    return effective_periods.select(
        "line_id", "on_date", *TARIFF_KEY, "start_date", "end_date", *price_columns
    )


def find_gaps(lines: DataFrame) -> DataFrame:
    """Return the uncovered date ranges between each tariff's first and last covered day."""
    preceding_window = tariff_window("start_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    coverage = periods(lines).withColumn(
        "covered_until", F.max("end_date").over(preceding_window)
    )
    gap_days = F.datediff("start_date", "covered_until") - 1
    return coverage.filter(gap_days > 0).select(
        *TARIFF_KEY,
        F.date_add("covered_until", 1).alias("gap_start"),
        F.date_sub("start_date", 1).alias("gap_end"),
        gap_days.alias("gap_days"),
    )


def find_overlaps(lines: DataFrame) -> DataFrame:
    """Return each pair of overlapping periods within a tariff, and whether their prices match.

    With periods numbered by start date, each overlaps the following ones up to the last that starts on
    or before its end date. A sweep line over start and end events finds that number, so non-overlapping
    pairs are never generated.
    """
    period = F.struct(
        "line_id", "start_date", "end_date", F.struct(*PRICE_COLUMNS).alias("prices")
    ).alias("period")
    events = periods(lines, PRICE_COLUMNS).select(
        *TARIFF_KEY,
        period,
        F.posexplode(F.array("start_date", "end_date")).alias("is_end", "day"),
    )
    sweep_window = tariff_window("day", "is_end")
    running_counts = events.withColumns(
        {
            "started": F.count_if(F.col("is_end") == 0).over(sweep_window),
            "tariff_id": F.first("period.line_id").over(sweep_window),
        }
    )
    numbered = materialize(
        running_counts.groupBy(*TARIFF_KEY, "tariff_id", "period")
        .agg(F.min("started").alias("number"), F.max("started").alias("reach"))
        .select("feed", "tariff_id", "period", "number", "reach")
    )
    earlier = numbered.filter(F.col("reach") > F.col("number")).select(
        "feed",
        "tariff_id",
        F.col("period").alias("earlier"),
        F.explode(F.sequence(F.col("number") + 1, "reach")).alias("number"),
    )
    later = numbered.select("tariff_id", "number", F.col("period").alias("later"))
    return earlier.join(later.hint("merge"), ["tariff_id", "number"]).select(
        F.col("earlier.line_id").alias("earlier_line_id"),
        F.col("later.line_id").alias("later_line_id"),
        "feed",
        F.col("later.start_date").alias("overlap_start"),
        F.least("earlier.end_date", "later.end_date").alias("overlap_end"),
        (F.col("earlier.prices") == F.col("later.prices")).alias("same_prices"),
    )


def compute_renewal_lag(lines: DataFrame) -> DataFrame:
    """Summarize, per supplier, the days between a renewal's start date and its first arrival in the archive.

    The exact median stores one counter per distinct lag rather than every value.
    """
    dated_lines = with_columns_once(
        lines, {"start_date": parse_us_date("inicio_tarifa")}
    ).dropna(subset="start_date")
    first_arrivals = dated_lines.groupBy(*TARIFF_KEY, "start_date").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    renewals = first_arrivals.withColumn(
        "number", F.row_number().over(tariff_window("start_date"))
    ).filter(F.col("number") > 1)
    lag_days = F.datediff(F.to_date("arrived_at"), "start_date")
    return renewals.groupBy("feed", "proveedor").agg(
        F.count("*").alias("renewal_count"),
        F.count_if(lag_days > 0).alias("late_count"),
        F.median(lag_days).alias("median_lag_days"),
        F.max(lag_days).alias("max_lag_days"),
    )
