"""Check the published table for expired tariffs."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.dates import resolve_as_of
from kilowatch.jobs.settings import Outputs, new_run_id
from kilowatch.operators import freshness
from kilowatch.operators.conform import MissingColumnsError, union_by_name
from kilowatch.profile import STANDARD_END
from kilowatch.sources import sinks
from kilowatch.sources.catalog import count_rows_from_footers, scan_table
from kilowatch.workspace import stage, temporary_results

_COUNT_COLUMNS = ("line_count", "expired_count", "undated_count")


def check_table(
    spark: SparkSession,
    table: str,
    output_root: str,
    as_of: date | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Check a catalog table for tariffs that have expired by ``as_of`` (default: today).

    Exports all expired rows and, if there are any, writes one alert to the outbox. Returns one row
    with the status, the counts and the JSON ``payload``. A missing table, a missing end date column
    or a failed query raises rather than being reported as "up to date".

    A published snapshot's line count comes from its Parquet footers. Its files are sorted by end date,
    so data skipping limits the single scan to little more than the expired and undated lines.
    """
    rates, line_count = _read_published_table(spark, table)
    return check_lines(rates, output_root, as_of, run_id, line_count)


def check_days(
    spark: SparkSession,
    table: str,
    output_root: str,
    days: Iterable[date],
    run_id: str | None = None,
) -> DataFrame:
    """Run the `check_table` check for several days in a single scan, for example to catch up after an outage.

    All checks use the table's current contents. Each distinct day gets its own row, export and alert, under
    the run id suffixed with ``-yyyy-MM-dd``.
    """
    run_id = run_id or new_run_id()
    runs = {day: f"{run_id}-{day}" for day in sorted(map(resolve_as_of, days))}
    if not runs:
        raise ValueError("There is no day to check")
    rates, line_count = _read_published_table(spark, table)
    return _run_expiry_checks(rates, Outputs(output_root), runs, line_count)


def check_lines(
    rates: DataFrame,
    output_root: str,
    as_of: date | None = None,
    run_id: str | None = None,
    line_count: int | None = None,
) -> DataFrame:
    """Run the `check_table` check on any DataFrame of standardised lines, in a single scan.

    Counts are collected as observed metrics before filtering, and only expired lines are staged for the
    export and the alert, so all three are consistent. If ``line_count`` is given, unexpired lines do not
    need to be counted and the scan may skip them.
    """
    return _run_expiry_checks(
        rates,
        Outputs(output_root),
        {resolve_as_of(as_of): run_id or new_run_id()},
        line_count,
    )


def _read_published_table(
    spark: SparkSession, table: str
) -> tuple[DataFrame, int | None]:
    """Return the table's lines and their count from the Parquet footers (None if unavailable)."""
    rates = scan_table(spark, table)
    if STANDARD_END not in map(str.upper, rates.columns):
        raise MissingColumnsError(
            f"{table} has no {STANDARD_END}: no file has the column fin_tarifa"
        )
    count_df = count_rows_from_footers(spark, table)
    return rates, None if count_df is None else count_df.first()["count"]


def _run_expiry_checks(
    rates: DataFrame, outputs: Outputs, runs: Mapping[date, str], line_count: int | None
) -> DataFrame:
    """Check each date in ``runs``. Rows expired by the latest date cover all earlier dates, so they are staged once and reused."""
    spark = rates.sparkSession
    end_date = F.col(STANDARD_END)
    latest_day = max(runs)
    observation = Observation()
    known_counts = {}
    if line_count is not None:
        rates = rates.filter((end_date <= latest_day) | end_date.isNull())
        known_counts = {"line_count": line_count}
    daily_metrics = [F.count_if(end_date <= day).alias(str(day)) for day in runs]
    observed_rates = rates.observe(
        observation, *freshness.expiry_counts(end_date, latest_day), *daily_metrics
    )
    results = []
    with temporary_results(spark):
        all_expired = stage(
            freshness.filter_expired(observed_rates, STANDARD_END, latest_day)
        )
        counts = observation.get | known_counts
        for day, run_id in runs.items():
            expired = freshness.filter_expired(all_expired, STANDARD_END, day)
            sinks.export_result(expired, outputs.exports, run_id)
            results.append(
                _build_check_result(
                    expired, day, counts | {"expired_count": counts[str(day)]}
                )
            )
            sinks.write_alerts(results[-1], outputs.outbox, run_id)
    return union_by_name(results)


def _build_check_result(
    expired: DataFrame, as_of: date, counts: Mapping[str, int]
) -> DataFrame:
    """Build the single-row check result, detached from the lineage of ``expired``."""
    sampled = freshness.build_alert_results(expired, STANDARD_END).withColumns(
        {name: F.lit(counts[name]).cast("long") for name in _COUNT_COLUMNS}
    )
    result = freshness.with_status(sampled, as_of).select(
        "as_of",
        "status_code",
        freshness.message(),
        *_COUNT_COLUMNS,
        F.size("results").cast("long").alias("result_count"),
        freshness.alert_payload("results"),
    )
    return expired.sparkSession.createDataFrame(result.toArrow(), result.schema)
