"""Queries for current tariffs that have expired or are about to expire."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from kilowatch.jobs.check import check_days
from kilowatch.jobs.settings import Outputs, new_run_id
from kilowatch.operators import freshness
from kilowatch.operators.conform import select_standard_columns, standardize
from kilowatch.operators.tariffs import get_current_lines
from kilowatch.plans import ARCHIVE_END, ARCHIVE_START
from kilowatch.plans.landing import temporary_table
from kilowatch.profile import STANDARD_END
from kilowatch.sources import sinks
from kilowatch.sources.catalog import register_table
from kilowatch.sources.tables import Archive
from kilowatch.workspace import materialize, make_scratch_path

_QUARTER = timedelta(days=91)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_lines(Archive(spark, data_dir).read("rate_lines"))


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(
        _current(spark, data_dir), Archive(spark, data_dir).read("supplier_aliases")
    )


def expired_rates(
    spark: SparkSession, data_dir: str, as_of: date = ARCHIVE_END
) -> DataFrame:
    """Export and return the expired lines of each feed's latest drop, in the standard schema."""
    rates = select_standard_columns(_standardized(spark, data_dir), "line_id", "feed")
    expired = materialize(freshness.filter_expired(rates, STANDARD_END, as_of))
    sinks.export_result(
        expired, Outputs(make_scratch_path(spark, "expired")).exports, new_run_id()
    )
    return expired


def check_freshness(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (date(2019, 12, 31), ARCHIVE_END),
) -> DataFrame:
    """Publish the current lines as a catalog table and return its freshness check result for each of ``days``."""
    outputs = Outputs(make_scratch_path(spark, "check"))
    sinks.write_snapshot(_standardized(spark, data_dir), outputs.standardized)
    with temporary_table(spark) as table:
        register_table(spark, table, outputs.standardized)
        return check_days(spark, table, outputs.root, days).drop("payload")


def expired_sample(
    spark: SparkSession, data_dir: str, as_of: date = ARCHIVE_END
) -> DataFrame:
    """Return the longest-expired current lines, up to the alert sample size, with the exact total count."""
    return freshness.get_longest_expired(_current(spark, data_dir), as_of)


def write_feed_alerts(
    spark: SparkSession, data_dir: str, as_of: date = ARCHIVE_END
) -> DataFrame:
    """Write one JSON alert to an outbox for each feed with expired lines and return the stored alerts."""
    alerts = freshness.build_feed_alerts(_current(spark, data_dir), as_of)
    return sinks.write_alerts(
        alerts, Outputs(make_scratch_path(spark, "alerts")).outbox, new_run_id()
    )


def replay_daily_checks(
    spark: SparkSession,
    data_dir: str,
    first: date = ARCHIVE_START,
    last: date = ARCHIVE_END,
) -> DataFrame:
    """Return the result the daily check would have produced on each day from ``first`` to ``last``."""
    return freshness.replay_checks(
        Archive(spark, data_dir).read("rate_lines"), first, last
    )


def stale_episodes(
    spark: SparkSession, data_dir: str, as_of: date = ARCHIVE_END
) -> DataFrame:
    """Return each period of consecutive days on which a feed triggered the alert, and whether it is ongoing."""
    return freshness.find_stale_episodes(
        Archive(spark, data_dir).read("rate_lines"), as_of
    )


def unrenewed_tariffs(
    spark: SparkSession, data_dir: str, as_of: date = ARCHIVE_END
) -> DataFrame:
    """Return expired tariffs that have no later validity period in the current list."""
    return freshness.find_unrenewed_tariffs(_current(spark, data_dir), as_of)


def expiry_rollup(
    spark: SparkSession, data_dir: str, as_of: date = ARCHIVE_END
) -> DataFrame:
    """Count expired and undated current lines by country and supplier, with subtotals."""
    return freshness.build_expiry_rollup(
        _current(spark, data_dir),
        Archive(spark, data_dir).read("supplier_aliases"),
        as_of,
    )


def expiry_calendar(
    spark: SparkSession, data_dir: str, as_of: date = ARCHIVE_END
) -> DataFrame:
    """Count expiring tariffs per feed and day over the 91 days after ``as_of``."""
    return freshness.build_expiry_calendar(
        _current(spark, data_dir), as_of + timedelta(days=1), as_of + _QUARTER
    )
