"""Queries for energy prices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kilowatch.operators import bands, prices
from kilowatch.operators.tariffs import get_current_lines
from kilowatch.plans import ARCHIVE_END, ARCHIVE_START
from kilowatch.sources.tables import Archive


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change between consecutive periods of a tariff."""
    return prices.find_price_changes(Archive(spark, data_dir).spread("rate_lines"))


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices that a later drop corrected for the same period, with the days already billed at the old price."""
    return prices.find_price_corrections(Archive(spark, data_dir).spread("rate_lines"))


def monthly_prices(
    spark: SparkSession,
    data_dir: str,
    first: date = ARCHIVE_START,
    last: date = ARCHIVE_END,
) -> DataFrame:
    """Compute the mean price per country, charge type and month, weighted by days of validity."""
    return prices.compute_monthly_prices(
        Archive(spark, data_dir).spread("rate_lines"), first, last
    )


def chained_price_index(
    spark: SparkSession,
    data_dir: str,
    first: date = ARCHIVE_START,
    last: date = ARCHIVE_END,
) -> DataFrame:
    """Compute a monthly price index per feed, chained so that added or removed tariffs do not distort it."""
    return prices.compute_chained_index(
        Archive(spark, data_dir).spread("rate_lines"), first, last
    )


def cheapest_suppliers(
    spark: SparkSession, data_dir: str, as_of: date = ARCHIVE_END
) -> DataFrame:
    """Return the three cheapest suppliers per country, category, charge type and consumption band."""
    archive = Archive(spark, data_dir)
    return prices.find_cheapest_suppliers(
        get_current_lines(archive.read("rate_lines")),
        archive.read("supplier_aliases"),
        as_of,
    )


def monthly_bills(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ARCHIVE_END,
    consumptions: Sequence[int] = (100, 400, 2000),
) -> DataFrame:
    """Compute the monthly bill per supplier and category for each of ``consumptions`` (kWh), using banded pricing."""
    return bands.compute_monthly_bills(
        get_current_lines(Archive(spark, data_dir).read("rate_lines")),
        as_of,
        consumptions,
    )


def band_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundaries at which the current consumption bands have gaps or overlaps."""
    return bands.find_band_discontinuities(
        get_current_lines(Archive(spark, data_dir).read("rate_lines"))
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices that are off by an order of magnitude, e.g. from a misplaced decimal point or the wrong currency."""
    return prices.find_price_outliers(Archive(spark, data_dir).spread("rate_lines"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per country and month."""
    return prices.estimate_price_quantiles(
        Archive(spark, data_dir).spread("rate_lines")
    )
