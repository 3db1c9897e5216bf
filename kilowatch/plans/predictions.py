"""Backtests that train each model on earlier archive data and compare its predictions with later actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.paths import is_csv, parse_filename_date
from kilowatch.models import (
    column_classifier,
    price_forecast,
    stale_feeds,
    supplier_matcher,
)
from kilowatch.operators.joins import lookup
from kilowatch.plans.landing import get_dated_drops
from kilowatch.sources import csv_files, sheets
from kilowatch.sources.tables import Archive
from kilowatch.workspace import materialize


def learn_supplier_matcher(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 10, 1)
) -> DataFrame:
    """Return the predicted and actual supplier code for each spelling reviewed on or after ``cutoff``."""
    archive = Archive(spark, data_dir)
    reviews = archive.read("spelling_reviews")
    train_reviews = reviews.filter(F.col("reviewed_on") < cutoff)
    test_reviews = reviews.filter(F.col("reviewed_on") >= cutoff)
    matches = materialize(
        supplier_matcher.match_spellings(
            test_reviews, archive.read("supplier_aliases"), train_reviews
        )
    )
    return lookup(
        test_reviews.select(
            "review_id", "spelling", F.col("short_name").alias("actual")
        ),
        matches,
        "spelling",
    )


def forecast_energy_prices(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Return the predicted and actual price of each tariff's first period on or after ``cutoff``."""
    return price_forecast.forecast_prices(
        Archive(spark, data_dir).spread("rate_lines"), cutoff
    )


def predict_stale_feeds(
    spark: SparkSession,
    data_dir: str,
    known_on: date = date(2024, 2, 10),
    target: date = date(2024, 3, 10),
) -> DataFrame:
    """Return each feed's probability of being stale on ``target``, predicted as of ``known_on``, and the actual outcome."""
    return stale_feeds.predict_stale(
        Archive(spark, data_dir).read("rate_lines"), known_on, target
    )


def classify_csv_columns(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 1)
) -> DataFrame:
    """Classify each column of the CSV drops dated on or after ``cutoff``, using only its values."""
    files = get_dated_drops(Archive(spark, data_dir)).filter(is_csv("path"))
    features = column_classifier.extract_column_features(
        sheets.parse_csv_rows(csv_files.parse_archived_files(files))
    )
    is_train = parse_filename_date("path") < cutoff
    return column_classifier.classify_columns(
        features.filter(is_train), features.filter(~is_train)
    )
