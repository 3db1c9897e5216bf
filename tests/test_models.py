"""Tests for the models on held-out data. Supplier names and their typos are synthetic."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kilowatch.models import stale_feeds
from kilowatch.models.price_forecast import forecast_prices
from kilowatch.models.stale_feeds import predict_stale
from kilowatch.plans import predictions
from kilowatch.profile import TARIFF_COLUMNS
from kilowatch.sources.tables import Archive
from tests.archives import make_csv, write_archive
from tests.brute_force import parse_us_date
from tests.compare import assert_same_rows, connect, collect_rows

NAMES = [
    "ALTAMIRA",
    "BUENAVISTA",
    "CHAPARRAL",
    "DORADILLO",
    "ESPERANZA",
    "FLORENCIA",
    "GUAYABAL",
    "HUMAHUACA",
]


def test_matcher_is_robust_to_typos_and_mislabeled_reviews(spark, tmp_path):
    def make_typo(name: str, position: int) -> str:
        return f"Electrica {name[:position]}{name[position + 1:]} SA"

    train_reviews = [
        (make_typo(name, position), name[:3])
        for name in NAMES
        for position in (1, 2, 3)
    ]
    train_reviews += [(f"Panaderia {i} SA", None) for i in range(20)] + [
        (make_typo("ALTAMIRA", 4), "BUE")
    ]
    holdout_reviews = [(make_typo(name, 6), name[:3]) for name in NAMES] + [
        ("  altamíra ", "ALT")
    ] * 2
    holdout_reviews += [("Panaderia Nueva SA", None), ("", None), ("?", None)]
    dated_reviews = [(*review, date(2023, 1, 1)) for review in train_reviews] + [
        (*review, date(2024, 1, 1)) for review in holdout_reviews
    ]
    archive_dir = write_archive(
        tmp_path,
        supplier_aliases=[
            {"full_name": f"ELECTRICA {name} S.A.", "short_name": name[:3]}
            for name in NAMES
        ],
        spelling_reviews=[
            {
                "review_id": review_id,
                "spelling": spelling,
                "short_name": "ZZZ" if reviewed_on.year > 2023 else code,
                "reviewed_on": reviewed_on,
            }
            for review_id, (spelling, code, reviewed_on) in enumerate(dated_reviews)
        ],
    )
    assert_same_rows(
        predictions.learn_supplier_matcher(spark, archive_dir).select(
            "spelling", "predicted"
        ),
        holdout_reviews,
    )


def test_matcher_handles_typo_in_long_word(spark, tmp_path):
    rng = random.Random(0)
    words = {f"W{i}": "".join(rng.choices("ABCDEFGHIJ", k=60)) for i in range(12)}
    train_reviews = [
        (word[:position] + word[position + 1 :], code, date(2023, 1, 1))
        for code, word in words.items()
        for position in (5, 25, 45)
    ]
    holdout_reviews = [
        (f"{word[:33]}Z{word[34:]}", code, date(2024, 1, 1))
        for code, word in words.items()
    ]
    archive_dir = write_archive(
        tmp_path,
        supplier_aliases=[
            {"full_name": word, "short_name": code} for code, word in words.items()
        ],
        spelling_reviews=[
            {
                "review_id": review_id,
                "spelling": spelling,
                "short_name": code,
                "reviewed_on": reviewed_on,
            }
            for review_id, (spelling, code, reviewed_on) in enumerate(
                train_reviews + holdout_reviews
            )
        ],
    )
    assert_same_rows(
        predictions.learn_supplier_matcher(spark, archive_dir).select(
            "spelling", "predicted"
        ),
        [row[:2] for row in holdout_reviews],
    )


def test_staleness_training_data_starts_at_first_arrival(spark, tmp_path, monkeypatch):
    arrivals = [datetime(2019, 1, 3), datetime(2024, 1, 3)]
    rows = [
        {
            "line_id": line_id,
            "feed": "bo",
            "drop_date": arrived_at.date(),
            "arrived_at": arrived_at,
        }
        for line_id, arrived_at in enumerate(arrivals)
    ]
    training_sets = []
    monkeypatch.setattr(
        stale_feeds,
        "fit_probability",
        lambda examples, *_: training_sets.append(examples) or F.lit(0.5),
    )
    predict_stale(
        Archive(spark, write_archive(tmp_path, rate_lines=rows)).read("rate_lines"),
        date(2024, 2, 10),
        date(2024, 3, 10),
    )
    assert training_sets[0].agg(F.min("day")).first()[0] < date(2019, 2, 3)


def test_matcher_meets_accuracy_threshold_on_holdout(spark, sample_dir):
    rows = predictions.learn_supplier_matcher(spark, sample_dir).collect()
    holdout_ids = (
        connect(sample_dir)
        .sql("SELECT review_id FROM spelling_reviews WHERE reviewed_on >= '2023-10-01'")
        .fetchall()
    )
    assert_same_rows([(row.review_id,) for row in rows], holdout_ids)
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert statistics.mean(row.predicted == row.actual for row in rows) >= 0.8


def test_forecast_follows_trend_despite_outlier_and_ignores_future_prices(
    spark, tmp_path
):
    def make_rate_line(
        period_index: int, category: str | None, price: str | None
    ) -> dict:
        start = date(2023, 1, 1) + timedelta(30 * period_index)
        dates = {
            "inicio_tarifa": f"{start:%m/%d/%Y}",
            "fin_tarifa": f"{start + timedelta(29):%m/%d/%Y}",
        }
        return {
            "feed": "bo",
            "drop_date": start,
            "categoria": category,
            "precio_kwh": price,
            **dates,
        }

    trend_lines = [
        make_rate_line(i, category, f"{1.02**i:.6f}")
        for category in (None, "a", "b")
        for i in range(12)
    ]
    edge_case_lines = [
        make_rate_line(12, None, "126.8"),
        make_rate_line(12, "a", "N/A"),
        make_rate_line(12, "b", "0"),
        make_rate_line(13, "new", "1"),
    ]
    holdout_lines = [
        make_rate_line(13, category, "77") for category in (None, "a", "b")
    ]
    lines = [
        line | {"line_id": line_id}
        for line_id, line in enumerate(trend_lines + edge_case_lines + holdout_lines)
    ]
    forecasts = forecast_prices(
        Archive(spark, write_archive(tmp_path, rate_lines=lines)).read("rate_lines"),
        date(2024, 1, 1),
    )
    assert (
        collect_rows(forecasts.select("actual", "predicted"))
        == [(77, pytest.approx(1.02**13, rel=0.025))] * 3
    )


def test_forecast_outperforms_last_price_baseline(spark, sample_dir):
    rows = predictions.forecast_energy_prices(spark, sample_dir).collect()

    def median_abs_log_error(column: str) -> float:
        return statistics.median(
            abs(math.log(float(row[column]) / float(row.actual))) for row in rows
        )

    assert len(rows) >= 500
    assert median_abs_log_error("predicted") <= 0.8 * median_abs_log_error("last_price")


def test_staleness_prediction_does_not_leak_future_arrivals(spark, odd_dir):
    cutoff_date = date(2024, 2, 10)
    target_date = date(2024, 3, 10)
    lines = Archive(spark, odd_dir).read("rate_lines")
    end_dates = defaultdict(lambda: defaultdict(list))
    for feed, drop_date, end_date in collect_rows(
        lines.filter(F.to_date("arrived_at") <= target_date).select(
            "feed", "drop_date", "fin_tarifa"
        )
    ):
        end_dates[feed][drop_date].append(parse_us_date(end_date) or date.max)

    predicted = predict_stale(lines, cutoff_date, target_date).collect()
    predicted_at_cutoff = predict_stale(
        lines.filter(F.to_date("arrived_at") <= cutoff_date), cutoff_date, target_date
    ).collect()
    assert {row.feed: row.probability for row in predicted} == pytest.approx(
        {row.feed: row.probability for row in predicted_at_cutoff}, abs=1e-5
    )
    assert predicted and all(
        row.stale == (min(end_dates[row.feed][max(end_dates[row.feed])]) <= target_date)
        for row in predicted
    )


def test_staleness_model_meets_auc_threshold(spark, sample_dir):
    rows = predictions.predict_stale_feeds(
        spark, str(Path(sample_dir).with_name("sf0.1"))
    ).collect()
    stale_scores, fresh_scores = (
        [row.probability for row in rows if row.stale is label]
        for label in (True, False)
    )
    assert (
        statistics.mean(
            (stale_score > fresh_score) + (stale_score == fresh_score) / 2
            for stale_score in stale_scores
            for fresh_score in fresh_scores
        )
        >= 0.75
    )


def test_classifies_renamed_and_reordered_columns(spark, tmp_path):
    rng = random.Random(6)
    columns = [
        "pais",
        "proveedor",
        "consumo",
        "precio_kwh",
        "inicio_tarifa",
        "fin_tarifa",
    ]

    def make_rows() -> list[list[str | None]]:
        return [
            [
                "Bolivia",
                f"ELECTRICA {rng.choice(NAMES)} SA",
                f"0-{rng.randrange(900)}",
                f"{rng.random():.4f}",
                "1/1/2024",
                "6/30/2024",
            ]
            for _ in range(9)
        ] + [[None] * 6, ["Bolivia"]]

    files = {
        f"202405{day:02}": make_csv([columns, *make_rows()]) for day in range(1, 21)
    }
    files["20240601"] = make_csv(
        [[*"FEDCBA", "blank"], *[row[::-1] for row in make_rows()[:-1]]]
    )
    files["20240602"] = b""
    archive_dir = write_archive(
        tmp_path,
        feeds=[{"feed": "bo", "workbook": False}],
        drop_files=[
            {
                "path": f"rates_bo/rate_bo_{day}.csv",
                "modified_at": datetime(2024, 6, 3),
                "content": content,
            }
            for day, content in files.items()
        ],
    )
    assert_same_rows(
        predictions.classify_csv_columns(spark, archive_dir).select(
            "header", "predicted"
        ),
        zip("abcdef", columns),
    )


def test_column_classifier_meets_accuracy_threshold_on_holdout(spark, sample_dir):
    rows = [
        row
        for row in predictions.classify_csv_columns(spark, sample_dir).collect()
        if row.header in TARIFF_COLUMNS
    ]
    assert statistics.mean(row.predicted == row.header for row in rows) >= 0.8
