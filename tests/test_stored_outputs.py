"""Test the outputs that jobs persist, and check two reports against hand-computed results. All data is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from kilowatch.jobs import upkeep
from kilowatch.operators.freshness import find_stale_episodes
from kilowatch.operators.prices import find_price_corrections
from kilowatch.plans import history, landing
from kilowatch.sources.tables import Archive
from tests.archives import make_workbook, write_archive
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def archive(spark, odd_dir) -> Archive:
    return Archive(spark, odd_dir)


def make_line(
    line_id: int,
    drop_date: date,
    start: str,
    end: str,
    price: str = "1",
    feed: str = "bo",
) -> dict:
    arrived_at = datetime(drop_date.year, drop_date.month, drop_date.day, 9)
    tariff_fields = {"inicio_tarifa": start, "fin_tarifa": end, "precio_kwh": price}
    return {
        "line_id": line_id,
        "feed": feed,
        "drop_date": drop_date,
        "arrived_at": arrived_at,
        **tariff_fields,
    }


def test_quarantine_writes_each_line_unchanged_to_exactly_one_table(
    spark, archive, tmp_path
):
    lines = archive.read("rate_lines")
    upkeep.quarantine_invalid_lines(
        lines, archive.read("supplier_aliases"), str(tmp_path)
    )
    valid, quarantined = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("sound_lines", "quarantined_lines")
    )
    assert (
        not valid.isEmpty() and quarantined.agg(F.min(F.size("reasons"))).first()[0] > 0
    )
    assert_same_rows(
        valid.select(lines.columns).union(quarantined.select(lines.columns)),
        collect_rows(lines),
    )


def test_upsert_master_is_idempotent(archive, tmp_path):
    lines = archive.read("rate_lines")
    first_result = collect_rows(upkeep.upsert_master(lines, str(tmp_path)))
    assert_same_rows(
        upkeep.upsert_master(lines.filter("line_id % 2 = 0"), str(tmp_path)),
        first_result,
    )
    assert_same_rows(upkeep.upsert_master(lines, str(tmp_path)), first_result)


def test_merge_alias_reviews_writes_aliases_and_is_idempotent(spark, tmp_path):
    reviews = [
        ("kept", "K"),
        ("changed", "X"),
        ("changed", "NEW"),
        ("added", "A"),
        ("nobody", None),
    ]
    archive = Archive(
        spark,
        write_archive(
            tmp_path,
            supplier_aliases=[
                {"full_name": name, "short_name": code}
                for name, code in [("kept", "K"), ("changed", "OLD"), ("unseen", "U")]
            ],
            spelling_reviews=[
                {
                    "review_id": review_id,
                    "spelling": name,
                    "short_name": code,
                    "reviewed_on": date(2023, 1, 1 + review_id),
                }
                for review_id, (name, code) in enumerate(reviews)
            ],
        ),
    )
    aliases = archive.read("supplier_aliases")
    for _ in range(2):
        changes = upkeep.merge_alias_reviews(
            aliases, archive.read("spelling_reviews"), str(tmp_path / "out")
        )
        aliases = spark.read.parquet(str(tmp_path / "out/merged_aliases"))
        assert_same_rows(
            aliases,
            [("kept", "K"), ("changed", "NEW"), ("unseen", "U"), ("added", "A")],
        )
    assert {row.action for row in changes.collect()} == {"unchanged"}


def test_corrupt_workbooks_are_listed_in_error_report(spark, tmp_path):
    files = {"good.xlsx": make_workbook([["a"], ["1"]]), "bad.xlsx": b"not a workbook"}
    folder = write_archive(
        tmp_path,
        drop_files=[
            {"path": path, "content": content} for path, content in files.items()
        ],
    )
    assert_same_rows(
        landing.read_workbook_cells(spark, folder, str(tmp_path / "errors")),
        [("good.xlsx", 2, 1, "a", "1")],
    )
    [(path, error)] = spark.read.parquet(str(tmp_path / "errors")).collect()
    assert path == "bad.xlsx" and error.startswith("broken workbook")


def test_stale_episode_ends_when_drop_renews_tariffs(spark, tmp_path):
    end_dates = {
        date(2023, 1, 1): "1/20/2023",
        date(2023, 2, 1): "1/20/2023",
        date(2023, 3, 1): "3/25/2023",
    }
    rows = [
        make_line(line_id, drop_date, "1/1/2023", end)
        for line_id, (drop_date, end) in enumerate(end_dates.items())
    ]
    rows.append(make_line(9, date(2023, 1, 1), "1/1/2023", "12/31/9999", feed="gt"))
    episodes = find_stale_episodes(
        Archive(spark, write_archive(tmp_path, rate_lines=rows)).read("rate_lines"),
        date(2023, 3, 31),
    )
    assert_same_rows(
        episodes,
        [
            ("bo", date(2023, 1, 20), date(2023, 2, 28), 40, 2, False),
            ("bo", date(2023, 3, 25), date(2023, 3, 31), 7, 1, True),
        ],
    )


def test_price_correction_counts_days_already_billed(spark, tmp_path):
    prices = {
        date(2022, 12, 20): "0.10",
        date(2023, 1, 5): "0,1",
        date(2023, 1, 11): "0.12",
        date(2023, 2, 1): "N/A",
        date(2023, 3, 1): "0.13",
    }
    rows = [
        make_line(line_id, drop_date, "1/1/2023", "1/31/2023", price)
        for line_id, (drop_date, price) in enumerate(prices.items())
    ]
    corrections = find_price_corrections(
        Archive(spark, write_archive(tmp_path, rate_lines=rows)).read("rate_lines")
    )
    actual = corrections.select(
        "line_id",
        F.col("old_price").cast("double"),
        F.col("new_price").cast("double"),
        "days_in_force",
    )
    assert_same_rows(actual, [(2, 0.10, 0.12, 10), (4, 0.12, 0.13, 31)])
