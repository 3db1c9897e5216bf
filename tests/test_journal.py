"""Tests for journaling file overwrites, renames and deletions in a landing folder. All files are synthetic."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowatch import cli
from kilowatch.sources.versions import PartitionedTable
from kilowatch.streaming.journal import detect_file_events
from kilowatch.streaming.mirror import LandingMirror
from tests.compare import assert_same_rows
from tests.sites import MAY, drop


def extract_day(path_col: str) -> Column:
    """Extract the day and any suffix that follow the month in a file name."""
    return F.regexp_extract(path_col, r"202405(.*)\.csv", 1)


def test_detects_renames_by_feed_drop_date_and_checksum(hostile_spark):
    def make_file_listing(*rows: tuple):
        return hostile_spark.createDataFrame(
            [(*row, 3) for row in rows],
            "path string, feed string, drop_date date, checksum long, line_count long",
        )

    old_files = make_file_listing(
        ("a", "hn", MAY, 1),
        ("b", "hn", MAY, 1),
        ("c", "hn", None, 2),
        ("d", "hn", MAY, 3),
        ("e", "hn", MAY, None),
        ("f", "hn", MAY, None),
    )
    new_files = make_file_listing(
        ("A", "hn", MAY, 1),
        ("C", "hn", None, 2),
        ("D", "sv", MAY, 3),
        ("DD", "hn", date.max, 3),
        ("E", "hn", MAY, None),
        ("f", "hn", MAY, 1),
    )
    assert_same_rows(
        detect_file_events(old_files, new_files).select("path", "event", "other_path"),
        [
            ("a", "renamed_to", "A"),
            ("b", "renamed_to", "A"),
            ("A", "renamed_from", "a"),
            ("c", "renamed_to", "C"),
            ("C", "renamed_from", "c"),
            ("d", "withdrawn", None),
            ("D", "added", None),
            ("DD", "added", None),
            ("e", "withdrawn", None),
            ("E", "added", None),
            ("f", "reread", None),
        ],
    )


def test_journal_records_changes_exactly_once_after_crash(site, monkeypatch):
    def make_mirror() -> LandingMirror:
        return LandingMirror(site.spark, str(site.landing), site.output, site.settings)

    assert make_mirror().events().isEmpty() and make_mirror().amendments().isEmpty()
    site.land(
        {
            "hn_20240501.csv": drop("1/1/2030", "1/1/2030", "1/1/2030", "1/2/2030"),
            "hn_20240502.csv": drop("2/1/2030", "2/2/2030", nota="x", zona="y"),
            "hn_20240503.csv": drop("3/1/2030", nota="x"),
            **{f"hn_2024050{day}.csv": drop(f"{day}/1/2030") for day in range(4, 9)},
        }
    )
    cli.main(
        ["mirror", "--landing", str(site.landing), "--output", site.output, "--journal"]
    )

    feed_dir = site.landing / "rates_hn"
    site.land(
        {
            "hn_20240501.csv": drop("1/3/2030", "1/2/2030", "1/1/2030"),
            "hn_20240502.csv": drop(
                "2/2/2030", "2/1/2030", ZONA="y", vacia="", nota="x"
            ),
            "hn_20240503.csv": drop("3/1/2030", nota="z"),
            "hn_20240504.csv": drop("4/1/2030"),
            "hn_20240505.csv": b"",
        }
    )
    (feed_dir / "rate_hn_20240506.csv").unlink()
    (feed_dir / "rate_hn_20240507.csv").rename(feed_dir / "rate_hn_20240507.old.csv")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(PartitionedTable, "replace", lambda *_, **__: 1 / 0)
        make_mirror().catch_up()
    assert_same_rows(
        make_mirror().events().groupBy("step", "event").count(), [(0, "added", 8)]
    )
    assert make_mirror().amendments().isEmpty()

    make_mirror().catch_up()
    events = make_mirror().events(first_step=1)
    assert_same_rows(
        events.select(
            extract_day("path"),
            "event",
            extract_day("other_path"),
            "lines_before",
            "lines_after",
            "lines_kept",
        ),
        [
            ("01", "overwritten", None, 4, 3, 2),
            ("02", "overwritten", None, 2, 2, 2),
            ("03", "overwritten", None, 1, 1, 0),
            ("04", "reread", None, 1, 1, 1),
            ("05", "overwritten", None, 1, 0, 0),
            ("06", "withdrawn", None, 1, 0, 0),
            ("07", "renamed_to", "07.old", 1, 0, 0),
            ("07.old", "renamed_from", "07", 0, 1, 0),
        ],
    )
    assert_same_rows(
        make_mirror()
        .amendments()
        .select(
            "step", extract_day("path"), "fin_tarifa", "further.nota", "difference"
        ),
        [
            (1, "01", "1/1/2030", None, -2),
            (1, "01", "1/3/2030", None, 1),
            (1, "03", "3/1/2030", "x", -1),
            (1, "03", "3/1/2030", "z", 1),
            (1, "05", "5/1/2030", None, -1),
            (1, "06", "6/1/2030", None, -1),
        ],
    )
    assert (
        make_mirror().events().selectExpr("sum(lines_after - lines_before)").first()[0]
        == make_mirror().lines().count()
    )
