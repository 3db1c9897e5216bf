"""Tests for streaming file changes from a landing folder. All files are synthetic."""

import os
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kilowatch import cli
from kilowatch.jobs.settings import Settings
from kilowatch.sources import stores
from kilowatch.sources.changes import ChangeReader
from kilowatch.sources.versions import PartitionedTable
from kilowatch.streaming.mirror import LandingMirror
from kilowatch.streaming.refresh import RefreshStream, refresh_incrementally
from kilowatch.workspace import get_shared_folder
from tests.archives import land
from tests.compare import assert_same_rows, collect_rows
from tests.sites import drop, read_folder_contents


@pytest.fixture
def opened(monkeypatch) -> list[str]:
    """Record the names of the files that jobs decode."""
    file_names, original_read = [], Settings.read

    def spy_read(settings, landing, drops_df):
        file_names.extend(Path(row.path).name for row in drops_df.collect())
        return original_read(settings, landing, drops_df)

    monkeypatch.setattr(Settings, "read", spy_read)
    return file_names


def test_offsets_identify_listings_and_offset_ranges_return_changes(spark, tmp_path):
    watched_dir = tmp_path / "watched"
    listings_dir = tmp_path / "listings"
    land(
        watched_dir,
        {"a/_one": "1", "a/b/.two": "2", "v2:three": "", "four": "4", "five": "5"},
    )
    listings_dir.mkdir()

    def make_reader() -> ChangeReader:
        return ChangeReader(
            stores.create_store(spark, str(watched_dir)),
            stores.create_store(spark, str(listings_dir)),
            None,
            3,
        )

    def read_changes(start: dict, end: dict) -> dict[str, str]:
        rows = [
            row
            for partition in make_reader().partitions(start, end)
            for batch in make_reader().read(partition)
            for row in batch.to_pylist()
        ]
        assert len({row["path"] for row in rows}) == len(rows)
        return {row["path"]: row["change"] for row in rows}

    reader = make_reader()
    first_offset = reader.latestOffset()
    assert reader.latestOffset() == first_offset == make_reader().latestOffset()

    os.utime(watched_dir / "a/_one", (0, 0))
    (watched_dir / "four").rename(watched_dir / "a/four")
    (watched_dir / "v2:three").unlink()
    second_offset = reader.latestOffset()
    assert read_changes(reader.initialOffset(), first_offset) == dict.fromkeys(
        ["a/_one", "a/b/.two", "v2:three", "four", "five"], "added"
    )
    assert read_changes(first_offset, second_offset) == {
        "a/_one": "overwritten",
        "four": "removed",
        "a/four": "added",
        "v2:three": "removed",
    }
    reader.commit(second_offset)
    assert {path.name for path in listings_dir.iterdir()} == set(
        second_offset["listings"]
    ) - {""}

    watched_dir.rename(tmp_path / "unmounted")
    with pytest.raises(FileNotFoundError):
        reader.latestOffset()


def test_growing_file_emits_arriving_once_then_arrived_after_quiet_period(
    spark, tmp_path
):
    watched_dir = tmp_path / "watched"
    listings_dir = tmp_path / "listings"
    land(
        watched_dir,
        {"growing": "1", "abandoned": "2", "old": "3", "from a wrong clock": "4"},
    )
    listings_dir.mkdir()
    os.utime(watched_dir / "old", (0, 0))
    os.utime(watched_dir / "from a wrong clock", (0, time.time() + 86_400))
    reader = ChangeReader(
        stores.create_store(spark, str(watched_dir)),
        stores.create_store(spark, str(listings_dir)),
        None,
        2,
        quiet_seconds=3600,
    )
    offsets = [reader.initialOffset()]

    def poll_changes() -> dict[str, str]:
        offsets.append(reader.latestOffset())
        batches = [
            batch
            for partition in reader.partitions(*offsets[-2:])
            for batch in reader.read(partition)
        ]
        return {
            row["path"]: row["change"] for batch in batches for row in batch.to_pylist()
        }

    assert poll_changes() == {
        "growing": "arriving",
        "abandoned": "arriving",
        "old": "added",
        "from a wrong clock": "added",
    }
    (watched_dir / "growing").write_text("12")
    assert poll_changes() == {} and offsets[-1] == offsets[-2]
    os.utime(watched_dir / "growing", (0, 0))
    (watched_dir / "abandoned").unlink()
    (watched_dir / "old").write_text("")
    assert poll_changes() == {
        "growing": "arrived",
        "abandoned": "removed",
        "old": "arriving",
    }


def test_partial_upload_does_not_suppress_alert(site):
    def refresh_and_get_status() -> int:
        return refresh_incrementally(site.run(quiet_seconds=3600)).first().status_code

    site.land({"hn_20240501.csv": drop("5/1/2030", "5/1/2024")})
    file_path = site.landing / "rates_hn/rate_hn_20240501.csv"
    os.utime(file_path, (0, 0))
    assert refresh_and_get_status() == 200
    file_path.write_text("\n".join(file_path.read_text().splitlines()[:2]))
    assert refresh_and_get_status() == 200 and len(site.ends()) == 2
    os.utime(file_path, (1, 1))
    assert refresh_and_get_status() == 204


def test_backlog_resumes_from_last_committed_step_after_crash(
    site, opened, monkeypatch
):
    def make_mirror() -> LandingMirror:
        return LandingMirror(
            site.spark, str(site.landing), site.output, site.settings, step_bytes=500
        )

    site.land({f"hn_2024050{day}.csv": drop("1/1/2000") for day in (1, 2, 3, 9)})
    make_mirror().catch_up()
    (site.landing / "rates_hn/rate_hn_20240509.csv").unlink()
    site.land({f"hn_2024050{day}.csv": drop(f"{day}/10/2030") for day in range(1, 9)})

    side_effects = iter([PartitionedTable.replace, lambda *_, **__: 1 / 0])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(
            PartitionedTable,
            "replace",
            lambda *args, **kwargs: next(side_effects)(*args, **kwargs),
        )
        make_mirror().catch_up()
    end_dates_after_crash = {
        Path(path).name: end_date
        for path, end_date in collect_rows(
            make_mirror().lines().select("path", "fin_tarifa")
        )
    }
    committed_files = {
        name
        for name, end_date in end_dates_after_crash.items()
        if end_date.endswith("2030")
    }
    assert (
        0 < len(committed_files) < 8
        and {f"rate_hn_2024050{day}.csv" for day in (1, 2, 3)}
        <= end_dates_after_crash.keys()
    )

    opened.clear()
    make_mirror().catch_up()
    assert len(opened) == 8 - len(committed_files) and not committed_files & set(opened)
    assert_same_rows(
        make_mirror().lines().select("fin_tarifa", "rewritten"),
        [(f"{day}/10/2030", day <= 3) for day in range(1, 9)],
    )


def test_mirror_applies_all_change_types_after_crash(site, opened, monkeypatch):
    def make_mirror() -> LandingMirror:
        return LandingMirror(
            site.spark, str(site.landing), site.output, site.settings, part_bytes=1
        )

    def read_mirror_rows() -> list[tuple]:
        return [
            (Path(path).name, *rest)
            for path, *rest in collect_rows(
                make_mirror()
                .lines()
                .select("path", "line_no", "rewritten", "fin_tarifa")
            )
        ]

    daily_files = {f"hn_2024050{day}.csv": drop(f"{day}/1/2030") for day in range(1, 7)}
    site.land(
        daily_files
        | {
            "bo_20240501.xlsx": [
                *drop("7/1/2030", nota="x"),
                [None],
                drop("8/1/2030")[1],
            ],
            "sv_x.csv": drop("9/1/2030"),
        }
    )
    make_mirror().catch_up()
    rows_before = read_mirror_rows()
    scratch_entries = set(os.listdir(get_shared_folder(site.spark)))
    assert (
        len(rows_before) == 8
        and make_mirror().lines().filter("further.nota = 'x'").count() == 1
    )

    feed_dir = site.landing / "rates_hn"
    site.land(
        {
            "hn_20240501.csv": drop("1/2/2030", "1/3/2030"),
            "hn_20240502.csv": daily_files["hn_20240502.csv"],
            "hn_20240503.csv": b"",
        }
    )
    (feed_dir / "rate_hn_20240504.csv").unlink()
    (feed_dir / "rate_hn_20240505.csv").rename(feed_dir / "_rate_hn_20240505.csv")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(PartitionedTable, "replace", lambda *_, **__: 1 / 0)
        make_mirror().catch_up()
    assert_same_rows(read_mirror_rows(), rows_before)

    part_files = read_folder_contents(f"{site.output}/mirror/lines/rows")
    opened.clear()
    site.land({"gt_20240501.csv": drop("10/1/2030")})
    make_mirror().catch_up()
    assert_same_rows(
        read_mirror_rows(),
        [
            ("rate_hn_20240501.csv", 1, True, "1/2/2030"),
            ("rate_hn_20240501.csv", 2, True, "1/3/2030"),
            ("rate_hn_20240502.csv", 1, False, "2/1/2030"),
            ("_rate_hn_20240505.csv", 1, False, "5/1/2030"),
            ("rate_hn_20240506.csv", 1, False, "6/1/2030"),
            ("rate_bo_20240501.xlsx", 1, False, "07/01/2030"),
            ("rate_bo_20240501.xlsx", 2, False, "08/01/2030"),
            ("rate_gt_20240501.csv", 1, False, "10/1/2030"),
        ],
    )
    assert sorted(opened) == [
        "_rate_hn_20240505.csv",
        "rate_gt_20240501.csv",
        *(f"rate_hn_2024050{day}.csv" for day in (1, 2, 3)),
    ]
    failures_df = (
        make_mirror().files().filter("outcome != 'loaded'").select("path", "outcome")
    )
    assert_same_rows(
        failures_df,
        [
            ("rates_sv/rate_sv_x.csv", "undated"),
            ("rates_hn/rate_hn_20240503.csv", "unreadable"),
        ],
    )
    [unchanged_file] = (
        make_mirror()
        .lines()
        .filter("feed = 'bo'")
        .selectExpr("_metadata.file_name")
        .distinct()
        .first()
    )
    assert any(name.endswith(unchanged_file) for name in part_files)
    assert set(os.listdir(get_shared_folder(site.spark))) == scratch_entries


def test_mirror_cli_handles_empty_landing_folder(site):
    site.landing.mkdir()
    cli.main(["mirror", "--landing", str(site.landing), "--output", site.output])
    assert LandingMirror(site.spark, str(site.landing), site.output).lines().isEmpty()


def test_refresh_stream_detects_overwrites_and_deletes_without_empty_batches(
    site, opened
):
    def wait_for_batch_status(batch_id: int) -> int:
        deadline = time.monotonic() + 180
        while not any(
            progress.batchId == batch_id and "addBatch" in progress.durationMs
            for progress in query.recentProgress
        ):
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline
        return stream.verdict().first().status_code

    site.land(
        {
            "hn_20240401.csv": drop("4/1/2030"),
            "hn_20240501.csv": drop("5/1/2030"),
            "sv_20240501.csv": drop("8/1/2030"),
        }
    )
    stream = RefreshStream(lambda batch_id: site.run(f"batch-{batch_id}"))
    query = stream.start("200 milliseconds")
    try:
        assert wait_for_batch_status(0) == 204
        latest_file = site.landing / "rates_hn/rate_hn_20240501.csv"
        land(
            site.landing.parent,
            {"upload": latest_file.read_text().replace("2030", "2024")},
        )
        (site.landing.parent / "upload").replace(latest_file)
        assert wait_for_batch_status(1) == 200
        latest_file.unlink()
        assert wait_for_batch_status(2) == 204 and site.ends() == [
            date(2030, 4, 1),
            date(2030, 8, 1),
        ]
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        list(site.alerts()) == ["batch-1"] and opened.count("rate_sv_20240501.csv") == 1
    )
    assert len(os.listdir(f"{site.output}/exports")) == 3


def test_refresh_uses_configured_date_formats_and_reprocesses_on_change(site):
    def refresh_with_formats(formats: list[str] | None) -> tuple[int, list[date]]:
        feed_configs = [("hn", True, formats), ("sv", False, None)]
        feeds_df = site.spark.createDataFrame(
            feed_configs, "feed string, workbook boolean, date_formats array<string>"
        )
        return (
            refresh_incrementally(site.run(feeds=feeds_df)).first().status_code,
            site.ends(),
        )

    site.land(
        {"hn_20240501.xlsx": drop("2024/02/09"), "sv_20240501.csv": drop("8/1/2030")}
    )
    assert refresh_with_formats(None) == (204, [date(2030, 8, 1)])
    assert refresh_with_formats(["yyyy/MM/dd"]) == (
        200,
        [date(2024, 2, 9), date(2030, 8, 1)],
    )
    assert refresh_with_formats(["yyyy/dd/MM"]) == (
        204,
        [date(2024, 9, 2), date(2030, 8, 1)],
    )
