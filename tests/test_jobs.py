"""Tests for which outputs the file-based jobs write, overwrite and preserve. All files are synthetic."""

import gzip
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from kilowatch import cli
from kilowatch.jobs.backfill import backfill_history
from kilowatch.jobs.check import check_table
from kilowatch.jobs.convert import convert_workbooks, read_converted_lines
from kilowatch.jobs.daily import DailyRun
from kilowatch.jobs.intake import FeedLoadError
from kilowatch.operators.conform import MissingColumnsError
from kilowatch.sources import sheets, sinks
from kilowatch.sources.catalog import register_table
from kilowatch.sources.tables import load_feeds
from kilowatch.streaming.refresh import refresh_incrementally
from tests.archives import make_csv, land
from tests.compare import assert_same_rows, collect_rows
from tests.sites import HEADER, MAY, drop, read_folder_contents


def test_alerts_only_on_stale_data_and_isolates_outputs_per_run(site):
    site.land(
        {
            "hn_20240401.csv": drop("1/1/2020"),
            "hn_20240501.xlsx": drop("6/30/2024", "6/1/2024", "7/1/2024"),
        }
    )
    assert {row.status_code for row in site.run("fresh", MAY).execute().collect()} == {
        204
    }
    assert site.alerts() == {}

    site.land(
        {
            "sv_20240501.csv": drop("12/31/9999", nota="new"),
            "gt_20240501.csv": b"",
            "bo_2024.csv": drop(),
        }
    )
    report = site.run("stale").execute()
    assert_same_rows(
        report.select(
            "feed",
            "outcome",
            "path",
            "reason",
            "line_count",
            "expired_count",
            "status_code",
        ),
        [
            (
                "bo",
                "undated_drop",
                "rates_bo/rate_bo_2024.csv",
                "the file's name holds no date",
                0,
                0,
                200,
            ),
            (
                "gt",
                "unreadable",
                "rates_gt/rate_gt_20240501.csv",
                "no header",
                0,
                0,
                200,
            ),
            ("hn", "loaded", "rates_hn/rate_hn_20240501.xlsx", None, 3, 2, 200),
            ("sv", "loaded", "rates_sv/rate_sv_20240501.csv", None, 1, 0, 200),
        ],
    )
    table = site.spark.table(site.settings.table)
    assert table.columns[-2:] == ["nota", "SPLY_NM"] and table.count() == 4

    site.run("stale").check()
    site.run("later", date(2024, 7, 1)).check()
    alerts = site.alerts()
    assert {run_id: len(alert["results"]) for run_id, alert in alerts.items()} == {
        "stale": 2,
        "later": 3,
    }
    assert (alerts["stale"]["Msg"], alerts["stale"]["statusCode"]) == (
        "OUT OF DATE",
        200,
    )
    assert [
        (line["INV_PBL_RT_END"], line["nota"]) for line in alerts["stale"]["results"]
    ] == [("2024-06-01", None), ("2024-06-30", None)]
    assert (
        sinks.read_csv(
            site.spark, f"{site.output}/exports/run_id=stale", table.schema
        ).count()
        == 2
    )


def test_resumed_run_reuses_raw_snapshot(site):
    interrupted_run = site.land({"hn_20240501.csv": drop("6/1/2024")}).run()
    interrupted_run.write_raw(interrupted_run.read_newest())
    site.land({"hn_20240601.csv": drop("9/1/2024")})
    site.run().execute(resume=True)
    assert site.ends() == [date(2024, 6, 1)]
    site.run("other").execute(resume=True)
    assert site.ends() == [date(2024, 9, 1)]
    assert list(site.alerts()) == ["run"]


def test_resumed_rerun_replaces_snapshot_from_first_attempt(site):
    site.land({"hn_20240501.csv": drop("12/31/2030")}).run("day").execute()
    interrupted_run = site.land({"hn_20240601.csv": drop("1/1/2024")}).run("day")
    interrupted_run.write_raw(interrupted_run.read_newest())
    assert {
        row.status_code for row in site.run("day").execute(resume=True).collect()
    } == {200}
    assert site.ends() == [date(2024, 1, 1)]

    snapshot = read_folder_contents(f"{site.output}/standardized")
    site.run("day").execute(resume=True)
    assert read_folder_contents(f"{site.output}/standardized") == snapshot


@pytest.mark.parametrize("incremental", [False, True])
def test_loads_latest_drop_regardless_of_path(site, incremental):
    def run_and_get_status(run_id: str) -> int:
        return (
            (
                refresh_incrementally(site.run(run_id))
                if incremental
                else site.run(run_id).execute()
            )
            .first()
            .status_code
        )

    site.land(
        {
            f"{feed}_20240401.csv": drop("12/31/2030")
            for feed in ("hn", "sv", "gt", "bo")
        }
    )
    assert run_and_get_status("first") == 204
    expired_csv = make_csv(drop("6/1/2024"))
    paths = [
        "rates_hn/_new/rate_hn_20240601.csv",
        "rates_sv/.rate_sv_20240601.csv",
        "rates_gt/10:30 rate_gt_20240601.csv",
    ]
    land(
        site.landing,
        dict.fromkeys(paths, expired_csv)
        | {"rates_bo/rate_bo_20240601.csv.gz": gzip.compress(expired_csv)},
    )
    assert run_and_get_status("second") == 200 and site.ends() == [date(2024, 6, 1)] * 4


def test_too_many_columns_fails_only_affected_feed(site):
    wide_drop = drop(
        "6/1/2024", **{f"column {i}": "x" for i in range(sheets.MAX_COLUMNS)}
    )
    report = (
        site.land(
            {
                "hn_20240501.csv": drop("9/1/2024", nota="x"),
                "sv_20240501.csv": wide_drop,
            }
        )
        .run()
        .execute()
    )
    assert_same_rows(
        report.dropna(subset="path").select("feed", "reason"),
        [("hn", None), ("sv", "too many columns")],
    )
    assert site.ends() == [date(2024, 9, 1)]


def test_date_formats_are_configurable_per_feed(site):
    site.land(
        {"hn_20240501.xlsx": drop("2024/09/01"), "gt_20240501.xlsx": drop("2024/09/01")}
    )
    report = site.run(date_formats={"hn": ["yyyy/MM/dd"]}).execute()
    assert_same_rows(
        report.dropna(subset="path").select("feed", "outcome"),
        [("hn", "loaded"), ("gt", "unreadable")],
    )
    assert site.ends() == [date(2024, 9, 1)]


def test_incremental_run_without_end_date_column_keeps_snapshot_but_raises(site):
    site.land({"hn_20240501.csv": [[*HEADER[:-1], "vence"], drop("1/1/2020")[1]]})
    for run_id in ("first", "idle"):
        with pytest.raises(MissingColumnsError, match="fin_tarifa"):
            refresh_incrementally(site.run(run_id))
    assert [row.vence for row in site.spark.table(site.settings.table).collect()] == [
        "1/1/2020"
    ]
    assert (
        refresh_incrementally(
            site.land({"hn_20240501.csv": drop("1/1/2020")}).run("mended")
        )
        .first()
        .status_code
        == 200
    )


def test_missing_column_fails_before_any_write(site):
    with pytest.raises(MissingColumnsError, match="fin_tarifa"):
        site.land({"hn_20240501.csv": [HEADER[:-1]]}).run().execute()
    assert not Path(site.output).exists()


def test_strict_run_reports_failed_feeds_and_writes_no_snapshot(site):
    with pytest.raises(FeedLoadError, match="bo: the feed has sent no file"):
        site.land({"hn_20240501.csv": drop("6/1/2024")}).run(strict=True).execute()
    assert [path.name for path in Path(site.output).iterdir()] == ["feed_reports"]


def test_rejects_output_paths_overlapping_landing_or_escaping_root(site):
    with pytest.raises(ValueError, match="must not contain each other"):
        DailyRun(site.spark, str(site.landing), str(site.landing / "output"))
    with pytest.raises(ValueError, match="run id"):
        site.run("../elsewhere")


def test_missing_table_raises_instead_of_reporting_up_to_date(site):
    with pytest.raises(AnalysisException):
        check_table(site.spark, "default.missing", site.output)
    assert not Path(site.output).exists()


def test_register_table_never_deletes_data(site, tmp_path):
    spark = site.spark
    table_name = site.settings.table
    for folder, column in [("old", "a"), ("new", "b")]:
        spark.range(3).toDF(column).write.parquet(str(tmp_path / folder))
        assert register_table(spark, table_name, str(tmp_path / folder)).columns == [
            column
        ]
    assert spark.read.parquet(str(tmp_path / "old")).count() == 3

    spark.range(2).write.saveAsTable(f"{table_name}_managed")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, f"{table_name}_managed", str(tmp_path / "new"))
    assert spark.table(f"{table_name}_managed").count() == 2


def test_incremental_run_refreshes_only_on_new_files_but_always_checks_expiry(site):
    site.land(
        {"hn_20240501.csv": drop("6/1/2024"), "sv_20240501.csv": drop("8/1/2024")}
    )
    assert refresh_incrementally(site.run("first", MAY)).first().status_code == 204
    snapshot = read_folder_contents(f"{site.output}/standardized")

    assert refresh_incrementally(site.run("idle")).first().status_code == 200
    assert read_folder_contents(f"{site.output}/standardized") == snapshot

    site.land(
        {"hn_20240601.csv": drop("9/1/2024"), "sv_20240101.csv": drop("2/1/2024")}
    )
    assert refresh_incrementally(site.run("third")).first().status_code == 204
    assert site.ends() == [date(2024, 8, 1), date(2024, 9, 1)]


def test_empty_latest_file_triggers_incremental_refresh(site):
    site.land(
        {"hn_20240501.csv": drop("6/1/2024"), "sv_20240501.csv": drop("8/1/2024")}
    )
    refresh_incrementally(site.run("first"))
    refresh_incrementally(site.land({"hn_20240601.csv": b""}).run("second"))
    assert site.ends() == [date(2024, 8, 1)]


def test_conversion_overwrites_csv_output_and_preserves_source_workbooks(site):
    rows = [
        ["Nota", "fin_tarifa"],
        [' a "b",\nñ ', date(2024, 1, 5)],
        [None, "13/04/2024"],
    ]
    site.land(
        {
            "hn_20240501_v2.xlsx": rows,
            "bo_20240501.xlsx": rows,
            "sv_20240501.xlsx": rows,
        }
    )
    land(Path(site.output), {"converted/rates_hn/rate_hn_20240501_v2.csv": "earlier"})
    source_files = read_folder_contents(str(site.landing))

    report = convert_workbooks(
        site.spark,
        str(site.landing),
        site.output,
        settings=replace(site.settings, day_first_feeds=("hn",)),
    )
    assert dict(collect_rows(report.select("feed", "outcome"))) == {
        "hn": "loaded",
        "bo": "unreadable",
        "gt": "no_drop",
    }
    expected_csv = 'Nota,fin_tarifa\n" a ""b"",\nñ ",01/05/2024\n,04/13/2024\n'
    assert read_folder_contents(f"{site.output}/converted") == {
        "rates_hn/rate_hn_20240501_v2.csv": expected_csv.encode()
    }
    assert read_folder_contents(str(site.landing)) == source_files


def test_backfill_replaces_only_lines_of_reloaded_drops(site):
    def run_backfill(**date_range: date) -> list[tuple]:
        backfill_history(
            site.spark,
            str(site.landing),
            site.output,
            settings=site.settings,
            **date_range,
        )
        return collect_rows(
            site.spark.read.parquet(f"{site.output}/history").select(
                "feed", "drop_date", "SPLY_NM_FULL"
            )
        )

    def get_quarantined_files() -> set[str]:
        return {
            Path(row.path).name
            for row in site.spark.read.parquet(
                f"{site.output}/file_quarantine"
            ).collect()
        }

    april = date(2024, 4, 1)
    old_drop = drop("6/1/2024", supplier="old")
    site.land(
        dict.fromkeys(
            [
                "hn_20240401.csv",
                "hn_20240501.csv",
                "sv_20240501.csv",
                "sv_20240630.csv",
                "sv_x.csv",
            ],
            old_drop,
        )
    )
    site.land({"gt_20240401.csv": b"", "gt_20240501.csv": b""})
    assert len(run_backfill()) == 4
    assert get_quarantined_files() == {
        "rate_sv_x.csv",
        "rate_gt_20240401.csv",
        "rate_gt_20240501.csv",
    }

    new_drop = drop("6/1/2024", supplier="new")
    site.land(
        {
            "hn_20240401.csv": new_drop,
            "hn_20240501.csv": new_drop,
            "gt_20240501.csv": new_drop,
            "sv_20240501.csv": b"",
            "sv_20240630.csv": drop(),
        }
    )
    assert_same_rows(
        run_backfill(since=MAY),
        [
            ("hn", april, "old"),
            ("hn", MAY, "new"),
            ("gt", MAY, "new"),
            ("sv", MAY, "old"),
        ],
    )
    assert get_quarantined_files() == {
        "rate_sv_x.csv",
        "rate_gt_20240401.csv",
        "rate_sv_20240501.csv",
    }


def test_cli_runs_daily_job_then_checks_later_date(site, capsys):
    site.land({"hn_20240501.csv": drop("6/1/2024")})
    common_args = ["--output", site.output, "--table", site.settings.table]
    cli.main(
        ["daily", "--landing", str(site.landing), "--as-of", "2024-05-01", *common_args]
    )
    assert "rates_hn/rate_hn_20240501.csv" in capsys.readouterr().out
    cli.main(["check", "--as-of", "2024-06-01", "--run-id", "june", *common_args])
    assert "OUT OF DATE" in capsys.readouterr().out
    assert list(site.alerts()) == ["june"]


def test_cli_saves_query_result(spark, odd_dir, tmp_path):
    cli.main(
        [
            "query",
            "latest_drops",
            "--archive",
            odd_dir,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == spark.read.parquet(f"{odd_dir}/feeds.parquet").count()
    )


def test_converts_all_workbooks_using_per_feed_date_formats(site, tmp_path):
    feed_rows = [("co", True, ["yyyy.MM.dd", "dd/MM/yyyy"]), ("sv", False, None)]
    site.spark.createDataFrame(
        feed_rows, "feed string, workbook boolean, date_formats array<string>"
    ).write.parquet(str(tmp_path / "feeds"))
    settings = replace(
        site.settings, feeds=load_feeds(site.spark, str(tmp_path / "feeds"))
    )
    site.land(
        {
            "co_20240101.xlsx": drop(
                "05/01/2030", "2030.01.06", "01/25/2030", nota="kept"
            ),
            "co_undated.xlsx": drop("07/01/2030"),
            "sv_20240101.xlsx": drop("05/01/2030"),
            "sv_20240201.xlsx": drop("05/01/2030", "25.01.2030"),
        }
    )
    report = convert_workbooks(
        site.spark, str(site.landing), site.output, settings=settings, every_drop=True
    )
    failures = report.filter("outcome != 'loaded'").select("feed", "path", "reason")
    assert_same_rows(
        failures, [("sv", "rates_sv/rate_sv_20240201.xlsx", "not a date: 25.01.2030")]
    )
    expected_end_dates = [
        ("co", "01/05/2030"),
        ("co", "01/06/2030"),
        ("co", "01/25/2030"),
        ("co", "01/07/2030"),
        ("sv", "05/01/2030"),
    ]
    assert_same_rows(
        read_converted_lines(report, site.output).select("feed", "fin_tarifa"),
        expected_end_dates,
    )
    converted_files = read_folder_contents(f"{site.output}/converted")
    assert len(converted_files) == 3 and converted_files[
        "rates_co/rate_co_20240101.csv"
    ].startswith(",".join([*HEADER, "nota"]).encode())


def test_invalid_date_pattern_fails_only_workbooks_of_affected_feed(site):
    feed_rows = [
        ("hn", True, ["yyyy/MM/dd", "YYYY/MM/DD"]),
        ("gt", True, ["yyyy/MM/dd", None]),
        ("sv", False, ["{bad}"]),
        ("bo", True, None),
    ]
    feeds = site.spark.createDataFrame(
        feed_rows, "feed string, workbook boolean, date_formats array<string>"
    )
    site.land(
        {f"{feed}_20240501.xlsx": drop("2024/09/01") for feed in ("hn", "gt", "bo")}
        | {"sv_20240501.csv": drop("9/2/2024")}
    )
    report = site.run(feeds=feeds, date_formats={"bo": ["yyyy/MM/dd'", "tt"]}).execute()
    expected_reasons = {
        "hn": "not a date format: YYYY/MM/DD",
        "gt": None,
        "sv": None,
        "bo": "not a date format: tt",
    }
    assert dict(collect_rows(report.select("feed", "reason"))) == expected_reasons
    assert site.ends() == [date(2024, 9, 1), date(2024, 9, 2)]
