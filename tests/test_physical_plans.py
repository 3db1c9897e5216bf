"""Check the scans and shuffles in the physical plans of the core steps, which determine their cost on large tables."""

import re
from datetime import date

from pyspark.sql import DataFrame

from kilowatch.jobs import backfill
from kilowatch.jobs.settings import Settings
from kilowatch.operators import conform, freshness, history, joins, tariffs
from kilowatch.plans import expiry
from kilowatch.profile import STANDARD_END
from kilowatch.sources import csv_files, sheets, sinks
from kilowatch.sources.landing import LandingFolder
from kilowatch.sources.tables import SCHEMAS, Archive
from kilowatch.workspace import materialize, stage
from tests.archives import land
from tests.compare import assert_same_rows


def get_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def standardized(spark, folder: str) -> DataFrame:
    archive = Archive(spark, folder)
    return conform.standardize(
        archive.read("rate_lines"), archive.read("supplier_aliases")
    )


def test_standardize_uses_no_shuffle_or_python_udf(spark, odd_dir, capsys):
    assert not re.search(
        r"\bExchange|Python|Arrow", get_plan(standardized(spark, odd_dir), capsys)
    )


def test_freshness_check_uses_column_pruning_and_predicate_pushdown(
    spark, odd_dir, tmp_path, capsys
):
    snapshot = sinks.write_snapshot(
        standardized(spark, odd_dir), str(tmp_path / "rates")
    )
    as_of = date(2024, 3, 31)
    assert f"LessThanOrEqual({STANDARD_END},{as_of})" in get_plan(
        freshness.filter_expired(snapshot, STANDARD_END, as_of), capsys
    )
    assert f"ReadSchema: struct<{STANDARD_END}:date>" in get_plan(
        freshness.verdict(snapshot, STANDARD_END, as_of), capsys
    )


def test_file_names_are_not_embedded_in_plan(spark, tmp_path, capsys):
    landing = LandingFolder(
        spark, land(tmp_path, {"rates_bo/rate_bo_20240101.csv": "pais\nBolivia"})
    )
    plan = get_plan(landing.read(landing.paths()), capsys)
    assert (
        "rate_bo" not in plan
        and b"rate_bo".hex() not in plan.lower()
        and "content" not in get_plan(landing.manifest(), capsys)
    )


def test_get_current_lines_prunes_drop_date_partitions(
    spark, odd_dir, tmp_path, capsys
):
    lines = sinks.write_snapshot(
        Archive(spark, odd_dir).read("rate_lines"),
        str(tmp_path / "lines"),
        ["drop_date"],
    )
    assert re.search(
        r"PartitionFilters: .*drop_date#\d+ (IN|INSET|=) ",
        get_plan(tariffs.get_current_lines(lines), capsys),
    )


def test_versions_scans_archive_once_without_broadcast(
    hostile_spark, odd_dir, capsys, monkeypatch
):
    materialized_plans = []
    monkeypatch.setattr(
        joins,
        "materialize",
        lambda df: materialized_plans.append(get_plan(df, capsys)) or materialize(df),
    )
    plan = get_plan(
        history.versions(Archive(hostile_spark, odd_dir).read("rate_lines")), capsys
    )
    assert (
        plan.count("ReadSchema") == 1
        and materialized_plans
        and not any("ReadSchema" in subplan for subplan in materialized_plans)
    )


def test_csv_parsing_uses_no_python_udf(spark, odd_dir, capsys):
    files = Archive(spark, odd_dir).read("drop_files")
    assert not re.search(
        "Python|Arrow",
        get_plan(sheets.parse_csv_rows(csv_files.parse_whole_files(files)), capsys),
    )


def test_report_reads_only_required_columns(spark, odd_dir, capsys):
    read_schemas = re.findall(
        "ReadSchema: (.*)", get_plan(expiry.replay_daily_checks(spark, odd_dir), capsys)
    )
    assert read_schemas and set(re.findall(r"(\w+):", "".join(read_schemas))) == {
        "feed",
        "drop_date",
        "arrived_at",
        "fin_tarifa",
    }


def test_backfill_avoids_per_line_file_name_filter_and_sort_merge_join(
    hostile_spark, tmp_path, capsys, monkeypatch
):
    # Synthetic files: one with a duplicate line and null and unknown suppliers, one header-only and one empty.
    header = "proveedor,inicio_tarifa,fin_tarifa\n"
    lines = "Luz,1/2/2024,3/1/2024\n" * 2 + ",1/1/2024,\nSol,,4/1/2024\nSol,x,x\n"
    landing = land(
        tmp_path / "landing",
        {
            f"rates_bo/rate_bo_2024010{day}.csv": text
            for day, text in enumerate([header + lines, header, ""], 1)
        },
    )
    feeds = hostile_spark.createDataFrame([("bo", False)], SCHEMAS["feeds"])
    aliases = hostile_spark.createDataFrame([("Luz", "L")], SCHEMAS["supplier_aliases"])
    plans = []
    monkeypatch.setattr(
        backfill, "stage", lambda df: plans.append(get_plan(df, capsys)) or stage(df)
    )

    report = backfill.backfill_history(
        hostile_spark,
        landing,
        str(tmp_path / "output"),
        settings=Settings(feeds, aliases),
    )
    assert (
        not re.search("Condition : .*regexp", plans[-1] + get_plan(report, capsys))
        and plans[-1].count("ShuffledHashJoin Inner") == 1
    )
    assert_same_rows(
        report.select(
            "outcome", "line_count", "unknown_suppliers", "first_start", "last_end"
        ),
        [
            ("loaded", 5, 3, date(2024, 1, 1), date(2024, 4, 1)),
            ("loaded", 0, 0, None, None),
            ("unreadable", 0, 0, None, None),
        ],
    )
